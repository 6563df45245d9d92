"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer single text forms a piece of its own.
SLICE_BYTES = 6 << 20


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, so
    that a worker's memory doesn't follow the length of its batches."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def mapped(step: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``step`` to bounded slices."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                yield step(part)
        # Workers live on between tasks and would keep what this one needed.
        pa.default_memory_pool().release_unused()
    return run


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Position of each run when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i] .. starts[i] + lengths[i] - 1 of every i, in order."""
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - starts_of(lengths), lengths)

"""Exploding computed arrays without computing them twice.

For ``explode(arr)`` on a column, Spark infers a ``size(arr) > 0`` filter and
pushes it below the projection that computes ``arr``, so an expensive array
(a post's tokens, its lexicon matches, a series' segment fold) is evaluated
twice, the first time before any repartition.  Outer explodes infer no
filter; dropping their null rows afterwards gives exactly the rows of a plain
explode, since these arrays never hold null elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_items(df: DataFrame, array: str | Column, alias: str,
                  *keep: str | Column) -> DataFrame:
    """``keep`` columns and one row per element of ``array`` as ``alias``."""
    return df.select(*keep, F.explode_outer(array).alias(alias)).filter(F.col(alias).isNotNull())


def posexplode_items(df: DataFrame, array: str | Column, pos: str, alias: str,
                     *keep: str | Column) -> DataFrame:
    """Like :func:`explode_items`, with each element's 0-based position."""
    return (df.select(*keep, F.posexplode_outer(array).alias(pos, alias))
            .filter(F.col(alias).isNotNull()))

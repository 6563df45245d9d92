"""Word splitting, as JVM column expressions.

Text is lower-cased, then cut into maximal runs of letters and digits
(Unicode categories L and N).  Runs split where Han and other characters
meet, and every Han run is cut into overlapping two-character pieces; a lone
Han character stays a word.  Marks, punctuation, symbols and all spaces
separate words.  Example: ``hold住 今天开心`` gives hold, 住, 今天, 天开, 开心.

Any other splitter can be used by the jobs as long as it is a
``Column -> array<string>`` expression (a ``pandas_udf`` included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Han run (Han script, letters and digits only) or a run of other letters
# and digits.
RUN_PATTERN = r"[\p{IsHan}&&[\p{L}\p{N}]]+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_START = r"\A\p{IsHan}"


def _han_bigrams(run: Column) -> Column:
    n = F.length(run)
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: run.substr(i, F.lit(2)))
    return F.when(n < 2, F.array(run)).otherwise(pieces)


def words(text: Column) -> Column:
    """Array of the words of ``text`` in text order; null text gives []."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(RUN_PATTERN), 0)
    return F.flatten(F.transform(
        runs, lambda r: F.when(r.rlike(HAN_START), _han_bigrams(r)).otherwise(F.array(r))))

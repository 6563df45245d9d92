"""Column expressions for the audience dimensions and post keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the ones Java's String.trim removes.
_CTRL_SPACE = r"[\x00-\x20]"


def target_mid(mid: Column, id_: Column, original_mid: Column, is_repost: Column) -> Column:
    """The post a row is credited to: an original credits itself; a repost
    credits the post it embeds, or its own id when the embedded key is null
    or empty."""
    fallback = F.when(original_mid.isNull() | (original_mid == ""), id_.cast("string")) \
        .otherwise(original_mid)
    return F.when(~is_repost, mid).otherwise(fallback)


def verified_of(verified: Column) -> Column:
    """'true' or 'false'; a missing flag reads as false."""
    return F.when(F.coalesce(verified, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def gender_of(gender: Column) -> Column:
    """Null or empty gender becomes 'u'; anything else is kept as is."""
    return F.when(gender.isNull() | (gender == ""), F.lit("u")).otherwise(gender)


def trim_ctrl(col: Column) -> Column:
    """Trim U+0000..U+0020 from both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(col, rf"\A{_CTRL_SPACE}+|{_CTRL_SPACE}+\z", "")


def region_of(location: Column) -> Column:
    """First word of a location.

    Null or blank (only U+0000..U+0020) gives 'u'.  Otherwise the text before
    the first U+0020, trimmed of U+0000..U+0020, so a leading space gives ''.
    Other white space, such as the ideographic space, is not a separator.
    """
    blank = location.isNull() | location.rlike(rf"\A{_CTRL_SPACE}*\z")
    return F.when(blank, F.lit("u")).otherwise(trim_ctrl(F.substring_index(location, " ", 1)))


def nonempty(col: Column) -> Column:
    """Null when the string is null or empty."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)

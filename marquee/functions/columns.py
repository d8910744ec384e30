"""Column expressions shared by the jobs: titles, years, genres, rounding, seeded draws.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Four ASCII digits in parentheses: the release year as the catalogue writes it.
YEAR_IN_PARENS = r"\(([0-9]{4})\)"
# A final year suffix: whitespace, the year in parentheses, optional trailing whitespace.
YEAR_SUFFIX = r"\s+\([0-9]{4}\)\s*$"
# Marker the catalogue uses for a movie without genres.
NO_GENRES = "(no genres listed)"
# Text format of the rating and tag export timestamps (UTC).
EXPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

STRING_ARRAY = T.ArrayType(T.StringType())


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_title(col: str | Column) -> Column:
    """Remove every ``(dddd)`` anywhere, then strip leading and trailing spaces.

    Inner spaces stay, so ``Harbor (1984) Redux (2001)`` becomes ``Harbor  Redux``.
    """
    return F.trim(F.regexp_replace(_c(col), YEAR_IN_PARENS, ""))


def strip_year_suffix(col: str | Column) -> Column:
    """Remove only a final whitespace-separated ``(dddd)``, then strip whitespace."""
    stripped = F.regexp_replace(_c(col), YEAR_SUFFIX, "")
    return F.regexp_replace(stripped, r"^\s+|\s+$", "")


def extract_year(col: str | Column) -> Column:
    """The first ``(dddd)`` of a title as an integer; null when there is none."""
    return F.nullif(F.regexp_extract(_c(col), YEAR_IN_PARENS, 1), F.lit("")).try_cast("int")


def split_genres(col: str | Column) -> Column:
    """Pipe-separated genres as an array, order and repeats kept; null gives ``[]``."""
    c = _c(col)
    return F.when(c.isNull(), F.array().cast(STRING_ARRAY)).otherwise(F.split(c, r"\|", -1))


def join_genres(col: str | Column) -> Column:
    """A genre array back to pipe-separated text; ``[]`` gives the empty string."""
    return F.coalesce(F.array_join(_c(col), "|"), F.lit(""))


def round_half_up_2(col: str | Column) -> Column:
    """Mean rating as shown to users: two decimals, half up, and 0 when unrated."""
    return F.floor(F.coalesce(_c(col), F.lit(0.0)) * 100 + 0.5) / 100


def export_ts(col: str | Column) -> Column:
    """Export timestamp text (``yyyy-MM-dd HH:mm:ss``, UTC) as ``timestamp_ntz``."""
    return _c(col).try_cast(T.TimestampNTZType())


def u01(seed: int, *cols: str | Column) -> Column:
    """A seeded uniform draw in [0, 1) keyed by ``cols``.

    The same seed and keys always give the same value, on any partitioning,
    so random choices repeat exactly between runs. Give each use its own seed.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1 << 32)).cast("double") / float(1 << 32)


def salt(cols: list[str | Column], buckets: int) -> Column:
    """A bucket number in ``0..buckets-1`` derived from ``cols``, for splitting hot keys."""
    return F.pmod(F.xxhash64(*[_c(c) for c in cols]), F.lit(int(buckets))).cast("int")

"""Writers: tables as Parquet or CSV, and snapshots that are never overwritten.

Plain Parquet has no ``MERGE INTO``; a keyed load writes its result as a new
snapshot folder and later readers switch to it. A snapshot path is never
reused, so no job overwrites files another job is still reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become pipe-separated text, the only nesting the CSV exports use."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.coalesce(F.array_join(F.col(f.name).cast("array<string>"), "|"), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", null_text: str = "") -> None:
    """Write ``df`` to a new folder ``path``; fails rather than overwrite.

    In CSV a null is written as ``null_text``. Give one that no value has where
    nulls and empty texts must stay apart.
    """
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "csv":
        _csv_ready(df).write.mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", null_text).option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def write_snapshot(df: DataFrame, root: str, table: str) -> DataFrame:
    """Write ``df`` as snapshot ``root/table`` and return the snapshot as read back.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the plan that produced them.
    """
    path = f"{root.rstrip('/')}/{table}"
    write_table(df, path, "parquet")
    return df.sparkSession.read.parquet(path)

"""Running totals and gapless numbers within groups of any size.

A plain window over a group sorts the whole group in one task. Here the rows of
a group are first dealt into buckets of a bounded size by a hash of their key;
the bucket totals are small enough for a window, and each row then only needs
its place within its own bucket. The order is that of the hash, so it is random
but the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 10_000


def with_running_total(
    rows: DataFrame, group: str, key: list[Column], amount: Column, total: str, number: str, seed: int = 7
) -> DataFrame:
    """Add ``total`` (sum of ``amount`` over the rows before) and ``number`` (rows before) within ``group``.

    ``rows`` is read three times, so hand over a stored table. ``group`` must not
    be null. Rows with equal keys follow one another in an order of no meaning.
    """
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    dealt = (
        rows.withColumn("_amount", amount.cast("long"))
        .withColumn("_hash", F.xxhash64(F.lit(seed), *key))
        .withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(buckets)))
    )
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_bucket")
        .agg(F.sum("_amount").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
        .select(
            group, "_bucket",
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        )
    )
    within = Window.partitionBy(group, "_bucket").orderBy("_hash", *key)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.join(offsets, [group, "_bucket"])
        .withColumn(total, F.col("_sum_before") + F.sum("_amount").over(running) - F.col("_amount"))
        .withColumn(number, F.col("_rows_before") + F.row_number().over(within) - 1)
        .drop("_amount", "_hash", "_bucket", "_sum_before", "_rows_before")
    )

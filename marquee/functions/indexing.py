"""Distributed dense numbering, forward as-of lookups and skew-safe per-group top-k.

A global ``row_number()`` without a partition moves every row into one task.
``dense_index`` instead range-partitions the rows on the full ordering key
(a total order, so no partition is larger than the sample says), sorts within
each partition, and adds the running size of the partitions before it. Only
one count per partition reaches the driver; the numbered rows are cut from
their lineage with a checkpoint so a lost executor cannot renumber them.

``top_k_per_group`` keeps the first ``k`` rows of each group. When a group may
be hot (one movie holding a large share of all ratings) it first ranks within
``(group, salt)`` sub-groups, so no task sees more than ``salt_buckets * k``
rows of the hot group in the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import salt
from marquee.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "idx",
    start: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` along ``order``, which must be a total order.

    The result has the input columns plus ``name`` (``bigint``).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_partitions(df, buckets), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    sizes = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running offset is bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        ranged.withColumn("_pid", pid).withColumn("_pos", pos)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long"))
        .drop("_mid", "_pid", "_pos", "_off")
    )


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number rows 1.. within each group along ``order``, safe when one group is huge.

    Rows are numbered globally along ``(group, order)`` by ``dense_index``; a
    row's number in its group is its global number minus the group's first.
    No task ever holds a whole group.
    """
    numbered = dense_index(df, [*[F.col(g) for g in group], *order], "_g")
    first = numbered.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return numbered.join(first, list(group)).withColumn(
        name, (F.col("_g") - F.col("_g0") + 1).cast("int")
    ).drop("_g", "_g0")


def range_bucket(df: DataFrame, col: str, buckets: int | None = None) -> Column:
    """A bucket number that never decreases with numeric ``col``, from approximate quantiles.

    Only ``buckets - 1`` boundary values are collected.
    """
    nb = _partitions(df, buckets)
    if nb == 1:
        return F.lit(0)
    probs = [i / nb for i in range(1, nb)]
    bounds = df.select(F.percentile_approx(F.col(col), probs, 10000).alias("q")).first()["q"]
    bounds = sorted({b for b in (bounds or []) if b is not None})
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col))).cast("int")


def asof_next(probes: DataFrame, probe_key: str, targets: DataFrame, target_key: str, out: str) -> DataFrame:
    """For each probe row, the smallest ``target_key`` value at or above its ``probe_key``.

    Probes and targets are laid on one key line, cut into range buckets; a
    forward minimum runs within each bucket, and probes left without a target
    in their bucket take the first target of the next non-empty bucket (a
    table of one row per bucket). Null when no target lies at or above.
    """
    t = targets.select(F.col(target_key).alias("_k")).distinct().withColumn("_t", F.lit(1))
    line = probes.withColumn("_k", F.col(probe_key)).withColumn("_t", F.lit(0)).unionByName(
        t, allowMissingColumns=True
    )
    line = line.withColumn("_b", range_bucket(line, "_k"))
    # Walking the line from the top down, the running minimum of target keys
    # seen so far is the smallest target at or above the current key. A
    # running frame is linear; a frame reaching to the end would be quadratic.
    down = Window.partitionBy("_b").orderBy(F.desc("_k"), F.desc("_t")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("_next", F.min(F.when(F.col("_t") == 1, F.col("_k"))).over(down))
    firsts = line.filter(F.col("_t") == 1).groupBy("_b").agg(F.min("_k").alias("_first"))
    # One row per bucket: the first target of any later bucket, for probes that ran off theirs.
    carry = line.select("_b").distinct().join(firsts, "_b", "left").select(
        "_b", F.min("_first").over(Window.orderBy("_b").rowsBetween(1, Window.unboundedFollowing)).alias("_after")
    )
    return (
        line.filter(F.col("_t") == 0)
        .join(F.broadcast(carry), "_b", "left")
        .withColumn(out, F.coalesce("_next", "_after"))
        .drop("_k", "_t", "_b", "_next", "_after")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | Column,
    rank: str = "rank",
    salt_buckets: int | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` (a total order), numbered 1..k.

    ``k`` may be a literal or a per-row column (a bound carried by each row).
    With ``salt_buckets`` the rows are first cut to ``k`` per ``(group, salt)``,
    which bounds the rows any final task holds for a hot group.
    """
    kcol = F.lit(int(k)) if isinstance(k, int) else k
    if salt_buckets and salt_buckets > 1:
        pre_w = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", salt(list(df.columns), salt_buckets))
            .withColumn("_pre", F.row_number().over(pre_w))
            .filter(F.col("_pre") <= kcol)
            .drop("_salt", "_pre")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= kcol)

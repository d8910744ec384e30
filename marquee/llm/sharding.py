"""Weighted rendezvous sharding: every record picks the shard that scores best for its key.

Each (key, shard) pair draws a number in (0, 1) from a hash; ``-ln(draw) / weight``
is an exponential race that a shard wins with probability proportional to its
weight. Only the key and the shard list decide, so a new shard can only win
records for itself and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.running import with_running_total
from marquee.llm.words import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0..n-1 of a key. A null key is a key like any other; weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    # 53 bits of the hash, moved off zero, make the draw.
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    if len(set(weights)) == 1:
        weight = lambda shard: F.lit(1.0)
    else:
        table = F.array(*[F.lit(float(w)) for w in weights])
        weight = lambda shard: F.get(table, shard)
    race = F.transform(
        F.sequence(F.lit(0), F.lit(len(weights) - 1)),
        lambda s: F.struct((-F.log(draw(s)) / weight(s)).alias("time"), s.alias("shard")),
    )
    return F.array_min(race)["shard"]


def shard_records(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every record its shard and a gapless slot in it, in an order shuffled by key.

    Returns id, size (UTF-8 bytes of the text and 8 for the id), text_crc32, shard,
    slot and grown_shard, the shard after one more of mean weight is added. A null
    text counts as empty. Records with equal ids share a shard and get slots of
    their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text).cast("long") + 8).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            rendezvous_shard(F.col(id_col), weights).alias("shard"),
            rendezvous_shard(F.col(id_col), grown).alias("grown_shard"),
        ),
        "sharding",
    )
    placed = with_running_total(rows, "shard", [F.col(id_col), F.col("text_crc32")], F.col("size"), "offset", "slot")
    return placed.select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard", "offset")

"""Mix sources to target weights along a curriculum that changes over training.

1. Targets. Each source gets a share of the word budget by its weight, but no
   more than ``max_repeats`` times its own words; what it cannot take goes to
   the others by weight until every target fits.
2. Order within a source. Documents follow one another in a seeded random order,
   as often as the target asks, so each copy starts at a known word offset.
3. Position. A source's weight over training time is a line through knots. Its
   integral is the source's cumulative demand; a copy sits at the time at which
   that demand reaches the middle of the copy. Sorting all copies by this time
   gives the training order, with the sources in the asked mixture at any point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.running import with_running_total
from marquee.llm.words import WORD, stored

WEIGHTS = (3.0, 1.0, 2.0)
#: Weight over training time as (time, weight) knots, repeating over the sources like the
#: weights: fading out, steady, and coming in.
SCHEDULES = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))


def time_of_demand(share: Column, knots: Sequence[tuple[float, float]]) -> Column:
    """The time in 0..1 at which the integral of the schedule reaches ``share`` of its whole."""
    pieces = [(t0, t1, w0, w1) for (t0, w0), (t1, w1) in zip(knots, knots[1:])]
    if not pieces or min(w for _, w in knots) < 0 or any(t1 <= t0 for t0, t1, *_ in pieces):
        raise ValueError("a schedule needs two or more knots of rising time, with no negative weight")
    whole = sum((t1 - t0) * (w0 + w1) / 2 for t0, t1, w0, w1 in pieces)
    out, reached = F.lit(float(knots[-1][0])), whole
    for t0, t1, w0, w1 in reversed(pieces):
        area = (t1 - t0) * (w0 + w1) / 2
        reached -= area
        # Within a piece the demand is w0 x + slope x^2 / 2; this form of the root also holds for slope 0.
        asked = F.greatest(share * whole - reached, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * asked, F.lit(0.0)))
        x = F.when(asked > 0, 2 * asked / (F.lit(float(w0)) + root)).otherwise(0.0)
        out = F.when(share * whole <= reached + area, F.least(F.lit(t0) + x, F.lit(float(t1)))).otherwise(out)
    return out


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """One row per ``source_key``: its words, its place by key, and the words the mix asks of it.

    Sources fill up in the order in which they reach their limit, so the level at
    which the rest share alike follows from running sums over the source table.
    That table, one row per source, is the only one that meets in a single task.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sources.withColumn("place", place)
        .withColumn("weight", F.get(table, F.col("place") % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    asked = F.sum("source_size").over(everything) * F.lit(float(budget))
    level = (asked - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")))
        .select("source_key", "source_size", "place", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document, and at which training times; sorted by the first.

    Returns id, size (words), source_size, target, taken (words, repeats counted)
    and positions, an array of one time in 0..1 per copy. Documents without words
    have size 0 and are not taken; a null source is a source of its own, last in
    order. Whole documents are taken, so a source's words miss its target by half
    a document at most. Ids may repeat: each row is a document. An empty table
    gives an empty result.
    """
    key = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col)))
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            key.alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing",
    )
    # Sizes and targets by source are one row per source; the planner may broadcast them by their true size.
    targets = source_targets(sizes, weights, budget, max_repeats)
    placed = with_running_total(sizes, "source_key", [F.col("id"), F.col("size")], F.col("size"), "start", "number")
    middle = F.col("start") + F.col("size") / 2
    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(int(-(-max_repeats // 1)) - 1)),
            lambda n: n * F.col("source_size") + middle,
        ),
        lambda at: (F.col("size") > 0) & (at <= F.col("target")),
    )
    schedule = F.col("place") % len(schedules)

    def time_at(at: Column) -> Column:
        share = at / F.col("target")
        out = time_of_demand(share, schedules[-1])
        for k in range(len(schedules) - 1):
            out = F.when(schedule == k, time_of_demand(share, schedules[k])).otherwise(out)
        return out

    return (
        placed.join(targets, "source_key")
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            (F.col("size") * F.size("copies")).alias("taken"),
            F.transform("copies", time_at).alias("positions"),
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_col)
    )


def training_order(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that ``mix`` takes, once per copy, range-sorted by training time.

    ``id_col`` must be unique in both tables. The columns are those of ``docs``.
    """
    times = mix.select(F.col(id_col).alias("_id"), F.explode("positions").alias("_time"))
    return (
        docs.join(times, F.col(id_col) == F.col("_id"))
        .orderBy("_time", "_id")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )

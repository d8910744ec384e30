"""Exploration tables: profiles, previews, histograms, densities and top lists.

Each function returns the table behind a printout or chart. Global statistics
(minimum, maximum, counts, quartiles) are one-row aggregates joined back as
broadcast constants; per-value work stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import NO_GENRES, extract_year, split_genres


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column in stored order, its SQL type and null count.

    One aggregate pass over the table; the one-row result is unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return df.agg(*aggs).select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "data_type",
        F.col("row_count").cast("long").alias("row_count"), F.col("null_count").cast("long").alias("null_count"),
    )


def preview(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], n: int = 5) -> DataFrame:
    """First and last ``n`` rows in a stated order, as parts ``head`` and ``tail``.

    ``reverse`` is the exact reverse of ``order``; ``tail`` row 1 is the very
    last row. Each part is a top-``n`` (a per-partition heap, then a merge).
    """
    def part(name: str, o: Sequence[Column]) -> DataFrame:
        # The window runs after the limit, so it sees at most n rows.
        top = df.orderBy(*o).limit(n)
        return top.select(F.lit(name).alias("part"), F.row_number().over(Window.orderBy(*o)).cast("int").alias("n"), *df.columns)

    return part("head", order).unionByName(part("tail", reverse))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Catalogue movies per release year; movies without a year give no row."""
    return (
        movies.select(extract_year("title").alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year").agg(F.count(F.lit(1)).alias("movie_count"))
    )


def _bin_stats(values: DataFrame, col: str, bins: int | None) -> DataFrame:
    """One row: lo, hi (widened by 0.5 when equal), the bin count and width."""
    v = F.col(col)
    stats = values.agg(
        F.count(v).alias("n"), F.min(v).alias("mn"), F.max(v).alias("mx"),
        F.percentile_approx(v, [0.25, 0.75], 10000).alias("q"),
    )
    same = F.col("mn") == F.col("mx")
    stats = stats.select(
        "n", "mn", "mx", "q",
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    if bins is not None:
        nb = F.lit(int(bins))
    else:
        # Larger of the Sturges and Freedman-Diaconis choices; FD is absent when IQR is 0.
        n = F.col("n").cast("double")
        sturges = F.ceil(F.log2(n)) + 1
        iqr = F.col("q")[1] - F.col("q")[0]
        fd = F.when(iqr > 0, F.ceil((F.col("mx") - F.col("mn")) / (2 * iqr * F.pow(n, -1.0 / 3))))
        nb = F.greatest(sturges, F.coalesce(fd, sturges))
    return stats.select("lo", "hi", nb.cast("int").alias("bins")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.col("bins")
    )


def histogram(values: DataFrame, col: str, bins: int | None = 10) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed, empty bins kept.

    ``bins=None`` chooses the count automatically. Columns: bins, bin, lower,
    upper, count.
    """
    stats = _bin_stats(values.filter(F.col(col).isNotNull()), col, bins)
    consts = F.broadcast(stats)
    binned = (
        values.filter(F.col(col).isNotNull())
        .crossJoin(consts)
        .select(F.least(F.floor((F.col(col) - F.col("lo")) / F.col("width")) + 1, F.col("bins")).cast("int").alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select("bins", "lo", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return grid.join(binned, "bin", "left").select(
        "bins", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``. The values are first
    counted per distinct value, so the kernel sum runs over distinct values,
    each expanded into the fixed grid with a generator (no join).
    """
    v = values.filter(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.select(
        "n", "mn", "mx",
        (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
        ((F.col("mx") - F.col("mn")) / (points - 1)).alias("step"),
    )
    counted = v.groupBy("v").agg(F.count(F.lit(1)).alias("c")).crossJoin(F.broadcast(stats))
    def x_of(i: Column) -> Column:
        return F.col("mn") + i * F.col("step")

    contrib = counted.select(
        "n", "h",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda i: F.col("c") * F.exp(-0.5 * F.pow((x_of(i) - F.col("v")) / F.col("h"), 2)),
        )).alias("i", "k"),
    )
    inv_sqrt_2pi = 0.3989422804014327
    dens = contrib.groupBy("i").agg(
        (F.sum("k") * inv_sqrt_2pi / (F.first("n") * F.first("h"))).alias("density")
    )
    grid = stats.select(F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i", "j"), "mn", "step").drop("j")
    return grid.join(dens, "i", "left").select(
        (F.col("i") + 1).cast("int").alias("point"),
        (F.col("mn") + F.col("i") * F.col("step")).alias("x"),
        F.coalesce(F.col("density"), F.lit(0.0)).alias("density"),
    )


def top_counts(df: DataFrame, key: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``key``, ties to the value first by bytes."""
    counted = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.desc(count_name), F.asc(key)]
    top = counted.orderBy(*order).limit(k)
    # The window runs after the limit, so it sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key,
                      F.col(count_name).cast("long").alias(count_name))


def genre_counts(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres held by the most movies; repeats count, the no-genre marker counts."""
    genres = movies.filter(F.col("genres").isNotNull()).select(F.explode(split_genres("genres")).alias("genre"))
    return top_counts(genres, "genre", k)


def most_rated(edges: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with most non-null current ratings, ranked again by ascending mean."""
    stats = edges.groupBy("movie_id").agg(F.count("rating").alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    top = stats.orderBy(F.desc("total_ratings"), F.asc("movie_id")).limit(k)
    titled = top.join(movies.select("movie_id", "title"), "movie_id", "left")
    # The window runs on the k kept rows only.
    w = Window.orderBy(F.asc("avg_rating"), F.asc("movie_id"))
    return titled.select(
        "movie_id", "title", F.col("total_ratings").cast("long").alias("total_ratings"), "avg_rating",
        F.row_number().over(w).cast("int").alias("rank_by_mean"),
    )


def approx_distinct_per_key(df: DataFrame, key: str, col: str, lg_entries: int = 14) -> DataFrame:
    """Rows per key and an estimate of distinct ``col`` values, from a theta sketch.

    The sketch is exact while a key has fewer distinct values than its
    nominal size (2^lg_entries) and has a relative standard error near
    ``1 / sqrt(2^lg_entries)`` above it (0.8% at the default). It merges
    map-side, so a hot key costs one sketch, not one row per value.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_entries)).cast("double").alias("estimated_users"),
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Pairs of different genres with the number of movies that have both; the no-genre marker is none."""
    genres = F.array_sort(F.array_except(split_genres("genres"), F.array(F.lit(NO_GENRES))))
    each = movies.select(genres.alias("_g")).select("_g", F.explode("_g").alias("genre_a"))
    pairs = each.select("genre_a", F.explode(F.filter("_g", lambda g: g > F.col("genre_a"))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movies"))


def rating_trends(ratings: DataFrame) -> DataFrame:
    """Activity per calendar month from the first to the last rating; months without one are kept.

    Repeated rows count once, re-ratings each in their own month.
    """
    counted = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "ts").distinct()
    month = F.to_date(F.concat(F.substring("ts", 1, 7), F.lit("-01")))
    monthly = counted.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("rating").alias("avg_rating"), F.count_distinct("user_id").alias("_u"))
    span = ratings.where(F.col("rating").isNotNull()).agg(F.min(month).alias("_from"), F.max(month).alias("_to"))
    months = span.select(F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("month"))
    return months.join(monthly, "month", "left").select(
        "month", F.coalesce("_n", F.lit(0)).alias("ratings"), "avg_rating", F.coalesce("_u", F.lit(0)).alias("raters")
    )


def recommendation_quality(judged: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and shares of the current quality scores 1 to 5, for each genre of the judged movies."""
    genres = movies.select("movie_id", F.explode(F.array_distinct(split_genres("genres"))).alias("genre"))
    share = lambda low, high: F.avg(F.col("quality").between(low, high).cast("double"))
    return judged.where(F.col("quality").between(1, 5)).join(genres, "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("judgements"), F.avg("quality").alias("avg_quality"),
        share(1, 2).alias("bad_share"), share(4, 5).alias("good_share"),
    )


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, distinct values and characters of every column; characters only for texts."""
    parts = []
    for k, f in enumerate(table.schema.fields):
        text = F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(None)
        parts.append(table.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(f.name).isNull()).alias("nulls"),
            F.count_distinct(f.name).alias("distinct_values"), text.cast("long").alias("characters"),
        ).select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)

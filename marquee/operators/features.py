"""Model inputs: balanced samples, id encoders, normalised labels, tag features and splits.

Tag features stay long (``movie, tag, value``) or become one dense array per
movie; there is never a DataFrame column per tag. The list of tag columns is
the dictionary's names: as many as each movie's array has values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import u01
from marquee.functions.indexing import dense_index, top_k_per_group

SAMPLE_SEED = 42
SPLIT_SEED = 42


def rated_edges(edges: DataFrame) -> DataFrame:
    """Current rating edges with a non-null rating."""
    return edges.filter(F.col("rating").isNotNull())


def balanced_sample(edges: DataFrame, movies: DataFrame, limit: int = 1_000_000, seed: int = SAMPLE_SEED) -> DataFrame:
    """At most ``limit // rows(movies)`` random rated edges per movie.

    Unrated catalogue movies count in the divisor and unused quota is not
    shared. The per-movie draw ranks edges by a seeded hash, first within
    salted sub-groups, so a blockbuster never gathers all its ratings into
    one task.
    """
    catalogue = movies.count()
    quota = limit // catalogue if catalogue else 0
    order = [u01(seed, "user_id", "movie_id"), F.col("user_id")]
    rows = rated_edges(edges).select("user_id", "movie_id", "rating")
    # As a plain number the quota limits each task's rows while they are ranked, before they are sorted as a whole.
    kept = top_k_per_group(rows, ["movie_id"], order, quota, rank="_r", salt_buckets=16)
    return kept.select("user_id", "movie_id", "rating")


def movie_vocabulary(edges: DataFrame, movie_tags: DataFrame) -> DataFrame:
    """Movies known to the model: rated (any edge) or carrying a dictionary tag score."""
    rated = edges.select("movie_id").distinct().withColumn("rated", F.lit(True))
    tagged = movie_tags.select("movie_id").distinct().withColumn("tagged", F.lit(True))
    return rated.join(tagged, "movie_id", "full").select(
        "movie_id", F.coalesce("rated", F.lit(False)).alias("rated"), F.coalesce("tagged", F.lit(False)).alias("tagged")
    )


def encode(ids: DataFrame, col: str) -> DataFrame:
    """Codes ``0..n-1`` for the distinct ids of ``col`` in ascending numeric order."""
    distinct = ids.select(F.col(col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    return dense_index(distinct, ["id"], "code").select("id", F.col("code").cast("int"))


def encode_ids(edges: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(kind, id, code)`` for users of the rating edges and movies of the vocabulary."""
    users = encode(edges, "user_id").withColumn("kind", F.lit("user"))
    movies = encode(vocabulary, "movie_id").withColumn("kind", F.lit("movie"))
    return users.unionByName(movies).select("kind", "id", "code")


def rating_stats(rows: DataFrame, col: str = "rating") -> DataFrame:
    """One row: ``mean`` and sample ``std`` of a rating column."""
    return rows.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"))


def standardize(rows: DataFrame, stats: DataFrame, col: str = "rating", out: str = "z") -> DataFrame:
    """``(value - mean) / std`` with one-row statistics; null when std is 0 or null."""
    z = F.when(F.col("std") != 0, (F.col(col) - F.col("mean")) / F.col("std"))
    return rows.crossJoin(F.broadcast(stats)).withColumn(out, z)


def normalize_ratings(edges: DataFrame) -> DataFrame:
    """Rated edges standardised by their own mean and sample deviation."""
    rated = rated_edges(edges).select("user_id", "movie_id", "rating")
    return standardize(rated, rating_stats(rated)).select("user_id", "movie_id", "rating", "z", "mean", "std")


def tag_columns(movie_tags: DataFrame) -> list[str]:
    """Names with at least one non-null relevance, in byte order: the feature columns.

    Collected to the driver: it is as long as one movie's array.
    """
    names = movie_tags.filter(F.col("relevance").isNotNull()).select("tag").distinct()
    return sorted((r["tag"] for r in names.collect()), key=lambda s: s.encode("utf-8"))


def tag_values(movie_tags: DataFrame) -> DataFrame:
    """``(movie_id, tag, value)``: mean non-null relevance per movie and name, repeats averaged."""
    return (
        movie_tags.filter(F.col("relevance").isNotNull())
        .groupBy("movie_id", "tag").agg(F.avg("relevance").alias("value"))
    )


def tag_vectors(movies: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``(movie_id, raw array<double>)`` laid onto ``columns``; gaps and untagged movies are 0.

    Names outside ``columns`` drop out before a movie's values are gathered; the
    others carry their column number, so each value is placed once.
    """
    n = len(columns)
    index = movies.sparkSession.createDataFrame([(t, i) for i, t in enumerate(columns)], "tag string, _at int")
    placed = values.join(index, "tag").groupBy("movie_id").agg(F.collect_list("_at").alias("_at"), F.collect_list("value").alias("_v"))

    @F.pandas_udf("array<double>")
    def lay(at: pd.Series, value: pd.Series) -> pd.Series:
        out = np.zeros((len(at), n))
        for row, a, v in zip(out, at, value):
            if a is not None:
                row[a] = v
        return pd.Series(list(out))

    return movies.select("movie_id").distinct().join(placed, "movie_id", "left").select("movie_id", lay("_at", "_v").alias("raw"))


def long_form(vectors: DataFrame, columns: list[str], array_col: str, value: str) -> DataFrame:
    """Dense per-movie arrays back to ``(movie_id, col, tag, value)`` rows."""
    # As many names as each array has values; joined as a table, so that the plan does not grow with them.
    names = vectors.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_i int, tag string")
    return vectors.select("movie_id", F.posexplode(array_col).alias("_i", value)).join(F.broadcast(names), "_i").select(
        "movie_id", (F.col("_i") + 1).cast("int").alias("col"), "tag", value)


def fit_scaler(vectors: DataFrame, columns: list[str]) -> DataFrame:
    """Per tag: mean and population deviation over every vector (zeros included); 0 becomes 1."""
    rows = long_form(vectors, columns, "raw", "value")
    return rows.groupBy("col", "tag").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd")
    ).select("col", "tag", "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("std"))


def apply_scaler(vectors: DataFrame, scaler: DataFrame, columns: list[str]) -> DataFrame:
    """``(movie_id, features)``: each raw vector standardised with the stored per-tag scaling.

    The scaler is a dictionary-sized table, read once into two constant arrays.
    """
    rows = {r["tag"]: (r["mean"], r["std"]) for r in scaler.select("tag", "mean", "std").collect()}
    means, stds = np.array([float(rows[c][0]) for c in columns]), np.array([float(rows[c][1]) for c in columns])

    @F.pandas_udf("array<double>")
    def scale(raw: pd.Series) -> pd.Series:
        return pd.Series([(x - means) / stds for x in raw], dtype=object)

    return vectors.select("movie_id", scale("raw").alias("features"))


def split_rows(rows: DataFrame, key: list[str], test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(n * test_size)`` random rows get ``validation``, the rest ``train``.

    Rows are numbered along a seeded hash of the key (the key breaks ties),
    so the split is the same on any partitioning.
    """
    draw = u01(seed, *key)
    numbered = dense_index(rows.withColumn("_u", draw), ["_u", *key], "_i")
    total = rows.agg(F.ceil(F.count(F.lit(1)) * F.lit(float(test_size))).alias("_n_val"))
    return numbered.crossJoin(F.broadcast(total)).withColumn(
        "split", F.when(F.col("_i") < F.col("_n_val"), F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_u", "_i", "_n_val")


def split_by_user(edges: DataFrame, test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``floor(u * (1 - test_size))`` random users go to ``train`` with all their edges."""
    users = edges.select("user_id").distinct()
    numbered = dense_index(users.withColumn("_u", u01(seed, "user_id")), ["_u", "user_id"], "_i")
    total = users.agg(F.floor(F.count(F.lit(1)) * F.lit(1.0 - float(test_size))).alias("_n_train"))
    sides = numbered.crossJoin(F.broadcast(total)).select(
        "user_id", F.when(F.col("_i") < F.col("_n_train"), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )
    return edges.select("user_id", "movie_id").join(sides, "user_id")


def assemble_examples(sample: DataFrame, codes: DataFrame, features: DataFrame, stats: DataFrame) -> DataFrame:
    """One example per sampled rating: codes, the movie's scaled tag vector and the normalised label."""
    users = codes.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("code").alias("user_code"))
    movies = codes.filter(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("code").alias("movie_code"))
    labelled = standardize(sample, stats, "rating", "label")
    return (
        labelled.join(users, "user_id").join(movies, "movie_id").join(features, "movie_id")
        .select("user_id", "movie_id", "user_code", "movie_code", "features", "label")
    )

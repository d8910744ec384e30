"""Rating preparation: current ratings, per-movie and per-user statistics, popularity.

The rating export holds exact repeats and later re-ratings of a pair. The
current rating of a (user, movie) pair is its row with the latest timestamp,
ties to the higher rating and a null rating last. It is computed as one
hash aggregate with ``max(struct(...))``, which combines map-side before the
shuffle and never sorts, instead of a window over every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import clean_title, export_ts, split_genres

STAT_COLUMNS = ("total_ratings", "avg_rating", "total_users", "popularity_score")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One rating edge per (user, movie): the last write wins.

    Export timestamps are text in one fixed format, so text order is time
    order; the winner's ``ts`` is returned as ``timestamp_ntz``.
    Columns: user_id, movie_id, rating, ts.
    """
    win = F.max(F.struct(F.col("ts"), F.col("rating").isNotNull().alias("has"), F.col("rating")))
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(win.alias("w"))
        .select("user_id", "movie_id", F.col("w.rating").alias("rating"), export_ts("w.ts").alias("ts"))
    )


def movie_stats(edges: DataFrame) -> DataFrame:
    """Per movie over current rating edges: count, mean, sample deviation, distinct raters.

    Edges are unique per (user, movie), so the distinct raters with a non-null
    rating equal the non-null count; no distinct aggregate is needed.
    """
    return edges.groupBy("movie_id").agg(
        F.count("rating").alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.count("rating").alias("total_users"),
    )


def user_activity(edges: DataFrame) -> DataFrame:
    """Per user over current rating edges: movies rated, mean and sample deviation."""
    return edges.groupBy("user_id").agg(
        F.count("rating").alias("total_movies_rated"),
        F.avg("rating").alias("avg_user_rating"),
        F.stddev_samp("rating").alias("std_user_rating"),
    )


def enrich_movies(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Add per-movie statistics to the catalogue; unrated movies get nulls."""
    return movies.join(stats, "movie_id", "left")


def filter_min_ratings(df: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Keep movies with at least ``min_ratings`` ratings; a null count drops out."""
    return df.filter(F.col("total_ratings") >= F.lit(min_ratings))


def popularity_score(df: DataFrame) -> DataFrame:
    """``total_ratings * avg_rating / max(total_ratings)``, the maximum over ``df``.

    The maximum is a one-row aggregate joined back as a broadcast constant.
    """
    top = df.agg(F.max("total_ratings").alias("_max_total"))
    return (
        df.crossJoin(F.broadcast(top))
        .withColumn("popularity_score", F.col("total_ratings") * F.col("avg_rating") / F.col("_max_total"))
        .drop("_max_total")
    )


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Catalogue with year-free titles and genre arrays; every movie kept."""
    return movies.select("movie_id", clean_title("title").alias("title"), split_genres("genres").alias("genres"))


def prepare_dataset(movies: DataFrame, ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Processed movies: cleaned, with statistics and popularity, enough ratings only.

    Ratings of movies absent from the catalogue give no row.
    """
    stats = movie_stats(current_ratings(ratings)).drop("std_rating")
    kept = filter_min_ratings(clean_catalogue(movies).join(stats, "movie_id", "inner"), min_ratings)
    return popularity_score(kept).select(
        "movie_id", "title", "genres", "total_ratings", "avg_rating", "total_users", "popularity_score"
    )


def top_popular(processed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most popular processed movies, ties to the lower id, ranked 1..k."""
    top = processed.orderBy(F.desc("popularity_score"), F.asc("movie_id")).limit(k)
    # The window runs after the limit, so it sees at most k rows.
    w = Window.orderBy(F.desc("popularity_score"), F.asc("movie_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "movie_id", "title", "total_ratings", "avg_rating", "popularity_score",
    )


def drop_movie_stats(df: DataFrame) -> DataFrame:
    """Remove the four statistics columns where present; idempotent."""
    return df.drop(*[c for c in STAT_COLUMNS if c in df.columns])

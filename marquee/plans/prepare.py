"""Preparation jobs: processed movies, popularity, statistics and cleaned files.

Each job takes a session and the folder holding the raw tables and returns
its result as a DataFrame; jobs that produce files write them under a new run
folder inside the shared folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as R
from marquee.operators.explore import describe_columns
from marquee.session import run_dir
from marquee.sources.store import write_snapshot
from marquee.sources.tables import Inputs, read_csv, table_path


def prepare_dataset(spark: SparkSession, data_dir: str, min_ratings: int = 10) -> DataFrame:
    """Clean, aggregate and filter the catalogue; write processed movies, ratings and user activity.

    Returns the processed movies as written.
    """
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, "prepare_dataset")
    processed = R.prepare_dataset(inp.movies, inp.ratings, min_ratings)
    written = write_snapshot(processed, out, "movies_processed")
    # The ratings are written as read: unfiltered, repeats included.
    write_snapshot(inp.ratings, out, "ratings_processed")
    write_snapshot(R.user_activity(R.current_ratings(inp.ratings)), out, "user_activity")
    return written


def popular_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most popular movies by popularity score (support of 10 ratings)."""
    inp = Inputs(spark, data_dir)
    return R.top_popular(R.prepare_dataset(inp.movies, inp.ratings), k)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: rating count, mean, sample deviation and distinct raters."""
    inp = Inputs(spark, data_dir)
    return R.movie_stats(R.current_ratings(inp.ratings)).select(
        "movie_id", "total_ratings", "avg_rating", "std_rating", "total_users"
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: movies rated, mean rating and sample deviation of current ratings."""
    inp = Inputs(spark, data_dir)
    return R.user_activity(R.current_ratings(inp.ratings))


def drop_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed movies without their four statistics columns."""
    inp = Inputs(spark, data_dir)
    return R.drop_movie_stats(R.prepare_dataset(inp.movies, inp.ratings))


def dataset_summary(spark: SparkSession, data_dir: str, min_ratings: int = 10) -> DataFrame:
    """One row: movies before and after the support filter, rating rows, users, dictionary tags."""
    inp = Inputs(spark, data_dir)
    stats = R.movie_stats(R.current_ratings(inp.ratings))
    movies = inp.movies.join(stats.select("movie_id", "total_ratings"), "movie_id", "left").agg(
        F.count(F.lit(1)).alias("movies_total"),
        F.count_if(F.col("total_ratings") >= min_ratings).alias("movies_kept"),
    )
    ratings = inp.ratings.agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count_distinct("user_id").alias("distinct_users")
    )
    tags = inp.genome_tags.agg(
        F.count(F.lit(1)).alias("genome_tag_count"), F.count_distinct("tag").alias("distinct_tag_names")
    )
    # Three one-row aggregates side by side.
    return movies.crossJoin(ratings).crossJoin(tags).select(
        *[F.col(c).cast("long").alias(c) for c in (
            "movies_total", "movies_kept", "rating_rows", "distinct_users", "genome_tag_count", "distinct_tag_names")]
    )


def import_csv_files(spark: SparkSession, csv_dir: str, names: Sequence[str], null_text: str = "") -> DataFrame:
    """Import CSV files as typed Parquet tables and describe each column of what was read."""
    out = run_dir(spark, "import_csv_files")
    tables = [(n, write_snapshot(read_csv(spark, table_path(csv_dir, n, "csv"), n, null_text), out, n)) for n in names]
    return reduce(DataFrame.unionByName, [describe_columns(t, n) for n, t in tables])

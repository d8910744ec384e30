"""Exploration jobs: profiles, previews, distributions and top lists of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import correlation
from marquee.operators import explore as X
from marquee.operators import graph as G
from marquee.operators.ratings import current_ratings
from marquee.plans.graph import Graph
from marquee.sources.tables import RAW_TABLES, Inputs


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its type and null count, for each of the nine raw tables."""
    inp = Inputs(spark, data_dir)
    parts = [X.profile_table(inp.table(t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` rating rows by user, movie, time and rating (null rating first)."""
    r = Inputs(spark, data_dir).ratings
    order = [F.asc("user_id"), F.asc("movie_id"), F.asc("ts"), F.asc_nulls_first("rating")]
    reverse = [F.desc("user_id"), F.desc("movie_id"), F.desc("ts"), F.desc_nulls_last("rating")]
    return X.preview(r, order, reverse, n)


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue movies per release year."""
    return X.movies_per_year(Inputs(spark, data_dir).movies)


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of every non-null rating value, empty bins kept."""
    h = X.histogram(Inputs(spark, data_dir).ratings.select("rating"), "rating", bins)
    return h.drop("bins")


def relevance_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of every non-null genome relevance value, empty bins kept."""
    h = X.histogram(Inputs(spark, data_dir).genome_scores.select("relevance"), "relevance", bins)
    return h.drop("bins")


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and relevance histograms with the bin count chosen from the data."""
    inp = Inputs(spark, data_dir)
    rating = X.histogram(inp.ratings.select("rating"), "rating", None)
    relevance = X.histogram(inp.genome_scores.select("relevance"), "relevance", None)
    cols = ["series", "bins", "bin", "lower", "upper", "count"]
    return rating.withColumn("series", F.lit("rating")).select(cols).unionByName(
        relevance.withColumn("series", F.lit("relevance")).select(cols)
    )


def rating_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian density curve of the rating values at ``points`` grid points."""
    return X.density(Inputs(spark, data_dir).ratings.select("rating"), "rating", points)


def most_rated(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` movies with the most current ratings, with their mean."""
    inp = Inputs(spark, data_dir)
    return X.most_rated(current_ratings(inp.ratings), inp.movies, k)


def top_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent user tag texts, exact text, repeats counted."""
    return X.top_counts(Inputs(spark, data_dir).tags.select("tag"), "tag", k)


def genre_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` genres held by the most catalogue movies."""
    return X.genre_counts(Inputs(spark, data_dir).movies, k)


def approx_movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and an approximate distinct rater count per rated movie."""
    return X.approx_distinct_per_key(Inputs(spark, data_dir).ratings, "movie_id", "user_id")


def tag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of relevance for every pair of tags over the movies scored for both."""
    return correlation.tag_correlation(Inputs(spark, data_dir).genome_scores)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalogue movies each pair of genres shares."""
    return X.genre_cooccurrence(Inputs(spark, data_dir).movies)


def rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, their mean and distinct raters for every month of the export."""
    return X.rating_trends(Inputs(spark, data_dir).ratings)


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How users judge their recommendations, per genre."""
    g = Graph(spark, data_dir)
    return X.recommendation_quality(G.upsert_rec_feedback(g.inp.interactions, g.users, g.inp.movies), g.inp.movies)

"""Streaming jobs over the live feeds of a data folder, each with its own checkpoint.

A job keeps its checkpoint and state in one folder per feed. Called again, it
goes on with the files that have landed since, and returns the state so far for the
users and movies that exist now. It starts anew when earlier files of the feed have changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as K
from marquee.operators import graph as G
from marquee.operators.ratings import current_ratings
from marquee.session import shared_dir
from marquee.sources.tables import Inputs, table_path
from marquee.streaming import live as L


def feed_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its progress over the feed of ``data_dir``."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stream_interactions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The interaction feed, read as a stream, applied to rating, feedback and quality edges."""
    inp = Inputs(spark, data_dir)
    users = G.known_users(inp.ratings, inp.tags)
    source = table_path(data_dir, "interactions")
    state = L.resumable_dir(spark, state_dir or feed_dir(spark, "stream_interactions", data_dir), source)
    return L.stream_interactions(spark, source, users, inp.movies, state)


def stream_feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie feedback counts by type over the current feedback edges of the streamed feed."""
    edges = stream_interactions(spark, data_dir)
    feedback = edges.filter(F.col("kind") == "feedback").select(
        "user_id", "movie_id", F.col("value_text").alias("feedback_type"), "ts")
    return K.feedback_stats(feedback)


def stream_rating_payloads(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed rating payloads applied to the rating edges of known users and movies."""
    inp = Inputs(spark, data_dir)
    source = table_path(data_dir, "rating_payloads")
    state = L.resumable_dir(spark, state_dir or feed_dir(spark, "stream_rating_payloads", data_dir), source)
    live = L.stream_rating_payloads(spark, source, G.known_users(inp.ratings), inp.movies, state)
    return G.apply_live_ratings(current_ratings(inp.ratings), live)

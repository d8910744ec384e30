"""Laws of the distributed operators, checked against brute force on small inputs.

Inputs are either built here from a seeded generator (made up for the tests)
or derived from the smallest test tables.
"""

from __future__ import annotations

import itertools
import random
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.functions.indexing import dense_index, top_k_per_group
from marquee.operators import graph as G
from marquee.operators import model as M
from marquee.plans import model as PM
from marquee.sources.tables import Inputs, table_path
from marquee.streaming import live as L

GENRES = ["Drama", "Comedy", "Noir", "Sci-Fi", "War"]


def test_dense_index_ignores_partitioning(spark):
    df = spark.range(0, 500).select(((F.col("id") * 37) % 1000).alias("k"))
    a = dense_index(df, ["k"], "i").collect()
    b = dense_index(df.repartition(7), ["k"], "i", buckets=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.i for r in a) == list(range(500))


def test_salted_top_k_equals_plain(spark):
    rng = random.Random(3)
    data = [(rng.choice([1, 1, 1, 2, 3]), rng.random(), i) for i in range(400)]
    df = spark.createDataFrame(data, "g long, v double, i long")
    order = [F.desc("v"), F.asc("i")]
    plain = top_k_per_group(df, ["g"], order, 5).collect()
    salted = top_k_per_group(df, ["g"], order, 5, salt_buckets=8).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))


def _catalogue(spark, n_movies=300, n_users=40, seed=5):
    rng = random.Random(seed)
    movies = []
    for m in range(1, n_movies + 1):
        k = rng.choice([0, 1, 1, 2, 3])
        genres = "|".join(rng.sample(GENRES, k)) if k else rng.choice([None, "(no genres listed)"])
        movies.append((m * 3, f"Movie {m} (1999)", genres))
    edges = []
    for u in range(1, n_users + 1):
        count = rng.choice([0, 1, 5, 40, 200, n_movies - 5, n_movies])
        for m in rng.sample(range(1, n_movies + 1), count):
            edges.append((u, m * 3, float(rng.choice([1, 2, 3, 4, 5])) if rng.random() > 0.05 else None))
    mdf = spark.createDataFrame(movies, "movie_id bigint, title string, genres string")
    edf = spark.createDataFrame(edges, "user_id bigint, movie_id bigint, rating double")
    return mdf, edf


def test_top_n_equals_scoring_every_pair(spark, sf001):
    bundle, _, _ = PM.trained_bundle(spark, sf001)
    users = bundle.user_codes.select("user_id").limit(30).unionByName(spark.createDataFrame([(-5,)], "user_id bigint"))
    fast = M.top_n_for_users(users, bundle, 5, 1.0, 5.0).collect()
    pairs = users.join(bundle.user_codes.select("user_id"), "user_id").crossJoin(bundle.movie_codes.select("movie_id"))
    scored = M.score_pairs(pairs, bundle).withColumn("p", M.denormalize("score", bundle.mean, bundle.std, 1.0, 5.0))
    w = Window.partitionBy("user_id").orderBy(F.desc("p"), F.asc("movie_id"))
    slow = scored.withColumn("rank", F.row_number().over(w)).filter("rank <= 5").collect()
    assert {(r.user_id, r["rank"], r.movie_id) for r in fast} == {(r.user_id, r["rank"], r.movie_id) for r in slow}
    for a, b in zip(sorted((r.user_id, r["rank"], r.predicted_rating) for r in fast),
                    sorted((r.user_id, r["rank"], r.p) for r in slow)):
        assert abs(a[2] - b[2]) < 1e-9


def _feed_parts(spark, data_dir, parts=3):
    """The interaction feed of a test folder cut into several parts in event order."""
    events = Inputs(spark, data_dir).interactions
    bounds = events.agg(F.min("event_id"), F.max("event_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    return [events.filter((F.col("event_id") >= bounds[0] + i * step) & (F.col("event_id") < bounds[0] + (i + 1) * step))
            for i in range(parts)]


def _batch_edges(spark, data_dir):
    inp = Inputs(spark, data_dir)
    users = G.known_users(inp.ratings, inp.tags)
    events = L.of_known(L.interaction_events(inp.interactions), users, inp.movies)
    return G.last_per_key(events, ["kind", "user_id", "movie_id"], ["ts", "event_id"],
                          ["value_double", "value_text", "value_int", "ts", "event_id"]), users, inp.movies


def test_stream_equals_batch_after_restart(spark, sf001):
    batch, users, movies = _batch_edges(spark, sf001)
    expected = sorted(map(tuple, batch.select(
        "kind", "user_id", "movie_id", "value_double", "value_text", "value_int", "ts", "event_id").collect()))
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    parts = _feed_parts(spark, sf001)
    # The first file arrives, the stream runs and stops; two more arrive and it resumes.
    parts[0].coalesce(1).write.parquet(f"{feed}/part0")
    L.stream_interactions(spark, f"{feed}/*", users, movies, work, max_files=1)
    assert len(L.committed_batches(spark, f"{work}/state")) == 1
    for i in (1, 2):
        parts[i].coalesce(1).write.parquet(f"{feed}/part{i}")
    resumed = L.stream_interactions(spark, f"{feed}/*", users, movies, work, max_files=1)
    assert len(L.committed_batches(spark, f"{work}/state")) == 3
    assert sorted(map(tuple, resumed.collect())) == expected
    whole = L.stream_interactions(spark, table_path(sf001, "interactions"), users, movies, tempfile.mkdtemp(prefix="stream-"))
    assert sorted(map(tuple, whole.collect())) == expected


def test_reloaded_bundle_scores_the_same(spark, sf001):
    pairs = PM.save_load_bundle(spark, sf001).collect()
    assert pairs and all(r.score_before == r.score_after for r in pairs)

"""Edge cases of the building blocks, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import catalog as K
from marquee.operators import explore as X
from marquee.operators import features as FE
from marquee.operators import graph as G
from marquee.operators import model as M
from marquee.operators import ratings as R
from marquee.plans.graph import Graph


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_title_cleaners(spark):
    df = spark.createDataFrame([("Harbor (1984) Redux (2001)",), ("Harbor(1999)",), ("Harbor (2007-)",)], "title string")
    got = df.select(C.clean_title("title").alias("c"), C.strip_year_suffix("title").alias("s"),
                    C.extract_year("title").alias("y")).collect()
    assert [tuple(r) for r in got] == [
        ("Harbor  Redux", "Harbor (1984) Redux", 1984),
        ("Harbor", "Harbor(1999)", 1999),
        ("Harbor (2007-)", "Harbor (2007-)", None),
    ]


def test_clean_title_is_idempotent(spark):
    df = spark.createDataFrame([("A (1999) (2000) B ",), ("  (1234)x",)], "title string")
    once = df.select(C.clean_title("title").alias("t"))
    twice = once.select(C.clean_title("t").alias("t"))
    assert once.collect() == twice.collect()


def test_genres_split_and_join(spark):
    df = spark.createDataFrame([(None,), ("(no genres listed)",), ("A|B|A",), ("",)], "genres string")
    got = df.select(C.split_genres("genres").alias("g")).select("g", C.join_genres("g").alias("t")).collect()
    assert [(list(r.g), r.t) for r in got] == [
        ([], ""), (["(no genres listed)"], "(no genres listed)"), (["A", "B", "A"], "A|B|A"), ([""], "")]


def test_round_half_up(spark):
    df = spark.createDataFrame([(3.125,), (None,), (2.994,)], "m double")
    assert [r[0] for r in df.select(C.round_half_up_2("m")).collect()] == [3.13, 0.0, 2.99]


def test_current_ratings_and_stats(spark):
    df = spark.createDataFrame(
        [(1, 1, 4.0, "2001-01-01 00:00:00"), (1, 1, 2.0, "2002-01-01 00:00:00"), (1, 1, 2.0, "2002-01-01 00:00:00"),
         (2, 1, None, "2003-01-01 00:00:00"), (2, 1, 3.0, "2003-01-01 00:00:00"), (3, 2, 5.0, "2000-01-01 00:00:00")],
        "user_id bigint, movie_id bigint, rating double, ts string")
    edges = R.current_ratings(df)
    assert sorted(rows(edges, "user_id", "movie_id", "rating")) == [(1, 1, 2.0), (2, 1, 3.0), (3, 2, 5.0)]
    stats = {r.movie_id: r for r in R.movie_stats(edges).collect()}
    assert stats[2].std_rating is None and stats[2].total_ratings == 1
    assert stats[1].avg_rating == 2.5 and stats[1].total_users == 2


def test_support_filters_and_popularity(spark):
    df = spark.createDataFrame([(1, 9, 3.0), (2, 10, 3.0), (3, 11, 3.0)], "movie_id bigint, total_ratings long, avg_rating double")
    assert sorted(r[0] for r in R.filter_min_ratings(df, 10).collect()) == [2, 3]
    assert [r[0] for r in df.filter(F.col("total_ratings") > 10).collect()] == [3]
    pop = spark.createDataFrame([(1, 20, 4.0), (2, 10, 3.0)], "movie_id bigint, total_ratings long, avg_rating double")
    assert sorted(rows(R.popularity_score(pop), "movie_id", "popularity_score")) == [(1, 4.0), (2, 1.5)]


def test_histogram_equal_width(spark):
    df = spark.createDataFrame([(0.5 * i,) for i in range(1, 11)], "v double")
    h = X.histogram(df, "v", 10).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1] * 10
    assert math.isclose(h[0].upper - h[0].lower, 0.45)
    const = X.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 10).orderBy("bin").collect()
    assert const[0].lower == 1.5 and const[-1].upper == 2.5 and sum(r["count"] for r in const) == 2


def test_tag_dictionary_extension(spark):
    dictionary = spark.createDataFrame([(1, "x"), (3, "y")], "tag_id bigint, tag string")
    tags = spark.createDataFrame([("b",), ("a",), ("x",), (None,), ("b",)], "tag string")
    combined = G.extend_tag_dictionary(tags, dictionary)
    assert sorted(rows(combined, "tag_id", "tag", "is_new")) == [(1, "x", False), (3, "y", False), (4, "a", True), (5, "b", True)]


def test_merge_duplicate_tags(spark):
    dictionary = spark.createDataFrame([(2, "dark"), (7, "dark"), (9, "light")], "tag_id bigint, tag string")
    edges = spark.createDataFrame([(1, 2, 0.2), (1, 7, 0.9), (1, 50, 0.1)], "movie_id bigint, tag_id bigint, relevance double")
    tags, merged = G.merge_duplicate_tags(dictionary, edges)
    assert sorted(rows(merged, "movie_id", "tag_id", "relevance")) == [(1, 2, 0.9), (1, 50, 0.1)]
    assert sorted(rows(tags, "tag_id")) == [(2,), (9,)]


def test_allocate_users_from_nothing(spark):
    existing = spark.createDataFrame([], "user_id bigint")
    requests = spark.createDataFrame([(5, "2024-01-02"), (4, "2024-01-01")], "event_id bigint, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    assert sorted(rows(G.allocate_users(requests, existing), "event_id", "user_id")) == [(4, 1), (5, 2)]


def test_upserts_are_idempotent(spark):
    movies = spark.createDataFrame([(1, "A (1999)", "X"), (2, "B", None)], "movie_id bigint, title string, genres string")
    batch = spark.createDataFrame([(2, "B2", ["Y"], 5, 3.0, 5, 1.0), (3, "C", [], 1, 2.0, 1, 0.2)],
                                  "movie_id bigint, title string, genres array<string>, total_ratings long, "
                                  "avg_rating double, total_users long, popularity_score double")
    once = G.upsert_movies(movies, batch)
    assert sorted(rows(once, "movie_id", "title", "total_ratings")) == [(1, "A (1999)", None), (2, "B2", 5), (3, "C", 1)]
    edges = spark.createDataFrame([(1, 1, 3.0, "2001-01-01 00:00:00")], "user_id bigint, movie_id bigint, rating double, ts string")
    live = spark.createDataFrame([(1, 1, 4.5, "2024-01-01 00:00:00"), (2, 1, 1.0, "2024-01-01 00:00:00")],
                                 "user_id bigint, movie_id bigint, rating double, ts string")
    first = G.apply_live_ratings(edges, live).drop("source")
    second = G.apply_live_ratings(first, live).drop("source")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_feedback_stats_defaults(spark):
    fb = spark.createDataFrame([(1, 9, "like"), (2, 9, "recommendation")], "user_id bigint, movie_id bigint, feedback_type string")
    got = dict(rows(K.feedback_stats(fb), "feedback_type", "count"))
    assert got == {"like": 1, "dislike": 0, "save_for_later": 0, "not_interested": 0, "recommendation": 1}
    wide = K.feedback_stats_wide(fb).collect()[0]
    assert (wide.like, wide.other) == (1, 1)


def test_feedback_without_a_type_counts_as_other(spark, odd):
    feedback = Graph(spark, odd).feedback.cache()
    edges = {r.movie_id: r["count"] for r in feedback.groupBy("movie_id").count().collect()}
    wide = K.feedback_stats_wide(feedback).collect()
    assert {r.movie_id: sum(r[1:]) for r in wide} == edges
    long = K.feedback_stats(feedback).collect()
    assert all(r.feedback_type is not None for r in long)
    assert {r.movie_id for r in long} == set(edges)


def test_encode_ids_numeric_order(spark):
    ids = spark.createDataFrame([(10,), (2,), (33,), (2,)], "user_id bigint")
    assert sorted(rows(FE.encode(ids, "user_id"), "id", "code")) == [(2, 0), (10, 1), (33, 2)]


def test_normalize_and_scale(spark):
    edges = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0)], "user_id bigint, movie_id bigint, rating double")
    z = sorted(r.z for r in FE.normalize_ratings(edges).collect())
    assert z == [-1.0, 0.0, 1.0]
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [3.0])], "movie_id bigint, raw array<double>")
    scaler = FE.fit_scaler(vectors, ["t"])
    scaled = sorted(r.features[0] for r in FE.apply_scaler(vectors, scaler, ["t"]).collect())
    assert [round(v, 6) for v in scaled] == [-1.224745, 0.0, 1.224745]


def test_tag_matrix_means_and_drops(spark):
    tags = spark.createDataFrame([(1, "a", 0.2), (1, "a", 0.4), (1, "b", None), (2, "a", 0.6)],
                                 "movie_id bigint, tag string, relevance double")
    columns = FE.tag_columns(tags)
    assert columns == ["a"]
    vocab = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    vec = dict(rows(FE.tag_vectors(vocab, FE.tag_values(tags), columns), "movie_id", "raw"))
    assert [round(v, 6) for v in vec[1]] == [0.3] and vec[3] == [0.0]


def test_splits_are_exact_and_stable(spark):
    df = spark.createDataFrame([(i, i * 7) for i in range(11)], "user_id bigint, movie_id bigint")
    split = FE.split_rows(df, ["user_id", "movie_id"], 0.2, 42)
    counts = dict(split.groupBy("split").count().collect())
    assert counts == {"train": 8, "validation": 3}
    again = FE.split_rows(df.repartition(5), ["user_id", "movie_id"], 0.2, 42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    by_user = FE.split_by_user(df, 0.2, 42)
    users = dict(by_user.groupBy("split").agg(F.countDistinct("user_id")).collect())
    assert users == {"train": 8, "test": 3}


def test_best_iteration_example(spark):
    losses = [0.9, 0.8, 0.85, 0.8, 0.82, 0.1]
    hist = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(losses)], "run int, iteration int, val_loss double")
    r = M.best_iteration(hist, 3).collect()[0]
    assert (r.stop_iteration, r.best_iteration, r.best_val_loss) == (5, 2, 0.8)


def test_map_cold_users_example(spark):
    known = spark.createDataFrame([(2,), (5,), (9,)], "user_id bigint")
    probes = spark.createDataFrame([(5,), (3,), (10,), (14,), (0,)], "user_id bigint")
    got = dict(rows(M.map_cold_users(probes, known), "user_id", "mapped_user_id"))
    assert got == {5: 5, 3: 5, 10: 2, 14: 9, 0: 9}


def test_denormalize_and_user_bias(spark):
    scores = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.5), (3, 1, None)], "user_id bigint, movie_id bigint, score double")
    stars = scores.withColumn("predicted", M.denormalize("score", 3.5, 1.0))
    edges = spark.createDataFrame([(1, 7, 4.5)], "user_id bigint, movie_id bigint, rating double")
    got = {r.user_id: (r.predicted, r.adjusted) for r in M.adjust_user_bias(stars, edges).collect()}
    assert got == {1: (4.0, 4.5), 2: (4.0, 4.0), 3: (None, None)}


def test_relevance_loads_apply_differently(spark, tmp_path):
    # Made-up scores: an existing event edge (1, 10), a new edge between known nodes (1, 11),
    # and a tag unknown to the dictionary (1, 99).
    scores = spark.createDataFrame([(1, 10, 0.5), (1, 11, 0.6), (1, 99, 0.7)], "movie_id bigint, tag_id bigint, relevance double")
    path = str(tmp_path / "scores")
    scores.coalesce(1).write.parquet(path)
    scores = spark.read.parquet(path)
    movies = spark.createDataFrame([(1, "M", None)], "movie_id bigint, title string, genres string")
    dictionary = spark.createDataFrame([(10, "a"), (11, "b")], "tag_id bigint, tag string")
    events = spark.createDataFrame([(7, 1, "a", 10)], "user_id bigint, movie_id bigint, tag string, tag_id bigint")
    loaded = G.load_relevance(scores)
    merged = G.merge_relevance(events, scores, movies, dictionary).filter("applied")
    updated = G.update_relevance(events, scores).filter("updated")
    assert (loaded.count(), merged.count(), updated.count()) == (3, 2, 1)

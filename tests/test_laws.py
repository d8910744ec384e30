"""Laws the recommendation and serving jobs keep, checked on the smallest test tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import model as M
from marquee.plans import catalog
from marquee.plans import model as PM
from marquee.plans.graph import Graph, extract_ratings


def test_offline_top_n_laws(spark, sf001):
    top = PM.offline_top_n(spark, sf001).collect()
    by_user: dict[int, list] = {}
    for r in top:
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) <= 5 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        stars = [r.predicted_rating for r in rows]
        assert all(1.0 <= s <= 5.0 for s in stars) and stars == sorted(stars, reverse=True)


def test_served_predictions_laws(spark, sf001):
    pred = PM.predict_ratings(spark, sf001).cache()
    assert pred.filter((F.col("prediction") < 0.5) | (F.col("prediction") > 5.0)).count() == 0
    assert pred.filter(~F.col("in_vocabulary") & (F.col("prediction") != 3.5)).count() == 0
    assert pred.count() == pred.select("user_id", "movie_id").distinct().count()


def test_similar_movies_match_all_pairs(spark, sf001):
    features, _ = PM.Features(spark, sf001).scaled()
    scored = {r.movie_id for r in PM.Features(spark, sf001).movie_tags.filter("relevance IS NOT NULL").collect()}
    rows = [(r.movie_id, np.array(r.features)) for r in features.collect() if r.movie_id in scored]
    ids, matrix = np.array([i for i, _ in rows]), np.stack([v / (np.linalg.norm(v) or 1) for _, v in rows])
    cosines = matrix @ matrix.T
    got: dict[int, list] = {}
    for r in PM.similar_movies(spark, sf001).collect():
        got.setdefault(r.movie_id, []).append(r)
    assert set(got) == set(ids.tolist())
    for k, movie in enumerate(ids.tolist()):
        found = sorted(got[movie], key=lambda r: r["rank"])
        best = np.sort(np.delete(cosines[k], k))[::-1][:10]
        assert np.allclose([r.similarity for r in found], best) and movie not in {r.similar_id for r in found}


def test_balanced_sample_takes_the_quota_of_each_movie(spark, sf001):
    f = PM.Features(spark, sf001)
    quota = 900 // f.inp.movies.count()
    edges = f.edges.filter("rating IS NOT NULL").groupBy("movie_id").count().collect()
    sample = f.sample(900).groupBy("movie_id").count().collect()
    assert {r.movie_id: r["count"] for r in sample} == {r.movie_id: min(quota, r["count"]) for r in edges}
    assert f.sample(1).count() == 0


def test_examples_carry_their_movies_features(spark, sf001):
    f = PM.Features(spark, sf001)
    rows = PM.assemble_examples(spark, sf001).collect()
    labels = np.array([r.label for r in rows])
    assert len(rows) == f.sample().count() and abs(labels.mean()) < 1e-9 and abs(labels.std(ddof=1) - 1) < 1e-9
    by_movie: dict[int, set] = {}
    for r in rows:
        by_movie.setdefault(r.movie_id, set()).add(tuple(r.features))
    assert all(len(x) == 1 and len(next(iter(x))) == len(f.columns) for x in by_movie.values())


def test_network_matches_a_forward_pass_by_hand(spark, tmp_path):
    """Weights made up so that the result can be worked out: every layer adds up its inputs, some halved."""
    def unit(name, k, weights, bias=0.0):
        return (name, k, [float(w) for w in weights], bias)

    weights = spark.createDataFrame(
        [unit("1", 0, [1, -1]), unit("2", 0, [1, 1, 1, 1, 1]), unit("2", 1, [-1, 0, 0, 0, 0]), unit("3", 0, [0.5, 2]),
         unit("4", 0, [2], 1.0), unit("5", 0, [-1], 0.25)],
        "layer string, unit int, weights array<double>, bias double")
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [-9.0, 0.0])], "user_id bigint, emb array<double>")
    movies = spark.createDataFrame([(7, [3.0, 0.0])], "movie_id bigint, emb array<double>")
    tags = spark.createDataFrame([(7, [5.0, 1.0])], "movie_id bigint, features array<double>")
    pairs = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (1, 8)], "user_id bigint, movie_id bigint")
    got = {(r.user_id, r.movie_id): r.score for r in M.score_network(pairs, users, movies, tags, weights).collect()}
    # User 1: 1+2+3+0+4 = 10 and 0; then 5, 11, -10.75. User 2: 0 and 9; then 18, 37, -36.75.
    assert got == {(1, 7): -10.75, (2, 7): -36.75, (3, 7): None, (1, 8): None}


def test_fitted_predictions_beat_the_mean(spark, sf001):
    rows = PM.fit_rating_model(spark, sf001).collect()
    labels = {(r.user_id, r.movie_id): r.label for r in PM.assemble_examples(spark, sf001).collect()}
    split = PM.split_rows(spark, sf001).collect()
    assert {(r.user_id, r.movie_id) for r in rows} == {(r.user_id, r.movie_id) for r in split if r.split == "validation"}
    assert all(abs(r.label - labels[r.user_id, r.movie_id]) < 1e-9 for r in rows)
    mean = np.mean([labels[r.user_id, r.movie_id] for r in split if r.split == "train"])
    assert np.mean([(r.prediction - r.label) ** 2 for r in rows]) < np.mean([(mean - r.label) ** 2 for r in rows])
    report = {r.split: r for r in PM.train_rating_model(spark, sf001).collect()}
    assert {k: r.rows for k, r in report.items()} == {k: sum(r.split == k for r in split) for k in ("train", "validation")}
    assert all(r.mse >= r.mae**2 for r in report.values())


def test_browse_windows_are_consecutive_movies(spark, sf001):
    ids = sorted(r.movie_id for r in Graph(spark, sf001).inp.movies.collect())
    windows: dict[int, list] = {}
    for r in catalog.browse_movies(spark, sf001).collect():
        windows.setdefault(r.request_id, []).append(r)
    assert len(windows) == 100
    for rows in windows.values():
        rows.sort(key=lambda r: r.position)
        assert [r.movie_id for r in rows] == [i for i in ids if i >= rows[0].start_id][:10]


def test_first_ratings_come_in_key_order(spark, sf001):
    rows = Graph(spark, sf001).current.where("rating IS NOT NULL").collect()
    first = sorted((r.user_id, r.movie_id, r.rating) for r in rows)[:137]
    assert sorted(map(tuple, extract_ratings(spark, sf001, 137).collect())) == first

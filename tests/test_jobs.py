"""Jobs held against plain Python over the smallest tables, by what each promises."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.plans import explore, prepare
from marquee.plans import model as PM
from marquee.sources.tables import Inputs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def latest(ratings):
    """Rating of each (user, movie): latest time, then higher rating, null last."""
    out = {}
    for r in ratings:
        key, order = (r.user_id, r.movie_id), (r.ts, -1.0 if r.rating is None else r.rating)
        if key not in out or order > out[key]:
            out[key] = order
    return {k: None if v[1] < 0 else v[1] for k, v in out.items()}


def test_prepared_movies_have_support_and_popularity(spark, data):
    inp = Inputs(spark, data)
    by_movie = defaultdict(list)
    for (_, movie), rating in latest(inp.ratings.collect()).items():
        if rating is not None:
            by_movie[movie].append(rating)
    catalogue = {r.movie_id: r for r in inp.movies.collect()}
    want = {m: v for m, v in by_movie.items() if len(v) >= 10 and m in catalogue}
    most = max(map(len, want.values()))
    rows = {r.movie_id: r for r in prepare.prepare_dataset(spark, data).collect()}
    assert set(rows) == set(want)
    for movie, ratings in want.items():
        r = rows[movie]
        assert r.total_ratings == r.total_users == len(ratings) and math.isclose(r.avg_rating, np.mean(ratings))
        assert math.isclose(r.popularity_score, sum(ratings) / most)
        assert r.title == re.sub(r"\(\d{4}\)", "", catalogue[movie].title).strip(" ")
    bare = prepare.drop_movie_stats(spark, data)
    assert bare.columns == ["movie_id", "title", "genres"]
    assert {(r.movie_id, r.title) for r in bare.collect()} == {(r.movie_id, r.title) for r in rows.values()}


def test_automatic_bins(spark, data):
    inp = Inputs(spark, data)
    values = {
        "rating": [r.rating for r in inp.ratings.collect() if r.rating is not None],
        "relevance": [r.relevance for r in inp.genome_scores.collect() if r.relevance is not None],
    }
    rows = defaultdict(list)
    for r in explore.histogram_auto_bins(spark, data).collect():
        rows[r.series].append(r)
    for series, found in values.items():
        n, (low, high) = len(found), np.percentile(found, [25, 75])
        width = 2 * (high - low) * n ** (-1 / 3)
        want = max(math.ceil(math.log2(n)) + 1, math.ceil((max(found) - min(found)) / width) if width else 0)
        bins = rows[series][0].bins
        assert abs(bins - want) <= 1 and len(rows[series]) == bins and sum(r["count"] for r in rows[series]) == n


def test_estimated_raters_are_close(spark, data):
    users, rows = defaultdict(set), Counter()
    for r in Inputs(spark, data).ratings.collect():
        users[r.movie_id].add(r.user_id)
        rows[r.movie_id] += 1
    got = explore.approx_movie_raters(spark, data).collect()
    assert {r.movie_id: r.rating_rows for r in got} == rows
    for r in got:
        exact = len(users[r.movie_id])
        assert r.estimated_users == exact if exact < 100 else abs(r.estimated_users - exact) <= 0.05 * exact


def test_served_features_use_the_stored_scaling(spark, data):
    scaler = {r.tag: (r["mean"], r["std"]) for r in PM.scale_tag_features(spark, data).select("tag", "mean", "std").distinct().collect()}
    rows = PM.apply_tag_features(spark, data).collect()
    assert len(rows) == Inputs(spark, data).movies.select("movie_id").distinct().count() * len(scaler)
    for r in rows[::97]:
        mean, std = scaler[r.tag]
        assert -1e-9 <= r.scaled * std + mean <= 1 + 1e-9  # relevance, or 0 without a tag


def test_history_covers_both_sides_of_each_round(spark, sf001):
    rows = PM.training_history(spark, sf001).collect()
    rounds = {r.iteration for r in rows}
    assert rounds == set(range(1, len(rounds) + 1)) and len(rounds) <= 15
    assert {(r.iteration, r.split) for r in rows} == {(k, s) for k in rounds for s in ("train", "validation")}

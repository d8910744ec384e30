"""Plans and operators keep their size on large tables. Rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog
from marquee.plans import graph, model


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(k, f"The {w} of Harbor {k}") for k, w in enumerate(["End", "a.k.a.", "Été"] * 20)], "movie_id bigint, title string")


def test_requests_never_broadcast_the_title_index(spark, titles):
    queries = spark.createDataFrame([("harbor",), ("A.K.A.",), ("été",)], "query string")
    found = catalog.title_matches(queries, titles)
    assert "SortMergeJoin [glen" in plan(found)
    assert {r["query"]: r["count"] for r in found.groupBy("query").count().collect()} == {"harbor": 60, "A.K.A.": 20, "été": 20}


def test_requests_never_broadcast_the_titles(spark, titles):
    found = plan(catalog.title_matches(spark.createDataFrame([("harbor",)], "query string"), titles))
    assert "SortMergeJoin [movie_id" in found


def test_as_many_queries_as_titles_are_searched_without_a_broadcast(spark, titles):
    queries = titles.select(catalog.second_word("title").alias("query")).union(titles.select(F.col("title"))).distinct()
    found = catalog.title_matches(queries, titles)
    assert "SortMergeJoin [glen" in plan(found)
    texts = [r["title"] for r in titles.collect()]
    wanted = {(q["query"], k) for q in queries.collect() for k, t in enumerate(texts) if q["query"].lower() in t.lower()}
    assert {(r["query"], r["movie_id"]) for r in found.collect()} == wanted


def test_probes_are_sent_to_the_ratings(spark, sf001):
    assert "BroadcastHashJoin [movie_id" in plan(graph.probe_movie_counts(spark, sf001)).split("count(distinct")[-1]


def test_served_predictions_meet_both_vectors_without_a_copy_each(spark, sf001):
    found = model.predict_ratings(spark, sf001)
    assert "FlatMapCoGroupsInArrow" in plan(found)
    rows = found.toPandas()
    assert len(rows) and rows["prediction"].between(0.5, 5).all() and (rows.loc[~rows["in_vocabulary"], "prediction"] == 3.5).all()

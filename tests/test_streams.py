"""The stream jobs go on where they stopped, and write only what is new."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import streams
from marquee.sources.tables import Inputs
from marquee.streaming import live as L


def growing_feed(spark, source: str, folder: str, table: str, parts: int = 3):
    """A copy of the tables in which ``table`` is a folder that gets one more file with each step."""
    inp = Inputs(spark, source)
    for name in ("ratings", "tags", "movies"):
        inp.table(name).write.parquet(f"{folder}/{name}.parquet")
    rows = inp.table(table)
    key = rows.columns[0]
    for k in range(parts):
        rows.where(F.col(key) % parts == k).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        yield k


def test_interactions_resume_and_write_only_new_events(spark, sf001, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    steps = []
    for _ in growing_feed(spark, sf001, data, "interactions"):
        steps.append(sorted(map(tuple, streams.stream_interactions(spark, data, state).collect()), key=str))
    assert L.committed_batches(spark, f"{state}/state") == [0, 1, 2]
    assert len(steps[0]) < len(steps[1]) < len(steps[2])
    sizes = [spark.read.parquet(L.snapshot_path(f"{state}/state", k)).count() for k in range(3)]
    assert sizes[2] < len(steps[2]) * 0.6  # not the whole state again
    whole = streams.stream_interactions(spark, sf001, str(tmp_path / "whole")).collect()
    assert steps[2] == sorted(map(tuple, whole), key=str)
    again = streams.stream_interactions(spark, data, state).collect()  # nothing new has landed
    assert sorted(map(tuple, again), key=str) == steps[2] and L.committed_batches(spark, f"{state}/state") == [0, 1, 2]


def test_merged_snapshots_replace_earlier_ones(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "MERGE_EVERY", 2)
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    for _ in growing_feed(spark, sf001, data, "interactions"):
        last = streams.stream_interactions(spark, data, state)
    assert L.committed_batches(spark, f"{state}/state", L.MERGED_PREFIX) == [1]
    whole = streams.stream_interactions(spark, sf001, str(tmp_path / "whole"))
    assert sorted(map(tuple, last.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_payloads_resume(spark, sf001, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    for _ in growing_feed(spark, sf001, data, "rating_payloads"):
        last = streams.stream_rating_payloads(spark, data, state)
    whole = streams.stream_rating_payloads(spark, sf001, str(tmp_path / "whole"))
    assert last.filter("source = 'live'").count() > 0
    assert sorted(map(tuple, last.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert whole.groupBy("user_id", "movie_id").count().filter("count > 1").count() == 0


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job, feed", [(streams.stream_interactions, "interactions"), (streams.stream_rating_payloads, "rating_payloads")])
def test_results_follow_the_tables(spark, sf001, tmp_path, job, feed):
    """Movies that arrive after the events that name them, and a feed file that is replaced."""
    data, inp = str(tmp_path / "data"), Inputs(spark, sf001)
    for name in ("ratings", "tags", feed):
        inp.table(name).coalesce(1).write.parquet(f"{data}/{name}.parquet")
    inp.movies.where("movie_id % 2 = 0").write.parquet(f"{data}/movies.parquet")
    half = rows_of(job(spark, data, str(tmp_path / "state")))
    inp.movies.where("movie_id % 2 <> 0").write.mode("append").parquet(f"{data}/movies.parquet")
    whole = rows_of(job(spark, data, str(tmp_path / "state")))
    assert whole == rows_of(job(spark, sf001, str(tmp_path / "other"))) and whole != half
    key = inp.table(feed).columns[0]
    inp.table(feed).where(F.col(key) % 3 == 0).coalesce(1).write.mode("overwrite").parquet(f"{data}/{feed}.parquet")
    replaced = rows_of(job(spark, data, str(tmp_path / "state")))
    assert replaced == rows_of(job(spark, data, str(tmp_path / "fresh"))) and replaced != whole

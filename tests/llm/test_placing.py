"""Sharding and mixing: laws that hold for every table."""

from __future__ import annotations

import zlib
from collections import Counter

from marquee.llm.mixing import mix_sources, time_of_demand, training_order
from marquee.llm.sharding import shard_records
from tests.llm.conftest import ODD, prose

from pyspark.sql import functions as F


def test_records_only_move_into_the_new_shard(documents):
    rows = shard_records(documents([f"text {i}" for i in range(2000)]), [1.0] * 8).collect()
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert all(r["grown_shard"] == 8 for r in moved)
    assert 120 < len(moved) < 330  # a ninth of 2000
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 8 and all(180 < n < 320 for n in sizes.values())
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_shards_follow_their_weights(documents):
    sizes = Counter(r["shard"] for r in shard_records(documents(["x"] * 3000), [1.0, 3.0, 2.0]).collect())
    assert abs(sizes[0] - 500) < 90 and abs(sizes[1] - 1500) < 130 and abs(sizes[2] - 1000) < 120


def test_shard_sizes_of_odd_rows(documents):
    rows = {r["doc_id"]: r for r in shard_records(documents(ODD), [1.0] * 3).collect()}
    for i, text in enumerate(ODD):
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert shard_records(documents([]), [1.0]).count() == 0


def test_targets_stop_at_twice_a_source_and_the_rest_is_shared(documents):
    # 10, 100 and 100 words, and 40 without a source; half as much again is 375.
    docs = documents(["w " * 10, *["w " * 5] * 20, *["w " * 5] * 20, *["w " * 5] * 8], ["a", *["b"] * 20, *["c"] * 20, *[None] * 8])
    rows = mix_sources(docs).collect()
    target = {r["source_size"]: r["target"] for r in rows if r["doc_id"] in (0, 41)}
    assert target == {10: 20.0, 40: 80.0}  # weights 3 and 3 would ask for more than twice their words
    of = {r["doc_id"]: r["target"] for r in rows}
    assert abs(of[1] - 275 / 3) < 1e-9 and abs(of[21] - 550 / 3) < 1e-9
    taken = Counter()
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["target"]] += r["taken"]
    assert all(abs(n - t) <= 5 for t, n in taken.items())
    assert rows == mix_sources(docs).collect()


def test_documents_come_in_order_of_their_time(documents):
    docs = documents([prose(i, 20) for i in range(60)] + ODD[:4], ["a", "b", "c", None] * 16)
    mix = mix_sources(docs)
    times = sorted((t, r["doc_id"]) for r in mix.collect() for t in r["positions"])
    order = training_order(docs, mix)
    assert [r["doc_id"] for r in order.collect()] == [i for _, i in times]
    assert order.columns == docs.columns
    assert all(0 <= t <= 1 for t, _ in times)
    assert mix_sources(documents([])).count() == 0 and mix_sources(documents([None, ""])).agg(F.sum("taken")).first()[0] == 0


def test_time_inverts_the_demand(spark):
    knots = ((0.0, 0.0), (0.25, 2.0), (1.0, 0.5))
    whole = 0.25 + 0.9375

    def demand(t):
        return (4 * t * t if t <= 0.25 else 0.25 + 2 * (t - 0.25) - (t - 0.25) ** 2) / whole

    shares = [k / 20 for k in range(21)]
    got = spark.createDataFrame([(s,) for s in shares], "s double").select("s", time_of_demand(F.col("s"), knots).alias("t")).collect()
    assert all(abs(demand(r["t"]) - r["s"]) < 1e-9 for r in got)

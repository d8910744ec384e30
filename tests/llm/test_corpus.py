"""The corpus pipeline drops what its stages are for, and nothing else. Insults are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from marquee.llm import mixing
from tests.llm.conftest import prose


def test_stages_drop_toxic_texts_copies_and_repeats(spark, tmp_path):
    shared = prose(900, 80)
    texts = {i: prose(i, 120) for i in range(200)}
    texts |= {i: f"{prose(i, 60)} zorblax {prose(i + 5000, 40)} zorblax grumfit" for i in range(200, 260)}
    texts |= {300: texts[3], 301: f"{prose(301, 50)} {shared}", 302: f"{shared} {prose(302, 50)}", 303: None, 304: ""}
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(250)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "test")
        after[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i: t for i, t in texts.items() if not 200 <= i < 260}
    assert after["toxicity"] == clean
    assert set(after["near copies"]) == set(clean) - {300, 304}
    assert after["repeated passages"][301].endswith(shared) and after["repeated passages"][302] == prose(302, 50)
    assert all(after["repeated passages"][i] == texts[i] for i in range(200))
    assert set(after["mixture"]) <= set(after["repeated passages"]) and len(after["mixture"]) > 150
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == docs.count() and encoded.columns == ["doc_id", "ids", "n_tokens", "position"]


def test_rows_with_repeated_and_null_ids_are_documents_of_their_own(spark, tmp_path):
    shared = prose(700, 80)
    rows = [(i, prose(i, 120)) for i in range(40)]
    rows += [(5, prose(5, 120))] * 3 + [(6, prose(600, 120))]  # a row that repeats, and an id with two texts
    rows += [(None, prose(i, 120)) for i in range(100, 120)] + [(None, prose(100, 120)), (None, prose(7, 120))]
    rows += [(50, f"{prose(50, 60)} {shared}"), (None, f"{shared} {prose(51, 60)}")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        after[name] = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert after["toxicity"] == Counter(rows)
    once = set(rows) - {(None, prose(7, 120))}  # a copy of document 7
    assert after["near copies"] == Counter(once)
    cut = once - {(None, f"{shared} {prose(51, 60)}")} | {(None, prose(51, 60))}
    assert after["repeated passages"] == Counter(cut)
    # One source is taken one and a half times: every document once, some of them twice.
    assert set(after["mixture"]) == cut and set(after["mixture"].values()) == {1, 2}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == after["mixture"].total()


def test_positions_follow_the_training_times(spark, documents):
    # Longer texts in some sources make files of unequal size, which Spark does not read in the order of their names.
    docs = documents([prose(i, 400 if i % 3 == 2 else 20) for i in range(300)], sources=["a", "b", "c"] * 100)
    times = [(t, r["doc_id"]) for r in mixing.mix_sources(docs).collect() for t in r["positions"]]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.stored(corpus_pipeline.mix(spark, docs, ""), "test")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r["size"] for r in mixed.select("_metadata.file_name", "_metadata.file_size").distinct().toDF("name", "size").collect()}) > 3
    encoded = corpus_pipeline.stored(corpus_pipeline.encode(spark, mixed, ""), "test").orderBy("position").collect()
    assert [r["position"] for r in encoded] == list(range(len(times)))
    assert [r["doc_id"] for r in encoded] == [i for _, i in sorted(times)]

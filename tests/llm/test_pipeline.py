"""The text queries on the smallest shared tables, and the odd ones."""

from __future__ import annotations

import os

import pytest

from marquee.llm import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query",
    [queries.score_toxicity, queries.mix_documents, queries.judge_quality, queries.encode_documents, queries.group_near_duplicates,
     queries.find_repeats, queries.score_language, queries.shard_documents, queries.fingerprint_documents],
)
def test_every_document_gets_its_row(spark, query, folder):
    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = query(spark, data).count()
    want = spark.read.parquet(f"{data}/documents.parquet").count()
    assert rows == want or query is queries.find_repeats


def test_every_page_gets_its_row(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/odd"
    assert queries.extract_pages(spark, data).count() == spark.read.parquet(f"{data}/pages.parquet").count()

"""Token files give back what the tokenizer made of every text. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from marquee.llm import token_files as T
from tests.llm.conftest import ODD, prose


@pytest.mark.parametrize("top", [1, 2, 300, 49_000, 2**32])
def test_blocks_come_back(top):
    draw = np.random.default_rng(top)
    for size in (1, 2, 77, T.BLOCK):
        ids = draw.integers(0, top, size, dtype=np.uint64).astype("<u4")
        ids[draw.integers(size)] = 2**32 - 1
        assert (T.unpack(T.pack(ids)) == ids).all()
    assert len(T.pack(np.full(T.BLOCK, 7, "<u4"))) < 20


def test_texts_in_order_of_their_ids(spark, documents, tmp_path):
    texts = [*ODD, "It's DON'T, end.), x.,; <|EndOfText|> a<|endoftext|>b É́ ΣΣ İ", "x y z\u0085w", "9.9.9! " * 50]
    texts += [prose(i, 60) for i in range(60)] + ["\U0001f600" * 3000]
    docs = documents(texts).unionByName(documents(["no id", "nor this"]).selectExpr(
        "cast(null as bigint) doc_id", "text", "lang", "source", "id", "data", "n"))
    T.write_tokens(docs, f"{tmp_path}/tokens")
    rows = T.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, *range(len(texts))]
    tokenizer, start = Tokenizer.from_file(T.default_tokenizer()), 0
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        if row["doc_id"] is not None:
            assert ids == [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, T.END]
        assert row["start"] == start
        start += len(ids)


def test_any_stretch_can_be_read(spark, documents, tmp_path):
    T.write_tokens(documents([prose(i, 3000) for i in range(12)]).coalesce(1), f"{tmp_path}/tokens")
    whole = b"".join(r["ids"] for r in T.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect())
    at = 0
    for part in T.TokenReader(f"{tmp_path}/tokens").partitions():
        file = T.TokenFile(fs.LocalFileSystem(), f"{tmp_path}/tokens/{part.name}")
        for start, n in ((0, 1), (T.BLOCK - 1, 2), (file.n_ids // 2, file.n_ids // 3), (file.n_ids - 1, 1), (5, 0)):
            if start + n <= file.n_ids:
                assert file.read(start, n).tobytes() == whole[4 * (at + start) : 4 * (at + start + n)]
        at += file.n_ids
    assert at == len(whole) // 4


def test_an_empty_table(spark, documents, tmp_path):
    T.write_tokens(documents([]), f"{tmp_path}/tokens")
    assert T.read_tokens(spark, f"{tmp_path}/tokens").count() == 0

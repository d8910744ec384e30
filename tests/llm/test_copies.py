"""Near copies, repeated passages and phrase fingerprints against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from marquee.llm import phrases, repeats, simhash
from marquee.llm.components import connected_components
from tests.llm.conftest import ODD, prose


def plain_components(n, links):
    own = list(range(n))
    for _ in range(n):
        for a, b in links:
            own[a] = own[b] = min(own[a], own[b])
    return own


def test_components_match_a_plain_search(spark):
    draw = random.Random(5)
    links = [(draw.randrange(120), draw.randrange(120)) for _ in range(90)] + [(i, i + 1) for i in range(200, 260)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = plain_components(262, links)
    assert got == {k: c for k, c in enumerate(want) if c != k}


def test_fingerprint_bits():
    words = "to be or not to be that is the question".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(b"To be\tor NOT to be  that is the question\n") == want
    assert simhash.fingerprint(b"Hi you") == xxhash.xxh64_intdigest("hi you", 42)
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("spread", [2, 12, 64])
def test_linked_points_match_each_with_each(spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, spread, (3000, 3)).astype(np.uint64)
    points = np.unique(centres[draw.integers(0, 40, 3000)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    names = np.arange(len(points))
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 3, 1))

    def groups(links):
        own = names.copy()
        while True:
            new = own.copy()
            np.minimum.at(new, links[:, 0], own[links[:, 1]])
            np.minimum.at(new, links[:, 1], new[links[:, 0]])
            if (new == own).all():
                return own
            own = new

    assert (groups(simhash.link_points(points, names, 3)) == groups(close)).all()
    tree, shards = simhash.plant(points, 3, 500)
    dealt = simhash.deal(tree, points, 3)
    together = {(a, b) for _, at in dealt for s in [set(at.tolist())] for a, b in close.tolist() if a in s and b in s}
    assert together == set(map(tuple, close.tolist())) and shards >= len(dealt)


def test_near_copies_are_grouped(documents):
    base = prose(1, 6000).split()
    docs = documents([" ".join(base), " ".join([*base, "end"]), prose(2, 400), *ODD, " ".join(base).upper()])
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert rows[0] == rows[1] == rows[10] == 0 and rows[2] == 2
    assert rows[3] == rows[4] == rows[5] == 3  # texts without words
    assert rows[6] == rows[7] == 6
    kept = simhash.keep_first(docs, simhash.near_duplicates(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(rows.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(documents([])).count() == 0


def test_repeated_passages_are_found_whole(documents):
    shared, short = prose(10, 70), prose(11, 40)
    texts = [f"{prose(k, 90)} {shared}\n{prose(k + 50, 60)} {short}" for k in range(5)] + [prose(99, 300), *ODD, f"{shared} {shared}"]
    docs = documents(texts)
    found = repeats.find_repeats(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 4, 13}
    assert all(r["other_id"] < r["doc_id"] and r["n_words"] == 70 for r in rows)
    assert all(r["start"] == 90 for r in rows if r["doc_id"] < 5)
    left = {r["doc_id"]: r["text"] for r in repeats.drop_repeats(docs, found).collect()}
    assert shared in left[0] and all(left[k] == f"{prose(k, 90)} {prose(k + 50, 60)} {short}" for k in range(1, 5))
    assert 13 not in left or shared not in left[13]
    assert all(left[k] == texts[k] for k in range(5, 13))  # texts without repeats stay as they are
    assert repeats.find_repeats(documents([])).count() == 0


def test_equal_substrings_share_phrases(documents):
    middle = prose(3, 300)
    a, b, c, d = phrases.fingerprints([f"{prose(4, 20)} {middle}".encode(), f"x{middle} {prose(5, 20)}".encode(), prose(6, 300).encode(), b""])
    assert phrases.likeness(a, b) > 0.6 and phrases.likeness(a, c) < 0.15 and phrases.likeness(d, d) == 1.0
    assert phrases.fingerprints([f"{prose(4, 20)} {middle}".encode()]) == [a]  # whatever is parsed along with it


def test_each_document_meets_the_next(documents):
    texts = [prose(k, 40) for k in range(9)] + ODD
    rows = {r["doc_id"]: r for r in phrases.compare_with_edits(documents(texts)).collect()}
    plain = [t or "" for t in texts]
    prints = phrases.fingerprints([t.encode() for t in plain])
    for k, text in enumerate(plain):
        following = (k + 1) % len(plain)
        edited = phrases.fingerprints([phrases.half_replaced(text, plain[following]).encode()])[0]
        assert (rows[k]["n_chars"], rows[k]["fingerprint"], rows[k]["edited_fingerprint"]) == (len(text), prints[k], edited)
        assert rows[k]["near_next"] == phrases.likeness(prints[k], prints[following])
    assert phrases.compare_with_edits(documents([])).count() == 0


def test_repeats_among_rows_without_an_id(spark):
    rows = [(None, prose(1, 80)), (3, prose(1, 80)), (None, prose(1, 80)), (5, prose(1, 80))]
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["other_id"], r["n_words"]) for r in found] == [(5, 3, 80)]

"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases again and again: first its bytes, then the
phrases of the level before. Deterministic coin tossing decides where: every
symbol takes the number and value of the lowest bit in which it differs from its
left neighbour, and after a few rounds the symbols are so small that local minima
lie close together. A cut depends only on a few symbols around it, so equal
substrings get equal phrases inside, wherever they stand. Runs of one symbol
become a single symbol with a count first.

A fingerprint deals the hashed phrase names of two levels into ``SLOTS`` slots and
keeps a byte of the least in each; equal slots estimate the share of common phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.indexing import range_bucket
from marquee.llm.words import arrow_schema, as_batch, as_bytes, map_batches, mixed
from marquee.session import ship_package

SLOTS = 64
#: Levels whose names enter a fingerprint; their phrases have about 10 and 30 bytes.
LEVELS = (2, 3)
#: Bytes of text that are parsed together.
TOGETHER = 1 << 20

_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, dtype=np.uint64))


def toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels of 0 to 5 that still differ between neighbours; ``first`` marks where a text begins."""
    bits = labels.dtype.itemsize * 8
    while bits > 3:
        left = np.concatenate([labels[:1], labels[:-1]])
        differ = labels ^ left
        differ[first] = 1
        lowest = differ & (~differ + labels.dtype.type(1))
        at = np.bitwise_count(lowest - labels.dtype.type(1))
        labels = (2 * at + ((labels & lowest) != 0)).astype(np.uint8)
        bits = (2 * bits - 1).bit_length()
    return labels


def parse(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and texts of the phrases one level up; ``texts`` numbers the text of each symbol, in order."""
    if not len(names):
        return names.astype(np.uint64), texts
    start = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])]))
    runs = np.diff(np.append(start, len(names)))
    symbols, texts = names[start], texts[start]
    first = np.concatenate([[True], texts[1:] != texts[:-1]])
    small = toss(symbols, first)
    low = np.concatenate([[False], (small[1:-1] < small[:-2]) & (small[1:-1] < small[2:]), [False]])[: len(small)]
    low[:-1] &= ~first[1:]  # the last symbol of a text must not look into the next text
    cuts = np.flatnonzero(low | first)
    place = np.arange(len(symbols)) - np.repeat(cuts, np.diff(np.append(cuts, len(symbols))))
    parts = mixed(symbols.astype(np.uint64) + runs.astype(np.uint64) * _POWERS[1]) * _POWERS[place]
    return mixed(np.add.reduceat(parts, cuts)), texts[cuts]


def fingerprints(data: list[bytes]) -> list[str]:
    """The fingerprint of each text in hexadecimal digits; all zero for an empty text."""
    names = np.frombuffer(b"".join(data), np.uint8)
    texts = np.repeat(np.arange(len(data)), [len(x) for x in data])
    none = np.uint64(2**64 - 1)
    least = np.full(len(data) * SLOTS, none)
    for level in range(1, max(LEVELS) + 1):
        names, texts = parse(names, texts)
        if level in LEVELS:
            hashed = mixed(names + np.uint64(level))
            np.minimum.at(least, texts * SLOTS + (hashed % np.uint64(SLOTS)).astype(np.int64), hashed)
    least = least.reshape(-1, SLOTS)
    some = (least != none).any(axis=1)
    least[~some] = 0
    # A slot that no phrase fell into takes over the one beside it.
    while (empty := least == none).any():
        least = np.where(empty, np.roll(least, 1, axis=1), least)
    digits = np.where(some[:, None], mixed(least) >> np.uint64(40), 0).astype(np.uint8).tobytes().hex()
    return [digits[2 * SLOTS * i : 2 * SLOTS * (i + 1)] for i in range(len(data))]


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases, 0 to 1; 1 for equal fingerprints."""
    equal = sum(x == y for x, y in zip(bytes.fromhex(a), bytes.fromhex(b))) / SLOTS
    return max(0.0, (equal - 1 / 256) / (1 - 1 / 256))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``fingerprint`` of every whole text; a null text counts as empty. Equal texts have equal fingerprints."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column("data").to_pylist()
        return {"id": batch.column("id"), "fingerprint": [p for own in together(texts) for p in fingerprints(own)]}

    return map_batches(as_bytes(docs, id_col, text_col), lambda: work, f"id {id_type}, fingerprint string").withColumnRenamed("id", id_col)


def together(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Groups of texts that are parsed in one go."""
    own, held = [], 0
    for x in texts:
        if own and held + len(x) > TOGETHER:
            yield own
            own, held = [], 0
        own.append(x)
        held += len(x)
    if own:
        yield own


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How like each text's fingerprint is to that of a half-replaced text and of the next document.

    The next document is the one of next higher id, and the first for the last;
    rows of equal id follow one another by a hash of their text. Returns id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text counts as empty; a single document is its own next one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = as_bytes(docs, id_col, text_col)
    rows = rows.withColumn("bucket", range_bucket(docs.select(F.col(id_col).alias("id")), "id"))
    # The first document of each bucket, one row a bucket, also goes last into the bucket before.
    firsts = rows.groupBy("bucket").agg(F.min("id").alias("id")).orderBy("bucket").collect()
    if not firsts:
        firsts = []
    before = [(firsts[k]["id"], firsts[k - 1]["bucket"]) for k in range(len(firsts))]
    id_type = docs.schema[id_col].dataType.simpleString()
    tails = rows.drop("bucket").join(F.broadcast(spark.createDataFrame(before, f"id {id_type}, bucket int")), "id")
    ordered = (
        rows.withColumn("tail", F.lit(False)).unionByName(tails.withColumn("tail", F.lit(True)))
        .repartition("bucket").sortWithinPartitions("bucket", "tail", "id", F.xxhash64("data"))
    )
    schema = (
        f"id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    arrow = arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "data", "bucket", "tail"))):
                held.append(row)
                size += len(row[1])
                if size > TOGETHER and len(held) > 1:
                    yield as_batch(_compared(held), arrow)
                    held, size = held[-1:], len(row[1])
        yield as_batch(_compared(held), arrow)

    return ordered.select("id", "data", "bucket", "tail").mapInArrow(compare, schema).withColumnRenamed("id", id_col)


def _compared(rows: list[tuple]) -> dict[str, list]:
    """All rows but the last, each compared with the row after it."""
    own = fingerprints([r[1] for r in rows])
    at = [k for k, (a, b) in enumerate(zip(rows, rows[1:])) if not a[3] and a[2] == b[2]]
    texts = [rows[k][1].decode("utf-8", "replace") for k in at]
    edited = [half_replaced(x, rows[k + 1][1].decode("utf-8", "replace")).encode("utf-8", "replace") for x, k in zip(texts, at)]
    changed = fingerprints(edited)
    return {
        "id": [rows[k][0] for k in at],
        "n_chars": [len(x) for x in texts],
        "edited_sha256": [hashlib.sha256(x).hexdigest() for x in edited],
        "fingerprint": [own[k] for k in at],
        "edited_fingerprint": changed,
        "near_edited": [likeness(own[k], x) for k, x in zip(at, changed)],
        "near_next": [likeness(own[k], own[k + 1]) for k in at],
    }

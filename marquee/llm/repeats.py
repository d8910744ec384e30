"""Passages that repeat across documents, by a sparse suffix array.

1. Of every ``STEP`` neighbouring positions in a text, the one whose next words
   have the least hash is retained. The choice depends on content alone, so two
   copies of a passage retain the same suffixes wherever they stand.
2. The retained suffixes are sorted by a hash of their first words, then by
   document. A range sort spreads even one very common passage over many tasks.
   Each suffix is compared with its neighbour from an earlier document.
3. The texts of matching neighbours are brought together, and every match is
   extended word by word to the left and to the right.

Neighbours share most of ``MIN_WORDS`` words before the extension; what stays
shorter than that after it is let go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, as_bytes, map_batches, stored, window_hashes
from marquee.session import ship_package

MIN_WORDS = 50
#: Neighbouring positions of which one is retained, and the words whose hash decides.
STEP, GRAM = 24, 8


def retained(hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the stretches to compare, and their hashes.

    Any repeat of ``least`` words retains a position at which it goes on for
    ``least - STEP + 1`` words. It also covers a stretch half a step longer that
    starts there or half a step before, so both are compared.
    """
    last = len(hashes) - (least - STEP + 1)
    grams = window_hashes(hashes, GRAM)[: last + 1]
    if len(hashes) < least:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    picked = np.unique(
        np.lib.stride_tricks.sliding_window_view(grams, STEP).argmin(axis=1) + np.arange(len(grams) - STEP + 1)
    )
    keys = window_hashes(hashes, least - STEP // 2 + 1)
    at = np.union1d(picked, picked - STEP // 2)
    at = at[(at >= 0) & (at < len(keys))]
    return at, keys[at]


def extend(mine: np.ndarray, other: np.ndarray, at: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Longest equal stretches around matching positions: start, start in the other text, and length."""
    out, covered = [], 0
    for p, q in sorted(at):
        if p < covered:
            continue
        n = min(len(mine) - p, len(other) - q)
        right = _equal(mine[p : p + n], other[q : q + n])
        n = min(p, q)
        left = _equal(mine[p - n : p][::-1], other[q - n : q][::-1])
        if right and left + right >= least:
            out.append((p - left, q - left, left + right))
            covered = p + right
    return out


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many values are equal from the start; looks at short stretches first."""
    done, size = 0, 64
    while done < len(a):
        differ = a[done : done + size] != b[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(differ), size * 4
    return done


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document holds too.

    One row per passage and document that repeats it: id, ``other_id`` (an earlier
    document, by id), ``start`` and ``other_start`` (in words, from 0) and
    ``n_words``. Words are compared exactly; white space between them is not. Ids
    are unique integers. Passages that only repeat within one document are no
    repeats. Null and short texts have none. Rows without an id are left out, as no
    row of the result could name them; give them one first to have them compared.
    """
    if min_words < 2 * STEP:
        raise ValueError(f"a repeat needs {2 * STEP} words or more")
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).where("_id is not null")

    def suffixes():
        hashes = WordHashes()

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = [retained(hashes.of(x.split()), min_words) for x in batch.column("data").to_pylist()]
            return {
                "key": np.concatenate([k for _, k in found]).view(np.int64),
                "id": np.repeat(batch.column("id").to_numpy(), [len(k) for _, k in found]),
                "at": np.concatenate([p for p, _ in found]).astype(np.int32),
            }

        return work

    array = map_batches(as_bytes(texts, "_id", "_text"), suffixes, "key bigint, id bigint, at int")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = array.repartitionByRange(partitions, "key", "id").sortWithinPartitions("key", "id", "at")
    matches = stored(_neighbours(ordered), "repeats")
    # The ends of the partitions, two rows of each, still have to be compared with one another.
    ends = matches.where("edge").select("key", "id", "at").toPandas().sort_values(["key", "id", "at"])
    before = ends.shift()
    across = ends.assign(other_id=before["id"], other_at=before["at"])[(ends["key"] == before["key"]) & (ends["id"] != before["id"])]
    found = matches.where("not edge").select("id", "at", "other_id", "other_at")
    if len(across):
        found = found.unionByName(docs.sparkSession.createDataFrame(
            across[["id", "at", "other_id", "other_at"]].astype("int64"), "id bigint, at bigint, other_id bigint, other_at bigint"
        ).withColumns({c: F.col(c).cast("int") for c in ("at", "other_at")}))
    pairs = found.groupBy("id", "other_id").agg(F.collect_list(F.struct("at", "other_at")).alias("places"))
    data = texts.where("_text is not null").select(F.col("_id").alias("id"), F.col("_text").cast("binary").alias("data"))
    others = data.select(F.col("id").alias("other_id"), F.col("data").alias("other"))

    def stretches():
        def hashed(data: bytes) -> np.ndarray:
            words = data.split()
            return np.fromiter(map(hash, words), np.int64, len(words))

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            rows = []
            for mine, other, data, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "other_id", "data", "other", "places"))):
                at = [(p["at"], p["other_at"]) for p in places]
                rows += [(mine, other, *x) for x in extend(hashed(data), hashed(text), at, min_words)]
            return {c: [r[k] for r in rows] for k, c in enumerate(("id", "other_id", "start", "other_start", "n_words"))}

        return work

    return map_batches(
        pairs.join(data, "id").join(others, "other_id"), stretches,
        "id bigint, other_id bigint, start int, other_start int, n_words int",
    ).withColumnRenamed("id", id_col)


def _neighbours(ordered: DataFrame) -> DataFrame:
    """Suffixes whose key a neighbour from an earlier document shares, and the ends of each partition."""
    ship_package(ordered.sparkSession)

    def compare(batches):
        last = pd.DataFrame({"key": [], "id": [], "at": []}, dtype="int64")
        first = True
        for batch in batches:
            if not len(batch):
                continue
            # The last document's rows of the batch before come along, as neighbours of what follows.
            rows = pd.concat([last, batch], ignore_index=True)
            key, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])])
            before = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0)) - 1
            hit = np.flatnonzero((before >= 0) & (key[before] == key) & (np.arange(len(rows)) >= len(last)))
            out = rows.iloc[hit].assign(other_id=ids[before[hit]], other_at=rows["at"].to_numpy()[before[hit]], edge=False)
            if first:
                yield rows.iloc[[0]].assign(other_id=0, other_at=0, edge=True)
                first = False
            yield out
            group = np.flatnonzero(new)[-1]
            last = rows.iloc[[*range(max(group - 1, 0), group), group]] if group else rows.iloc[[0]]
        if not first:
            yield last.iloc[[-1]].assign(other_id=0, other_at=0, edge=True)

    return ordered.mapInPandas(compare, "key bigint, id bigint, at int, other_id bigint, other_at int, edge boolean")


def drop_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that ``repeats`` names; the earliest copy of each stays.

    The words before and after a gap are joined by the white space that stood
    before it. A document that has no word left is dropped; one without repeats is
    handed on as it is. Columns are those of ``docs``.
    """
    gaps = repeats.groupBy(F.col(id_col).alias("_gap_id")).agg(F.collect_list(F.struct("start", "n_words")).alias("_gaps"))
    joined = docs.join(gaps, F.col(id_col) == F.col("_gap_id"), "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gaps: pd.Series) -> pd.Series:
        return pd.Series([without(t, [(g["start"], g["n_words"]) for g in x]) for t, x in zip(texts, gaps)], dtype=object)

    ship_package(docs.sparkSession)
    untouched = joined.where("_gaps is null").select(*[F.col(f"`{c}`") for c in docs.columns])
    shortened = joined.where("_gaps is not null").withColumn(text_col, cut(F.col(text_col), F.col("_gaps")))
    return untouched.unionByName(shortened.where(F.col(text_col) != "").select(*[F.col(f"`{c}`") for c in docs.columns]))


def without(text: str, gaps: list[tuple[int, int]]) -> str:
    """A text without the given stretches of words; empty if no word is left."""
    data = text.encode("utf-8", "replace")
    blank = np.isin(np.frombuffer(data, np.uint8), list(b" \t\n\v\f\r"))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts = np.append(edges[::2], len(data))
    keep = np.ones(len(data), dtype=bool)
    for start, n in gaps:
        keep[starts[start] : starts[min(start + n, len(starts) - 1)]] = False
    left = np.frombuffer(data, np.uint8)[keep].tobytes()
    return left.decode("utf-8", "replace") if left.split() else ""

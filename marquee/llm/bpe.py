"""Byte-level BPE encoding with a bitmap rank queue, and decoding.

A text is split by a pattern; each piece starts as single bytes, and the
neighbouring pair of least rank, leftmost first, is merged until no pair has a
rank. The pairs wait in buckets, one per rank, and a bitmap of two levels marks
the buckets in use, so the next rank is a find-first-set away however long the
piece is. Merges only touch the two neighbours in a linked list of offsets; the
entries that they leave behind in other buckets are skipped when met.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.words import as_bytes, map_batches

#: The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A word of the bitmap holds 256 ranks.
_SHIFT, _MASK = 8, 255
#: Pieces in a generation of those that an encoder remembers.
_GENERATION = 450_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 text and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def default_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


class Encoder(dict):
    """Pieces of text to their ids as packed 32-bit integers.

    Recent pieces are remembered in two generations: when the younger is full, it
    takes the place of the older, and pieces met again move up.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks, self.older = ranks, {}
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.merge(piece.encode("utf-8", "replace"))).tobytes()
        if len(piece) < 64:
            if len(self) >= _GENERATION:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece. This runs for every rare word of a corpus, so the queue is written out in it."""
        rank_of, n = self.ranks.get, len(piece)
        if (whole := rank_of(piece)) is not None:
            return [whole]
        # Parts are known by the offset of their first byte; waiting has the rank of each with its neighbour.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
        waiting.append(None)
        # The queue: positions by rank, a bit for each rank in use, and a bit for each word of such bits.
        buckets: dict[int, list[int]] = {}
        for i, rank in enumerate(waiting):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
        words: dict[int, int] = {}
        summary = 0
        for rank in buckets:
            word = rank >> _SHIFT
            words[word] = words.get(word, 0) | 1 << (rank & _MASK)
            summary |= 1 << word
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << _SHIFT) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                del buckets[rank]
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if waiting[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            waiting[j] = waiting[i] = None
            p = before[i]
            if k < n:
                before[k] = i
                waiting[i] = rank_of(piece[i : after[k]])
            if p >= 0:
                waiting[p] = rank_of(piece[p:k])
            for at in (i, p):
                if at >= 0 and (new := waiting[at]) is not None:
                    if new in buckets:
                        heappush(buckets[new], at)
                    else:
                        buckets[new] = [at]
                        word = new >> _SHIFT
                        words[word] = words.get(word, 0) | 1 << (new & _MASK)
                        summary |= 1 << word
        out, i, ranks = [], 0, self.ranks
        while i < n:
            j = after[i]
            out.append(ranks[piece[i:j]])
            i = j
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


_kept: list[Encoder] = []


def encoder_for(ranks: Mapping[bytes, int]) -> Encoder:
    """The encoder of this process for ``ranks``, with the pieces that earlier tasks left in it."""
    if not _kept or _kept[0].ranks is not ranks:
        _kept[:] = [Encoder(ranks)]
    return _kept[0]


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every whole text as token ids: id and ``ids``, without special tokens.

    A null or empty text has no ids. Rows are encoded one by one, so repeated ids
    or texts change nothing.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = _share(docs.sparkSession, ranks)

    def make():
        encoder = encoder_for(shared.value)

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            packed = [encoder.encode(x.decode("utf-8", "replace")) for x in batch.column("data").to_pylist()]
            return {"id": batch.column("id"), "ids": _lists([len(x) // 4 for x in packed], pa.array(np.frombuffer(b"".join(packed), np.int32)))}

        return work

    return map_batches(as_bytes(docs, id_col, text_col), make, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for as column ``into``; null or no ids give no bytes.

    An id outside the vocabulary raises ``KeyError``. All other columns are kept;
    one named like ``into`` is replaced.
    """
    shared = _share(encoded.sparkSession, ranks)
    kept = encoded.drop(into) if into != ids_col else encoded
    names = kept.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{into}` binary"])

    def make():
        tokens = {rank: token for token, rank in shared.value.items()}

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [b"".join(map(tokens.__getitem__, x)) if x else b"" for x in _each(batch.column(ids_col))]
            return {**{n: batch.column(n) for n in names}, into: texts}

        return work

    return map_batches(kept, make, schema, sized_by=ids_col)


def _share(spark: SparkSession, ranks: Mapping[bytes, int]):
    """The vocabulary on every executor, once; its size is that of the rank file."""
    return spark.sparkContext.broadcast(dict(ranks))


def _lists(lengths: list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)


def _each(lists: pa.Array):
    """The lists of a column as Python lists, one at a time."""
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return (values[a:b].tolist() for a, b in zip(ends, ends[1:]))

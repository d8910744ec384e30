"""Binary files of token ids: patched frame-of-reference blocks with an index.

A file holds the ids of its documents one after the other, in blocks of ``BLOCK``
ids. Of each block the least id is subtracted, and the rest is packed at the width that
holds nine of ten of them; the others stand whole in a list of exceptions. A footer
has the start of every block and the length of every document, so any stretch of ids is
read without what stands before it.

    magic | blocks | block starts | lengths | ids | counts | magic

``token_blocks`` is a Spark data source. Each task writes a file under a name of its
own, and ``index.json`` names those that count, in order, once all are written: files of
lost or repeated tasks are never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from marquee.llm.phrases import together
from marquee.llm.words import as_bytes
from marquee.session import ship_package

MAGIC = b"TOKENS01"
BLOCK = 4096
#: Share of a block's ids that its width holds.
SHARE = 0.9
#: The id that ends a document.
END = 1
#: Ids that are packed or read together.
_TOGETHER = 1 << 20

_HEAD = struct.Struct("<IHHB")  # least id, ids, exceptions, width
_COUNTS = struct.Struct("<QQQQ")  # ids, documents, documents without an id, start of the footer


def pack(ids: np.ndarray) -> bytes:
    """One block: at most ``BLOCK`` unsigned 32-bit ids."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    bits = np.frexp(rest.astype(np.float64))[1]
    width = int(np.partition(bits, at := int(SHARE * (len(bits) - 1)))[at])
    high = np.flatnonzero(bits > width)
    packed = np.packbits(np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"), bitorder="little") if width else b""
    return _HEAD.pack(int(least), len(ids), len(high), width) + bytes(packed) + high.astype("<u2").tobytes() + rest[high].tobytes()


def unpack(block: bytes) -> np.ndarray:
    """The ids of one block."""
    least, n, exceptions, width = _HEAD.unpack_from(block)
    size = -(-n * width // 8)
    rest = np.zeros((n, 4), np.uint8)
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, size, _HEAD.size), count=n * width, bitorder="little")
        packed = np.packbits(bits.reshape(n, width), axis=1, bitorder="little")
        rest[:, : packed.shape[1]] = packed
    ids = rest.view("<u4").reshape(-1)
    at = _HEAD.size + size
    ids[np.frombuffer(block, "<u2", exceptions, at)] = np.frombuffer(block, "<u4", exceptions, at + 2 * exceptions)
    return ids + np.uint32(least)


class TokenFile:
    """Reads any stretch of ids of one file."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(_COUNTS.size + len(MAGIC), size - _COUNTS.size - len(MAGIC))
        if tail[_COUNTS.size :] != MAGIC:
            raise ValueError(f"{path} is no whole file of token ids")
        self.n_ids, n_docs, self.without_id, footer = _COUNTS.unpack_from(tail)
        n_blocks = -(-self.n_ids // BLOCK)
        data = self.file.read_at(size - footer, footer)
        self.blocks = np.append(np.frombuffer(data, "<u8", n_blocks), footer)
        self.lengths = np.frombuffer(data, "<u8", n_docs, 8 * n_blocks)
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, 8 * (n_blocks + n_docs))

    def read(self, start: int, n: int) -> np.ndarray:
        """The ``n`` ids from ``start`` on, counted within the file."""
        if not n:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (start + n - 1) // BLOCK
        begin = int(self.blocks[first])
        data = self.file.read_at(int(self.blocks[last + 1]) - begin, begin)
        cuts = (self.blocks[first : last + 2] - np.uint64(begin)).astype(int)
        ids = np.concatenate([unpack(data[a:b]) for a, b in zip(cuts, cuts[1:])])
        return ids[start - first * BLOCK : start - first * BLOCK + n]


def located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")


@dataclass
class Written(WriterCommitMessage):
    partition: int
    name: str
    n_ids: int
    n_docs: int


class TokenWriter(DataSourceArrowWriter):
    """Encodes rows of ``doc_id`` and ``data`` (texts as UTF-8) and writes their ids, one file a task."""

    def __init__(self, path: str, tokenizer: str):
        self.path, self.tokenizer = path, tokenizer

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = located(self.path)
        partition, encode, end = TaskContext.get().partitionId(), word_encoder(self.tokenizer).encode, array("I", [END]).tobytes()
        name = f"part-{partition:05d}-{uuid.uuid4().hex}.tokens"
        files.create_dir(folder, recursive=True)
        blocks, lengths, doc_ids, without_id, held = array("Q"), array("Q"), array("q"), 0, bytearray()
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            out.write(MAGIC)

            def put(size: int) -> None:
                ids = np.frombuffer(bytes(held[: 4 * size]), "<u4")
                for at in range(0, size, BLOCK):
                    blocks.append(out.tell())
                    out.write(pack(ids[at : at + BLOCK]))
                del held[: 4 * size]

            for batch in iterator:
                ids = batch.column("doc_id")
                without_id += ids.null_count
                doc_ids.extend(ids.fill_null(0).to_pylist())
                for encoded in encode(batch.column("data").to_pylist()):
                    lengths.append(len(encoded) // 4 + 1)
                    held += encoded + end
                    if len(held) >= 4 * _TOGETHER:
                        put(len(held) // 4 // BLOCK * BLOCK)
            put(len(held) // 4)
            footer = b"".join(x.tobytes() for x in (blocks, lengths, doc_ids))
            out.write(footer + _COUNTS.pack(n_ids := sum(lengths), len(lengths), without_id, out.tell()) + MAGIC)
        return Written(partition, name, n_ids, len(lengths))

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = located(self.path)
        files.create_dir(folder, recursive=True)
        parts = sorted((m for m in messages if m and m.n_docs), key=lambda m: m.partition)
        starts = accumulate((m.n_ids for m in parts), initial=0)
        index = [{"file": m.name, "start": s, "ids": m.n_ids, "documents": m.n_docs} for m, s in zip(parts, starts)]
        with files.open_output_stream(f"{folder}/index.json", compression=None) as out:
            out.write(json.dumps(index).encode())


@dataclass
class Part(InputPartition):
    name: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Part]:
        files, folder = located(self.path)
        with files.open_input_stream(f"{folder}/index.json", compression=None) as index:
            return [Part(p["file"], p["start"]) for p in json.loads(index.read())] or [Part("", 0)]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        files, folder = located(self.path)
        file = TokenFile(files, str(PurePosixPath(folder) / partition.name))
        ends = np.concatenate([[0], np.cumsum(file.lengths)]).astype(np.int64)
        at = 0
        while at < len(file.lengths):
            # As many documents as come to about a million ids, or a single longer one.
            stop = max(at + 1, min(at + 10_000, int(np.searchsorted(ends, ends[at] + _TOGETHER, "right")) - 1))
            ids = file.read(int(ends[at]), int(ends[stop] - ends[at]))
            offsets = ((ends[at : stop + 1] - ends[at]) * 4).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(file.doc_ids[at:stop], pa.int64(), mask=np.arange(at, stop) < file.without_id),
                pa.array(ends[at:stop] + partition.start),
                pa.BinaryArray.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())]),
            ], names=["doc_id", "start", "ids"])
            at = stop


class TokenBlocks(DataSource):
    """``token_blocks``: takes doc_id and texts, and gives doc_id, start (ids before it in all files) and ids."""

    @classmethod
    def name(cls) -> str:
        return "token_blocks"

    def schema(self) -> str:
        return "doc_id bigint, start bigint, ids binary"

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options["path"], self.options["tokenizer"])

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"])


class WordEncoder:
    """Encodes texts word by word, for tokenizers that ignore case and white space.

    The ids of a text are then those of its words, and each word has to be encoded only
    once. A final punctuation mark after a letter or digit counts as a word, so that fewer
    words reach the tokenizer. Recent words are remembered in two generations; words met
    again move up into the younger one.
    """

    GENERATION = 500_000

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.ids_of = encode
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as packed 32-bit integers."""
        for some in together(texts):
            yield from self._encoded(some)

    def _encoded(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.GENERATION:
            self.known, self.older = {}, self.known
        # Special tokens keep their letters; all else is the same in lower case.
        texts = [(x if b"<|" in x else x.lower()).split() for x in texts]
        new = set().union(*texts).difference(self.known)
        parts = {}
        for word in new:
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
            else:
                marked = word[-1:] in b".,;:!?" and word[-2:-1].isalnum()
                parts[word] = (word[:-1], word[-1:]) if marked else (word,)
        alone = list({p for own in parts.values() for p in own}.difference(self.known))
        for word, ids in zip(alone, self.ids_of(alone)):
            self.known[word] = array("I", ids).tobytes()
        for word, own in parts.items():
            self.known[word] = b"".join([self.known[p] for p in own])
        ids = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for word in [w for w in {*new, *alone} if len(w) > 64]:
            del self.known[word]
        return ids


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file, with the words that earlier tasks left in it."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        model = tokenizer.model

        def encode(words: list[bytes]) -> list[list[int]]:
            # Plain letters reach the model as they are; anything else goes through the whole tokenizer.
            plain = [w.isalpha() and w.islower() for w in words]
            others = [w.decode("utf-8", "replace") for w, p in zip(words, plain) if not p]
            ids = (e.ids for k in range(0, len(others), 500) for e in tokenizer.encode_batch_fast(others[k : k + 500], add_special_tokens=False))
            return [[t.id for t in model.tokenize(w.decode())] if p else next(ids) for w, p in zip(words, plain)]

        _encoders[path] = WordEncoder(encode)
    return _encoders[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids, each text ended by ``END``, into a new folder in the order of the integer ids.

    Null texts count as empty and have the end alone. Null ids come first; rows
    with equal ids follow one another by a hash of their text. ``tokenizer`` is the path of a
    tokenizer file that ignores case and white space, to be found under the same path by every executor.
    """
    _register(docs.sparkSession)
    rows = as_bytes(docs, id_col, text_col).select(F.col("id").cast("long").alias("doc_id"), "data", F.xxhash64("data").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "data")
    ordered.write.format("token_blocks").option("tokenizer", tokenizer or default_tokenizer()).mode("append").save(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary, unsigned 32-bit integers) of a written folder."""
    _register(spark)
    return spark.read.format("token_blocks").load(path)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(TokenBlocks)

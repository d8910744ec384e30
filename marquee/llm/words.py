"""Words and Arrow batches, as the text operators share them.

A word is a run of characters other than space and the five ASCII control
characters tab to carriage return. On UTF-8 bytes that is what ``bytes.split()``
cuts at, so the operators work on bytes and never decode a text to count it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import run_dir, ship_package
from marquee.sources.store import write_snapshot

#: The same words as a regular expression, for built-in functions.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared folder and return it as read back."""
    return write_snapshot(df, run_dir(df.sparkSession, job), "table")


def with_position(table: DataFrame, into: str = "position") -> DataFrame:
    """Add the place of each row, from 0, in the order in which a table read from Parquet was written.

    Spark reads files in an order of its own, so the place comes from the numbers
    in their names and the row within the file. One row per file is collected.
    """
    file = F.col("_metadata.file_name")
    sizes = {r["file"]: r["count"] for r in table.groupBy(file.alias("file")).count().collect()}
    names = sorted(sizes, key=lambda name: [int(x) if x.isdigit() else x for x in re.split(r"([0-9]+)", name)])
    starts = accumulate((sizes[x] for x in names), initial=0)
    first = table.sparkSession.createDataFrame(list(zip(names, starts)), "_file string, _first bigint")
    placed = table.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_at")).join(F.broadcast(first), "_file")
    return placed.withColumn(into, F.col("_first") + F.col("_at")).drop("_file", "_first", "_at")


def with_row_key(docs: DataFrame, id_col: str = "doc_id", into: str = "_row") -> DataFrame:
    """Add a bigint that no two rows share, in the order of the integer ids, with null ids last.

    Ids that are unique serve as they are. Otherwise the rows are sorted and written
    once, so that each keeps its number however often the table is read.
    """
    key = F.col(id_col).cast("long")
    if docs.groupBy(key.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(into, key)
    # The second column parts rows with equal ids, so that very many of them still spread over tasks.
    ordered = docs.withColumn(into, F.monotonically_increasing_id()).orderBy(key.asc_nulls_last(), into)
    return stored(ordered.withColumn(into, F.monotonically_increasing_id()), "row-keys")


def id_hash_mod(id_col: str | Column, n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: the rule that fixes folds."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(c.cast("string")) % n


def as_bytes(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Columns ``id`` and ``data`` (UTF-8 bytes, empty for a null text), and ``more``."""
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data"), *more
    )


def slices(batch: pa.RecordBatch, column: str = "data") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a few megabytes of text or lists, or one long row."""
    sized = batch.column(column)
    lengths = pc.list_value_length(sized) if pa.types.is_list(sized.type) else pc.binary_length(sized)
    start = held = 0
    for i, n in enumerate(lengths.fill_null(0).to_numpy(zero_copy_only=False)):
        if held and held + n > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def map_batches(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
    schema: str,
    sized_by: str = "data",
) -> DataFrame:
    """Run a function over slices of Arrow batches, once prepared for each task.

    ``make()`` runs in the task and returns a function from a batch to columns.
    ``sized_by`` names the text or list column that makes up most of a row.
    """
    ship_package(df.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in slices(batch, sized_by):
                yield as_batch(work(piece), arrow)

    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """Words to 64-bit hashes that are the same in every process; the words met first are remembered."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` neighbouring 64-bit values, in as many passes as ``width`` has bits."""
    n = len(values) - width + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    out, done, part, size = np.zeros(n, dtype=np.uint64), 0, values, 1
    while True:
        if width & size:
            out = mixed(out) + part[done : done + n]
            done += size
        if 2 * size > width:
            return mixed(out)
        part = mixed(part[:-size]) + part[size:]
        size *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Tally:
    """Counts that a task gathers: ``add`` takes a batch, ``rows`` gives columns, the length bounds memory."""

    def add(self, batch: pa.RecordBatch) -> None: ...

    def rows(self) -> dict[str, object]: ...

    def __len__(self) -> int: ...


def gather(df: DataFrame, make: Callable[[], Tally], schema: str, most: int = 1_000_000) -> DataFrame:
    """Let each task gather a tally over its rows; one that holds ``most`` entries is handed on and begun anew."""
    ship_package(df.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = make()
        for batch in batches:
            for piece in slices(batch):
                tally.add(piece)
                if len(tally) >= most:
                    yield as_batch(tally.rows(), arrow)
                    tally = make()
        yield as_batch(tally.rows(), arrow)

    return df.mapInArrow(run, schema)


def as_batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [a if isinstance(a := columns[f.name], pa.Array) else pa.array(a, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(T.StructType.fromDDL(schema))

"""Live write paths as Structured Streaming jobs with restartable keyed state.

The interaction feed and the rating submissions arrive as files. Each stream
is read with a declared schema and processed in micro-batches with
``foreachBatch``: the last event per key of a batch, by a total order such as
``(ts, event_id)``, is written as a snapshot folder named by the batch id. The
state is the last event per key over all snapshots, so a late event can never
replace a newer one. Every ``MERGE_EVERY`` batches one snapshot takes up all
before it, and readers start from there. Progress is kept in a checkpoint
folder, so after a stop the stream resumes where it left off; a batch replayed
after a crash writes its own snapshot again and changes no other.

The snapshots are the state, so no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import graph as G
from marquee.operators import payloads as P
from marquee.sources.tables import SCHEMAS

SNAPSHOT_PREFIX, MERGED_PREFIX = "batch=", "merged="
MERGE_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, state_root: str, prefix: str = SNAPSHOT_PREFIX) -> list[int]:
    """Batch ids whose snapshot finished writing (it holds a ``_SUCCESS`` marker)."""
    fs, root = _fs(spark, state_root)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def snapshot_path(state_root: str, batch_id: int, prefix: str = SNAPSHOT_PREFIX) -> str:
    return f"{state_root}/{prefix}{batch_id}"


def read_snapshots(spark: SparkSession, state_root: str, empty: DataFrame, until: int | None = None) -> DataFrame:
    """All rows of the latest merged snapshot and of the batches after it, up to batch ``until``."""
    upto = lambda ids: [i for i in ids if until is None or i <= until]
    merged = upto(committed_batches(spark, state_root, MERGED_PREFIX))[-1:]
    later = [i for i in upto(committed_batches(spark, state_root)) if not merged or i > merged[0]]
    paths = [snapshot_path(state_root, i, MERGED_PREFIX) for i in merged] + [snapshot_path(state_root, i) for i in later]
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def resumable_dir(spark: SparkSession, work_dir: str, source: str) -> str:
    """The folder whose progress belongs to the files of ``source`` as they are now.

    A feed grows by new files. When a file that was there before has changed or gone, what was
    read from it no longer holds, and a new folder inside ``work_dir`` begins from the first file.
    """
    fs, path = _fs(spark, source)
    files, found = fs.listFiles(path, True), set()
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "._":
            found.add(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    count = 0
    while True:
        folder = f"{work_dir}/again-{count}" if count else work_dir
        own, seen = _fs(spark, f"{folder}/feed")
        if not own.exists(seen):
            break
        lines = spark.read.text(f"{folder}/feed").collect()
        if {r["value"] for r in lines} <= found:
            break
        count += 1
    out = own.create(seen, True)
    out.write(bytearray("\n".join(sorted(found)), "utf-8"))
    out.close()
    return folder


def run_keyed_stream(
    spark: SparkSession,
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    empty: DataFrame,
    work_dir: str,
    once: bool = False,
    side: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run ``stream`` to the end of its input, keeping the last event per key.

    ``prepare`` turns a raw micro-batch into events holding ``key``, ``order``
    and ``cols``; ``empty`` is the state before the first batch. ``once`` runs
    one micro-batch holding everything available now; otherwise the stream
    runs until its input is used up, in batches of at most ``maxFilesPerTrigger``
    files. Either way it stops, and a later call with the same ``work_dir``
    resumes from the checkpoint. Returns the final state.
    """
    state_root = f"{work_dir}/state"
    keep = list(dict.fromkeys([*key, *order, *cols]))

    def last(rows: DataFrame) -> DataFrame:
        return G.last_per_key(rows.select(*keep), list(key), list(order), [c for c in keep if c not in key]).select(*keep)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites only its own snapshots; earlier ones are only read.
        last(prepare(batch)).write.mode("overwrite").parquet(snapshot_path(state_root, batch_id))
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            last(read_snapshots(spark, state_root, empty, batch_id)).write.mode("overwrite").parquet(
                snapshot_path(state_root, batch_id, MERGED_PREFIX))
        if side is not None:
            side(batch, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return last(read_snapshots(spark, state_root, empty))


def file_stream(spark: SparkSession, name: str, source: str, max_files: int | None = None) -> DataFrame:
    """Raw table ``name`` read as a stream with its declared schema.

    ``source`` is a folder that new files land in, or a single file (read as
    its folder filtered to that file name).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, path = _fs(spark, source)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def interaction_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The interaction feed read as a stream."""
    return file_stream(spark, "interactions", source, max_files)


def payload_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The rating submissions read as a stream."""
    return file_stream(spark, "rating_payloads", source, max_files)


INTERACTION_KINDS = ("rating", "feedback", "quality")

INTERACTION_STATE = (
    "kind string, user_id bigint, movie_id bigint, value_double double, value_text string, "
    "value_int int, ts timestamp_ntz, event_id bigint"
)


def interaction_events(batch: DataFrame) -> DataFrame:
    """Rating, feedback and quality events with their value."""
    return batch.filter(F.col("kind").isin(*INTERACTION_KINDS)).select(
        "kind", "user_id", "movie_id",
        F.when(F.col("kind") == "rating", F.col("rating")).alias("value_double"),
        F.when(F.col("kind") == "feedback", F.col("feedback_type")).alias("value_text"),
        F.when(F.col("kind") == "quality", F.col("quality")).alias("value_int"),
        "ts", "event_id",
    )


def of_known(rows: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows whose user and movie exist.

    Applied when a state is read, not when an event arrives: an event that comes before
    its user or movie counts as soon as both are there.
    """
    return rows.join(users, "user_id", "left_semi").join(movies.select("movie_id"), "movie_id", "left_semi")


def stream_interactions(spark: SparkSession, source: str, users: DataFrame, movies: DataFrame, work_dir: str,
                        max_files: int | None = None, once: bool = False) -> DataFrame:
    """Apply the interaction feed to the rating, feedback and quality edges; returns the edges."""
    empty = spark.createDataFrame([], INTERACTION_STATE)
    state = run_keyed_stream(
        spark, interaction_stream(spark, source, max_files), interaction_events,
        ["kind", "user_id", "movie_id"], ["ts", "event_id"],
        ["value_double", "value_text", "value_int"], empty, work_dir, once,
    )
    return of_known(state, users, movies).select("kind", "user_id", "movie_id", "value_double", "value_text", "value_int", "ts", "event_id")


LIVE_RATING_STATE = "user_id bigint, movie_id bigint, received_at timestamp_ntz, payload_id bigint, rating double"


def stream_rating_payloads(spark: SparkSession, source: str, users: DataFrame, movies: DataFrame, work_dir: str,
                           max_files: int | None = None, once: bool = False) -> DataFrame:
    """Parse streamed payloads and keep the latest entry per known (user, movie).

    Rejected payloads of each batch are written to a side table named by batch.
    Returns the live entries ``(user_id, movie_id, rating, ts)``.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        entries, _ = P.parse_rating_payloads(batch)
        return entries

    def rejected(batch: DataFrame, batch_id: int) -> None:
        _, bad = P.parse_rating_payloads(batch)
        bad.write.mode("overwrite").parquet(f"{work_dir}/rejected/{SNAPSHOT_PREFIX}{batch_id}")

    empty = spark.createDataFrame([], LIVE_RATING_STATE)
    state = run_keyed_stream(
        spark, payload_stream(spark, source, max_files), prepare,
        ["user_id", "movie_id"], ["received_at", "payload_id"], ["rating"], empty, work_dir, once, rejected,
    )
    return of_known(state, users, movies).select("user_id", "movie_id", "rating", F.col("received_at").alias("ts"))

"""Declared schemas of the raw inputs, and readers that never infer types.

Nine raw tables feed the system. Every reader passes its schema to Spark, so
Parquet footers and CSV headers are checked against it rather than trusted,
and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("ts", S)),
    "tags": _schema(("user_id", L), ("movie_id", L), ("tag", S), ("ts", S)),
    "genome_tags": _schema(("tag_id", L), ("tag", S)),
    "genome_scores": _schema(("movie_id", L), ("tag_id", L), ("relevance", D)),
    "links": _schema(("movie_id", L), ("imdb_id", L), ("tmdb_id", L)),
    "movie_metadata": _schema(("tmdb_id", L), ("poster_path", S), ("overview", S)),
    "interactions": _schema(
        ("event_id", L), ("ts", NTZ), ("user_id", L), ("movie_id", L), ("kind", S),
        ("rating", D), ("feedback_type", S), ("quality", I),
    ),
    "rating_payloads": _schema(("payload_id", L), ("user_id", L), ("received_at", NTZ), ("body", S)),
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``base`` with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name, fmt))
    if fmt == "csv":
        return read_csv(spark, table_path(base, name, fmt), name)
    raise ValueError(f"unsupported format {fmt!r}")


def _snake(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


# camelCase column names of the public CSV rating exports, mapped onto ours.
CSV_RENAMES = {"movieId": "movie_id", "userId": "user_id", "tagId": "tag_id",
               "imdbId": "imdb_id", "tmdbId": "tmdb_id", "timestamp": "ts"}


#: Tables whose texts may hold line breaks; the files of all others are split at line ends.
FREE_TEXT = ("movies", "tags", "genome_tags", "movie_metadata", "rating_payloads")


def read_csv(spark: SparkSession, path: str, name: str, null_text: str = "") -> DataFrame:
    """Read a CSV export with a header, selecting columns by header name.

    Fields are read as text and cast to the declared types with ``try_cast``,
    so a malformed number becomes null instead of failing the job. Only
    ``null_text`` is null, by default an empty field: texts such as ``NA`` or
    ``None`` stay values.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", name in FREE_TEXT)
           .option("nullValue", null_text).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False).csv(path))
    renamed = raw.toDF(*[CSV_RENAMES.get(c, _snake(c)) for c in raw.columns])
    schema = SCHEMAS[name]
    return renamed.select(
        [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in renamed.columns
         else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def input_state(spark: SparkSession, base: str) -> tuple:
    """Sizes and modification times of the tables in ``base``: equal as long as none has changed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = [s for s in fs.listStatus(path) if s.getPath().getName().split(".")[0] in SCHEMAS]
    return (base, *sorted((s.getPath().getName(), fs.getContentSummary(s.getPath()).getLength(), s.getModificationTime()) for s in tables))


class Inputs:
    """Lazy access to the nine raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark, self.base, self.fmt = spark, base, fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.fmt)

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @cached_property
    def genome_tags(self) -> DataFrame:
        return self.table("genome_tags")

    @cached_property
    def genome_scores(self) -> DataFrame:
        return self.table("genome_scores")

    @cached_property
    def links(self) -> DataFrame:
        return self.table("links")

    @cached_property
    def movie_metadata(self) -> DataFrame:
        return self.table("movie_metadata")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.table("interactions")

    @cached_property
    def rating_payloads(self) -> DataFrame:
        return self.table("rating_payloads")

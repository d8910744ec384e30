"""From raw documents to token ids: five stages, each a text operator applied to what the one before kept.

``STAGES`` lists them in order. A stage takes the session, the documents so far and
the folder of the input tables, and returns the documents that it keeps, with the
columns they came with; the last returns token ids and positions. ``run`` writes each stage's
result as a table in the shared folder before the next one reads it.

Every row is a document of its own, also where ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, mixing, repeats, simhash, toxicity
from marquee.llm.queries import TOXIC, labelled_documents
from marquee.llm.words import read_documents, stored, with_position, with_row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, judged by a lexicon learned from the labels."""
    lexicon = toxicity.learn_lexicon(labelled_documents(spark, read_documents(spark, data_dir), data_dir))
    return toxicity.keep_clean(docs, lexicon, TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id, or a null id if all are null."""
    rows = with_row_key(docs)
    return simhash.keep_first(rows, simhash.near_duplicates(rows, id_col="_row"), "_row").drop("_row")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds; null ids come last."""
    rows = with_row_key(docs)
    return repeats.drop_repeats(rows, repeats.find_repeats(rows, id_col="_row"), "_row").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as the mixture of sources takes them."""
    rows = with_row_key(docs)
    return mixing.training_order(rows, mixing.mix_sources(rows, id_col="_row"), "_row").drop("_row")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and its ``position`` in training order, which is the order of the table."""
    rows = with_position(docs).select(F.struct("doc_id", "position").alias("row"), "text")
    encoded = bpe.encode_texts(rows, bpe.default_ranks(), "row")
    return encoded.select("row.doc_id", "ids", F.size("ids").alias("n_tokens"), "row.position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixture", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of one folder; returns the encoded corpus, to be trained on by ``position``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs

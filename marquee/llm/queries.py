"""The text operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, language_model, mixing, pages, phrases, quality, repeats, sharding, simhash, token_files, toxicity
from marquee.llm.words import id_hash_mod, read_documents
from marquee.session import run_dir

SHARDS = 24
TOXIC = 0.7


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 24 equal shards by their id alone."""
    placed = sharding.shard_records(read_documents(spark, data_dir), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2 over one and a half times their words."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a lexicon learned on two of three folds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = id_hash_mod("doc_id", 3) == 1
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(labelled_documents(spark, docs, data_dir)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def labelled_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with their toxicity label, without the fold that is held out."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    learned = labels.where((id_hash_mod("doc_id", 3) != 1) & F.col("toxic").isNotNull())
    return docs.select("doc_id", "text").join(learned, "doc_id").select("text", "toxic")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and give digests of both."""
    ranks = bpe.default_ranks()
    both = bpe.decode_ids(bpe.encode_texts(read_documents(spark, data_dir), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by fingerprints of three-word shingles within three bits."""
    found = simhash.near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all documents with the character and word histograms of their language."""
    docs = read_documents(spark, data_dir)
    judged = quality.measure_quality(docs, quality.language_references(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that all documents share with an earlier one."""
    return repeats.find_repeats(read_documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against a half-replaced text and the next document."""
    return phrases.compare_with_edits(read_documents(spark, data_dir))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class model learned on nine of ten folds."""
    docs = read_documents(spark, data_dir)
    held_out = id_hash_mod("doc_id", 10) == 0
    model = language_model.fit_class_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    found = pages.extract_text(raw, "page_id", "html", "url")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents into binary files, and describe what is read back from them."""
    path = f"{run_dir(spark, 'token-files')}/corpus"
    token_files.write_tokens(read_documents(spark, data_dir), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

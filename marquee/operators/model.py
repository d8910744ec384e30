"""The hybrid rating model: fitting, scoring, evaluation, serving adjustments and storage.

A prediction on the normalised scale is the product of a user's and a movie's vector, each
with a bias. A movie's vector is a part of its own plus what a learned, non-linear map makes
of its tags (see ``marquee.operators.factors``), so a movie that is only tagged is scored by
its tags alone, for every user in another way. Scoring all movies for a user is a product
of two matrices per block of users, not a join of users with movies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.indexing import asof_next
from marquee.operators.factors import TagMap, fit_rounds
from marquee.operators.pairs import pair_values
from marquee.operators.products import best_products
from marquee.session import run_dir
from marquee.sources.store import write_snapshot


@dataclass
class Bundle:
    """Everything needed to score: encoders, statistics, tag scaling and fitted parts."""

    user_codes: DataFrame      # user_id, code
    movie_codes: DataFrame     # movie_id, code
    mean: float
    std: float
    columns: list[str]
    scaler: DataFrame          # col, tag, mean, std
    features: DataFrame        # movie_id, features (training tag vectors, scaled)
    users: DataFrame           # user_id, vector (bias and factors)
    movies: DataFrame          # movie_id, vector (every movie of the vocabulary, by its training tags)
    tag_map: TagMap
    rounds: int
    rank: int
    path: str | None = None    # where the bundle was loaded from, if it was


def score(user: str, movie: str, rank: int) -> Column:
    """Both biases and the product of the factors; a missing vector adds nothing.

    Written as a sum of element products rather than ``zip_with``/``aggregate``:
    lambda functions are evaluated row by row outside generated code, while
    element access and arithmetic compile into the surrounding stage.
    """
    x, y = F.col(user), F.col(movie)
    total = F.lit(0.0)
    for i in range(1, rank + 1):
        total = total + x[i] * y[i]
    return F.coalesce(x[0], F.lit(0.0)) + F.coalesce(y[0], F.lit(0.0)) + F.coalesce(total, F.lit(0.0))


def best_iteration(history: DataFrame, patience: int = 3) -> DataFrame:
    """Per run: where early stopping halts and the best round so far at that point.

    The best is the earliest round with the lowest validation loss so far; a
    run stops at the first round ``patience`` rounds after its best.
    """
    val = history.filter(F.col("split") == "validation") if "split" in history.columns else history
    val = val.select("run", "iteration", F.col("val_loss") if "val_loss" in val.columns else F.col("loss").alias("val_loss"))
    # Histories are short (one row per round); the windows run per run.
    upto = Window.partitionBy("run").orderBy("iteration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("run").orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    marked = val.withColumn("_prev_min", F.min("val_loss").over(before)).withColumn(
        "_improve", F.col("_prev_min").isNull() | (F.col("val_loss") < F.col("_prev_min"))
    ).withColumn("_best", F.max(F.when(F.col("_improve"), F.col("iteration"))).over(upto))
    stops = marked.groupBy("run").agg(
        F.coalesce(F.min(F.when(F.col("iteration") - F.col("_best") == patience, F.col("iteration"))),
                   F.max("iteration")).alias("stop_iteration")
    )
    at_stop = marked.join(stops, "run").filter(F.col("iteration") == F.col("stop_iteration")).select(
        "run", "stop_iteration", F.col("_best").alias("best_iteration")
    )
    losses = val.select("run", F.col("iteration").alias("best_iteration"), F.col("val_loss").alias("best_val_loss"))
    return at_stop.join(losses, ["run", "best_iteration"]).select(
        F.col("run").cast("int"), F.col("stop_iteration").cast("int"), F.col("best_iteration").cast("int"), "best_val_loss"
    )


def fit_rating_model(
    train: DataFrame,
    val: DataFrame,
    features: DataFrame,
    n_tags: int,
    rank: int = 50,
    max_rounds: int = 15,
    patience: int = 3,
    seed: int = 42,
) -> tuple[dict, DataFrame]:
    """Fit users, movies and tags together, until the validation loss stops falling.

    ``train`` and ``val`` hold ``(user_id, movie_id, label)``, ``features`` the scaled tag vector of
    every movie to be scored. A ``weight`` in ``train`` says how much a row counts. Returns the fitted parts of a bundle and the history: loss
    and mean absolute error per round and split, of the model that the round would serve.
    """
    spark = train.sparkSession
    weight = F.col("weight") if "weight" in train.columns else F.lit(1.0)
    examples = train.select("user_id", "movie_id", "label", weight.alias("weight"), F.lit(False).alias("held")).unionByName(
        val.select("user_id", "movie_id", "label", F.lit(1.0).alias("weight"), F.lit(True).alias("held")))
    best, history = fit_rounds(examples, features, n_tags, rank, max_rounds, patience, seed)
    # Without ratings to learn from, a movie is what its tags say by the final map.
    rated = best.movies.where("n > 0").select("movie_id", "vector")
    others = best.tag_map.vectors(features.join(rated, "movie_id", "left_anti"))
    movies = write_snapshot(rated.unionByName(others), run_dir(spark, "fit_rating_model"), "movies")
    parts = {"users": best.users, "movies": movies, "tag_map": best.tag_map, "rounds": best.iteration, "rank": rank}
    return parts, spark.createDataFrame([(1, *row) for row in history], "run int, iteration int, split string, loss double, mae double")


def with_current_tags(bundle: Bundle, features: DataFrame) -> DataFrame:
    """``(movie_id, vector)`` of the vocabulary, moved by what has changed in the tags of ``features``."""
    now = bundle.tag_map.vectors(features).withColumnRenamed("vector", "_now")
    trained = bundle.tag_map.vectors(bundle.features).withColumnRenamed("vector", "_then")
    moved = F.zip_with("vector", F.zip_with("_now", "_then", lambda a, b: a - b), lambda v, d: v + d)
    return bundle.movies.join(now, "movie_id", "left").join(trained, "movie_id", "left").select(
        "movie_id", F.when(F.col("_now").isNull() | F.col("_then").isNull(), F.col("vector")).otherwise(moved).alias("vector"))


def score_pairs(pairs: DataFrame, bundle: Bundle) -> DataFrame:
    """``score`` of each (user, movie) pair on the normalised scale; unknown parts contribute 0."""
    return (
        pairs.join(bundle.users.withColumnRenamed("vector", "_uv"), "user_id", "left")
        .join(bundle.movies.withColumnRenamed("vector", "_mv"), "movie_id", "left")
        .withColumn("score", score("_uv", "_mv", bundle.rank)).drop("_uv", "_mv")
    )


def denormalize(score: str | Column, mean: float | Column, std: float | Column, lo: float = 0.5, hi: float = 5.0) -> Column:
    """``score * std + mean`` clipped to ``[lo, hi]``; a null score stays null."""
    s = F.col(score) if isinstance(score, str) else score
    m = mean if isinstance(mean, Column) else F.lit(float(mean))
    d = std if isinstance(std, Column) else F.lit(float(std))
    raw = s * d + m
    return F.when(s.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)))


def map_cold_users(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Known ids map to themselves; others wrap into the known range, then up to the next known id.

    ``w = min + ((id - min) mod span)`` with ``span = max - min + 1``; the
    stand-in is the smallest known id at or above ``w`` (a forward as-of join).
    """
    k = known.select(F.col("user_id").alias("_k")).distinct()
    bounds = k.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    flagged = probes.select("user_id").distinct().join(k.withColumn("known", F.lit(True)), F.col("user_id") == F.col("_k"), "left").drop("_k")
    flagged = flagged.withColumn("known", F.coalesce("known", F.lit(False))).crossJoin(F.broadcast(bounds))
    wrapped = flagged.withColumn(
        "_w", F.when(F.col("known"), F.col("user_id")).otherwise(
            F.col("_lo") + F.pmod(F.col("user_id") - F.col("_lo"), F.col("_hi") - F.col("_lo") + 1))
    ).drop("_lo", "_hi")
    mapped = asof_next(wrapped, "_w", k, "_k", "mapped_user_id")
    return mapped.select("user_id", "mapped_user_id", "known")


def user_means(edges: DataFrame) -> DataFrame:
    """Mean of each user's non-null current ratings."""
    return edges.filter(F.col("rating").isNotNull()).groupBy("user_id").agg(F.avg("rating").alias("_umean"))


def adjust_user_bias(scores: DataFrame, edges: DataFrame, col: str = "predicted", prior: float = 3.5,
                     weight: float = 0.5, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Add ``weight * (user mean - prior)`` and clip; users without history keep the score."""
    joined = scores.join(user_means(edges), "user_id", "left")
    adj = F.least(F.greatest(F.col(col) + weight * (F.col("_umean") - prior), F.lit(lo)), F.lit(hi))
    return joined.withColumn("adjusted", F.when(F.col("_umean").isNull() | F.col(col).isNull(), F.col(col)).otherwise(adj)).drop("_umean")


def evaluate(predictions: DataFrame, pred: str = "prediction", label: str = "rating") -> DataFrame:
    """Rows, mean squared error and mean absolute error per split."""
    err = F.col(pred) - F.col(label)
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    ).select("split", F.col("rows").cast("long"), "mse", "mae")


def top_n_for_users(users: DataFrame, bundle: Bundle, n: int = 5, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Each vocabulary user's ``n`` best movies over the whole movie vocabulary, ties to the lower movie id.

    Each side's bias meets a constant of the other, so a score is one dot product. Users that the model
    has no vector for score every movie alike: one of them is scored, and all get that list.
    """
    factors = F.slice("vector", 2, bundle.rank)
    movies = bundle.movies.join(bundle.movie_codes.select("movie_id"), "movie_id", "left_semi").select(
        F.col("movie_id").alias("id"), F.concat(F.array(F.col("vector")[0], F.lit(1.0)), factors).alias("vector"))
    known = users.select("user_id").distinct().join(bundle.user_codes.select("user_id"), "user_id", "left_semi")
    known = write_snapshot(known, run_dir(users.sparkSession, "top_n_for_users"), "users")
    plain = known.join(bundle.users.where("vector is not null").select("user_id"), "user_id", "left_anti")
    one = plain.agg(F.min("user_id").alias("user_id")).where("user_id is not null").withColumn(
        "vector", F.array_repeat(F.lit(0.0), bundle.rank + 1))
    scored = known.join(bundle.users.where("vector is not null"), "user_id").select("user_id", "vector").unionByName(one).select(
        F.col("user_id").alias("id"), F.concat(F.array(F.lit(1.0)), "vector").alias("vector"))
    mean, std = float(bundle.mean), float(bundle.std)
    best = best_products(scored, movies, n, lambda scores: np.clip(scores * std + mean, lo, hi)).select(
        F.col("id").alias("user_id"), "rank", F.col("partner").alias("movie_id"), F.col("value").alias("predicted_rating"))
    best = write_snapshot(best, run_dir(users.sparkSession, "top_n_for_users"), "best")
    # ``n`` rows, for all users without a vector but the one that was scored.
    shared = best.join(F.broadcast(one.select("user_id")), "user_id", "left_semi").drop("user_id")
    others = plain.join(F.broadcast(one.select("user_id")), "user_id", "left_anti")
    return best.unionByName(others.crossJoin(F.broadcast(shared)))


# ------------------------------------------------------------------ the network scorer

def layer(weights: DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Matrix and bias of one layer from rows ``(layer, unit, weights, bias)``."""
    rows = weights.where(F.col("layer") == name).orderBy("unit").collect()
    return np.array([r["weights"] for r in rows], dtype=np.float64), np.array([r["bias"] for r in rows], dtype=np.float64)


def score_network(pairs: DataFrame, user_emb: DataFrame, movie_emb: DataFrame, tag_vectors: DataFrame,
                  weights: DataFrame) -> DataFrame:
    """Batch inference of the hybrid network from a table of trained weights, dropout off.

    ``h0 = relu(W1 t + b1)``; ``x = [user emb, movie emb, h0]``; three ReLU layers
    and a linear output. What a movie adds to the layer above ``x`` is worked out once
    per movie. A pair without a user or movie embedding gets null. ``weights`` has one
    row per unit, ``(layer, unit, weights, bias)``, for the layers ``1`` to ``5``.
    """
    w1, b1 = layer(weights, "1")
    w2, b2 = layer(weights, "2")
    width = (w2.shape[1] - len(b1)) // 2
    deep = [layer(weights, name) for name in ("3", "4", "5")]

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                e, t = np.stack(pdf["emb"].to_numpy()), np.stack(pdf["features"].to_numpy())
                out = e @ w2[:, width:2 * width].T + np.maximum(t @ w1.T + b1, 0.0) @ w2[:, 2 * width:].T + b2
                yield pd.DataFrame({"movie_id": pdf["movie_id"], "vector": list(out)})

    movies = movie_emb.join(tag_vectors.select("movie_id", "features"), "movie_id").select("movie_id", "emb", "features").mapInPandas(
        share, "movie_id bigint, vector array<double>")

    def output(user: np.ndarray, movie: np.ndarray) -> np.ndarray:
        x = np.maximum(user @ w2[:, :width].T + movie, 0.0)
        for k, (w, b) in enumerate(deep):
            x = x @ w.T + b
            x = np.maximum(x, 0.0) if k < len(deep) - 1 else x
        return x[:, 0]

    users = user_emb.select("user_id", F.col("emb").alias("vector"))
    movies = write_snapshot(movies, run_dir(pairs.sparkSession, "score_network"), "movies")
    return pair_values(pairs, users, movies, output).withColumnRenamed("value", "score")


# ------------------------------------------------------------------ storage

def save_bundle(bundle: Bundle, path: str) -> None:
    """Write every part as a Parquet table, and a small JSON header."""
    spark = bundle.user_codes.sparkSession
    weights = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(bundle.tag_map.weights)], "unit int, weights array<double>")
    tables = {n: getattr(bundle, n) for n in _TABLES} | {"tag_map": weights}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    header = {"mean": bundle.mean, "std": bundle.std, "columns": bundle.columns, "rounds": bundle.rounds,
              "rank": bundle.rank, "n_tags": bundle.tag_map.n_tags, "seed": bundle.tag_map.seed}
    spark.createDataFrame([(json.dumps(header),)], "header string").write.mode("errorifexists").json(f"{path}/header")


_TABLES = ("user_codes", "movie_codes", "scaler", "features", "users", "movies")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by ``save_bundle``; nothing is refitted."""
    header = json.loads(spark.read.json(f"{path}/header").first()["header"])
    weights = spark.read.parquet(f"{path}/tag_map").orderBy("unit").collect()
    return Bundle(
        **{n: spark.read.parquet(f"{path}/{n}") for n in _TABLES}, mean=header["mean"], std=header["std"], columns=header["columns"],
        tag_map=TagMap(header["n_tags"], header["seed"], np.array([r["weights"] for r in weights])),
        rounds=header["rounds"], rank=header["rank"], path=path,
    )

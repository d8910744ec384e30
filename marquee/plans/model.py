"""Feature, training and serving jobs of the rating model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import u01
from marquee.operators import features as FE
from marquee.operators import model as M
from marquee.operators.pairs import list_values, pair_values
from marquee.operators.products import best_products
from marquee.operators.ratings import current_ratings
from marquee.plans.graph import Graph
from marquee.session import run_dir
from marquee.sources.store import write_snapshot
from marquee.sources.tables import Inputs, input_state

MODEL_SEED = 42
# What a session has trained already, by the state of its input files.
_TRAINED: dict[tuple, tuple[M.Bundle, str]] = {}
_VECTORS: dict[tuple, str] = {}


class Features:
    """Model inputs derived from one folder of raw inputs; ``edges`` replaces its rating edges."""

    def __init__(self, spark: SparkSession, data_dir: str, edges: DataFrame | None = None):
        self.g = Graph(spark, data_dir)
        self.inp = self.g.inp
        self.edges = self.g.edges if edges is None else edges
        self._columns: list[str] | None = None

    @property
    def movie_tags(self) -> DataFrame:
        inp = self.inp
        return inp.genome_scores.join(inp.genome_tags, "tag_id").select("movie_id", "tag_id", "tag", "relevance")

    @property
    def vocabulary(self) -> DataFrame:
        return FE.movie_vocabulary(self.edges, self.movie_tags)

    @property
    def codes(self) -> DataFrame:
        return FE.encode_ids(self.edges, self.vocabulary)

    @property
    def columns(self) -> list[str]:
        if self._columns is None:
            self._columns = FE.tag_columns(self.movie_tags)
        return self._columns

    @property
    def raw_vectors(self) -> DataFrame:
        return FE.tag_vectors(self.vocabulary, FE.tag_values(self.movie_tags), self.columns)

    def scaled(self) -> tuple[DataFrame, DataFrame]:
        """``(features, scaler)`` over the vocabulary."""
        raw = self.raw_vectors.cache()
        scaler = FE.fit_scaler(raw, self.columns).cache()
        return FE.apply_scaler(raw, scaler, self.columns), scaler

    def sample(self, limit: int = 1_000_000) -> DataFrame:
        return FE.balanced_sample(self.edges, self.inp.movies, limit)


def balanced_sample(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """An equal random quota of rated edges per catalogue movie."""
    return Features(spark, data_dir).sample(limit)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for users of the rating edges and movies of the model vocabulary."""
    return Features(spark, data_dir).codes


def movie_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies known to the model and which sources hold them."""
    return Features(spark, data_dir).vocabulary


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated edges standardised with their mean and sample deviation."""
    return FE.normalize_ratings(current_ratings(Inputs(spark, data_dir).ratings))


def tag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie by tag-name relevance over the vocabulary, long form."""
    f = Features(spark, data_dir)
    return FE.long_form(f.raw_vectors, f.columns, "raw", "value").select("movie_id", "col", "tag", "value")


def scale_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag column standardised with its population deviation over the vocabulary; writes the scaler."""
    f = Features(spark, data_dir)
    features, scaler = f.scaled()
    scaler.write.mode("errorifexists").parquet(f"{run_dir(spark, 'scale_tag_features')}/scaler")
    rows = FE.long_form(features, f.columns, "features", "scaled")
    return rows.join(scaler.select("tag", "mean", "std"), "tag").select("movie_id", "tag", "scaled", "mean", "std")


def current_tag_vectors(g: Graph, columns: list[str], movies: DataFrame) -> DataFrame:
    """Raw tag vectors of catalogue movies from their current edges (null relevance as 0)."""
    names = g.dictionary.filter(F.col("tag").isNotNull()).select("tag_id", "tag")
    values = (
        g.movie_tags.join(names, "tag_id")
        .groupBy("movie_id", "tag").agg(F.avg(F.coalesce("relevance", F.lit(0.0))).alias("value"))
    )
    return FE.tag_vectors(movies, values, columns)


def apply_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie's current tags laid onto the training columns with the stored scaling."""
    f = Features(spark, data_dir)
    _, scaler = f.scaled()
    raw = current_tag_vectors(f.g, f.columns, f.inp.movies)
    scaled = FE.apply_scaler(raw, scaler, f.columns)
    return FE.long_form(scaled, f.columns, "features", "scaled").select("movie_id", "tag", "scaled")


def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The balanced sample split into train and an exactly sized validation share."""
    sample = Features(spark, data_dir).sample()
    return FE.split_rows(sample, ["user_id", "movie_id"], test_size, seed).select("user_id", "movie_id", "split")


def split_by_user(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Whole users held out: a share of users goes to test with all their edges."""
    return FE.split_by_user(current_ratings(Inputs(spark, data_dir).ratings), test_size, seed)


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per sampled rating with codes, scaled tag vector and normalised label."""
    f = Features(spark, data_dir)
    sample = f.sample()
    features, _ = f.scaled()
    return FE.assemble_examples(sample, f.codes, features, FE.rating_stats(sample))


# ------------------------------------------------------------------ training

def _train(spark: SparkSession, data_dir: str, limit: int = 1_000_000, seed: int = MODEL_SEED):
    """Sample, split, encode, scale, fit; returns (bundle, examples with split, history)."""
    f = Features(spark, data_dir)
    split = FE.split_rows(f.sample(limit), ["user_id", "movie_id"], 0.2, seed)
    return fit_examples(f, split, seed)


def fit_examples(f: Features, split: DataFrame, seed: int = MODEL_SEED, max_rounds: int = 15) -> tuple[M.Bundle, DataFrame, DataFrame]:
    """Fit the model on ``(user_id, movie_id, rating, split)``; returns (bundle, the rows with their label, history).

    Ratings are normalised with the mean and deviation of the training rows. The tables of the bundle are
    written before anything is scored with them. Training rows may have a ``weight``.
    """
    spark = split.sparkSession
    root = run_dir(spark, "train_rating_model")
    split = write_snapshot(split.drop("label"), root, "split")
    stats = FE.rating_stats(split.filter(F.col("split") == "train")).first()
    mean, std = float(stats["mean"] or 0.0), float(stats["std"] or 1.0)
    features, scaler = f.scaled()
    features, scaler = write_snapshot(features, root, "features"), write_snapshot(scaler, root, "scaler")
    codes = write_snapshot(f.codes, root, "codes")
    coded = lambda kind: codes.filter(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), "code")
    examples = split.withColumn("label", (F.col("rating") - mean) / std)
    parts, history = M.fit_rating_model(
        examples.filter(F.col("split") == "train"), examples.filter(F.col("split") == "validation"), features, len(f.columns),
        max_rounds=max_rounds, seed=seed)
    bundle = M.Bundle(user_codes=coded("user"), movie_codes=coded("movie"), mean=mean, std=std, columns=f.columns, scaler=scaler,
                      features=features, **parts)
    return bundle, examples, history


def _trained(spark: SparkSession, data_dir: str, limit: int) -> tuple[M.Bundle, str]:
    """The bundle trained in this session for a data folder, and the folder it was saved to."""
    key = (spark.sparkContext.applicationId, input_state(spark, data_dir), limit)
    if key not in _TRAINED:
        bundle, examples, history = _train(spark, data_dir, limit)
        out = run_dir(spark, "trained_bundle")
        M.save_bundle(bundle, f"{out}/bundle")
        examples.write.parquet(f"{out}/examples")
        history.write.parquet(f"{out}/history")
        _TRAINED[key] = (bundle, out)
    return _TRAINED[key]


def trained_bundle(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> tuple[M.Bundle, DataFrame, DataFrame]:
    """Train once per session and data folder; later calls reload the saved bundle.

    Returns ``(bundle, examples, history)`` with the examples and history as saved tables.
    """
    _, out = _trained(spark, data_dir, limit)
    return M.load_bundle(spark, f"{out}/bundle"), spark.read.parquet(f"{out}/examples"), spark.read.parquet(f"{out}/history")


def _predict_examples(bundle: M.Bundle, examples: DataFrame) -> DataFrame:
    scored = M.score_pairs(examples, bundle)
    return scored.withColumn("stars", M.denormalize("score", bundle.mean, bundle.std, 0.5, 5.0))


def train_rating_model(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """Train the hybrid model on a balanced sample and report error per split; saves the bundle."""
    bundle, examples, _ = trained_bundle(spark, data_dir, limit)
    return M.evaluate(_predict_examples(bundle, examples), "stars", "rating")


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation examples with their normalised label and the model's normalised prediction."""
    bundle, examples, _ = trained_bundle(spark, data_dir)
    # Labels are those of the assembled examples: normalised over the whole sample, not its training side.
    whole = FE.rating_stats(examples).first()
    over = lambda stars: (stars - whole["mean"]) / whole["std"]
    return M.score_pairs(examples.filter(F.col("split") == "validation"), bundle).select(
        "user_id", "movie_id", over(F.col("rating")).alias("label"), over(F.col("score") * bundle.std + bundle.mean).alias("prediction"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and mean absolute error per round of the whole model, for train and validation."""
    _, _, history = trained_bundle(spark, data_dir)
    return history


def best_iteration(spark: SparkSession, data_dir: str, patience: int = 3) -> DataFrame:
    """Where early stopping halts each training run, and its best round."""
    _, _, history = trained_bundle(spark, data_dir)
    return M.best_iteration(history, patience)


def save_load_bundle(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """Validation pairs scored by the fitted bundle in memory and after a save and reload in a new session."""
    bundle, out_trained = _trained(spark, data_dir, limit)
    val = spark.read.parquet(f"{out_trained}/examples").filter(F.col("split") == "validation").select("user_id", "movie_id")
    before = M.score_pairs(val, bundle).select("user_id", "movie_id", F.col("score").alias("score_before"))
    out = run_dir(spark, "save_load_bundle")
    M.save_bundle(bundle, f"{out}/bundle")
    val.write.parquet(f"{out}/pairs")
    other = spark.newSession()
    reloaded = M.load_bundle(other, f"{out}/bundle")
    after = M.score_pairs(other.read.parquet(f"{out}/pairs"), reloaded)
    after = after.select("user_id", "movie_id", F.col("score").alias("score_after"))
    return before.join(after, ["user_id", "movie_id"])


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a per-movie mean predictor on a fixed train/validation cut of the rated edges."""
    edges = FE.rated_edges(current_ratings(Inputs(spark, data_dir).ratings))
    cut = edges.withColumn(
        "split", F.when(F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(5)) == 0, "validation").otherwise("train")
    )
    train = cut.filter(F.col("split") == "train")
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("_m"))
    overall = train.agg(F.avg("rating").alias("_all"))
    preds = cut.join(means, "movie_id", "left").crossJoin(F.broadcast(overall)).withColumn(
        "prediction", F.coalesce("_m", "_all")
    )
    return M.evaluate(preds, "prediction", "rating")


# ------------------------------------------------------------------ scoring and serving

def denormalize_scores(spark: SparkSession, data_dir: str, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Normalised scores (1.5 z) turned back into clipped stars with the stored statistics."""
    z = normalize_ratings(spark, data_dir)
    return z.select("user_id", "movie_id", M.denormalize(1.5 * F.col("z"), F.col("mean"), F.col("std"), lo, hi).alias("predicted"))


def adjust_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalised scores shifted by half the user's deviation from 3.5, clipped again."""
    scores = denormalize_scores(spark, data_dir)
    edges = current_ratings(Inputs(spark, data_dir).ratings)
    return M.adjust_user_bias(scores, edges).select("user_id", "movie_id", "adjusted")


def map_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown user ids mapped onto a known user whose embedding stands in."""
    inp = Inputs(spark, data_dir)
    probes = (
        inp.interactions.select("user_id").unionByName(inp.rating_payloads.select("user_id"))
        .filter(F.col("user_id").isNotNull())
    )
    known = current_ratings(inp.ratings).select("user_id")
    return M.map_cold_users(probes, known)


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size and id range, probe membership, and the rating mean and deviation."""
    f = Features(spark, data_dir)
    vocab = f.vocabulary.select("movie_id").cache()
    summary = vocab.agg(F.count(F.lit(1)).alias("vocab_size"), F.min("movie_id").alias("min_id"), F.max("movie_id").alias("max_id"))
    stats = FE.rating_stats(FE.rated_edges(f.edges)).select(F.col("mean").alias("rating_mean"), F.col("std").alias("rating_std"))
    fixed = spark.createDataFrame([(1,), (2,), (3,), (100,), (-1,)], "probe_id bigint")
    probes = fixed.unionByName(summary.select(F.col("max_id").alias("probe_id"))).distinct()
    member = vocab.select(F.col("movie_id").alias("probe_id"), F.lit(True).alias("_in"))
    return (
        probes.join(member, "probe_id", "left")
        .crossJoin(F.broadcast(summary)).crossJoin(F.broadcast(stats))
        .select("probe_id", F.coalesce("_in", F.lit(False)).alias("in_vocabulary"),
                F.col("vocab_size").cast("long"), "min_id", "max_id", "rating_mean", "rating_std")
    )


def serving_vectors(bundle: M.Bundle, g: Graph, movies: DataFrame) -> DataFrame:
    """Movie vectors by current catalogue tags, with the stored scaling and map.

    One row per vocabulary movie; materialised once per job since every
    scored pair reads it.
    """
    spark = g.inp.spark
    key = (spark.sparkContext.applicationId, input_state(spark, g.inp.base), bundle.path)
    if bundle.path is not None and key in _VECTORS:
        return spark.read.parquet(_VECTORS[key])
    scaled = FE.apply_scaler(current_tag_vectors(g, bundle.columns, movies), bundle.scaler, bundle.columns)
    out = f"{run_dir(spark, 'serving_vectors')}/movies"
    M.with_current_tags(bundle, scaled).write.parquet(out)
    if bundle.path is not None:
        # A stored bundle and the same catalogue give the same vectors: reuse them in this session.
        _VECTORS[key] = out
    return spark.read.parquet(out)


def serving_sides(users: DataFrame, bundle: M.Bundle, g: Graph, edges: DataFrame | None = None):
    """All that served predictions need: a vector per distinct user, one per vocabulary movie, and the stars of two such.

    Everything about a user (stand-in, bias, embedding, own mean) is gathered into one row, and everything
    about a movie, so pairs only meet two vectors. ``edges`` overrides the graph's rating edges for the user means.
    """
    edges = edges if edges is not None else g.edges
    vectors = serving_vectors(bundle, g, g.inp.movies)
    nothing = F.array_repeat(F.lit(0.0), bundle.rank + 1)
    mapping = M.map_cold_users(users, bundle.user_codes.select("user_id"))
    per_user = (
        mapping.join(M.user_means(edges), "user_id", "left")
        .join(bundle.users.select(F.col("user_id").alias("mapped_user_id"), F.col("vector").alias("_uv")), "mapped_user_id", "left")
        .select("user_id", F.concat(F.coalesce("_uv", nothing), F.array(F.coalesce("_umean", F.lit(float("nan"))))).alias("vector"))
    )
    per_movie = bundle.movie_codes.select("movie_id").join(vectors, "movie_id", "left").select(
        "movie_id", F.coalesce("vector", nothing).alias("vector"))
    mean, std = bundle.mean, bundle.std

    def stars(user: np.ndarray, movie: np.ndarray) -> np.ndarray:
        score = user[:, 0] + movie[:, 0] + np.einsum("ij,ij->i", user[:, 1:-1], movie[:, 1:])
        plain, own_mean = np.clip(score * std + mean, 0.5, 5.0), user[:, -1]
        return np.where(np.isnan(own_mean), plain, np.clip(plain + 0.5 * (own_mean - 3.5), 0.5, 5.0))

    return write_snapshot(per_user, run_dir(users.sparkSession, "predict_pairs"), "users"), per_movie, stars


def predict_pairs(pairs: DataFrame, bundle: M.Bundle, g: Graph, default: float = 3.5) -> DataFrame:
    """Served predictions for (user, movie) pairs: cold mapping, current tags, clip, user bias.

    Movies outside the vocabulary get exactly ``default`` with no bias.
    """
    found = pair_values(pairs, *serving_sides(pairs.select("user_id").distinct(), bundle, g))
    return found.select(
        "user_id", "movie_id", F.coalesce("value", F.lit(default)).alias("prediction"), F.col("value").isNotNull().alias("in_vocabulary"))


def predict_lists(lists: DataFrame, numbered: DataFrame, bundle: M.Bundle, g: Graph, edges: DataFrame, default: float = 3.5) -> DataFrame:
    """The same for a list of movie numbers per user; ``numbered`` names the movie of each number."""
    users, movies, stars = serving_sides(lists.select("user_id"), bundle, g, edges)
    found = list_values(lists, users, numbered.select("number", "movie_id").join(movies, "movie_id", "left"), stars)
    return found.select("user_id", "movie_id", F.coalesce("value", F.lit(default)).alias("prediction"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions for every (user, movie) pair of the interaction feed."""
    bundle, _, _ = trained_bundle(spark, data_dir)
    g = Graph(spark, data_dir)
    pairs = g.inp.interactions.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select(
        "user_id", "movie_id").distinct()
    return predict_pairs(write_snapshot(pairs, run_dir(spark, "predict_ratings"), "pairs"), bundle, g)


def offline_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each rating user's five best vocabulary movies; 100 unknown ids get nothing."""
    bundle, _, _ = trained_bundle(spark, data_dir)
    users = Inputs(spark, data_dir).ratings.select("user_id").distinct()
    top = users.agg(F.max("user_id").alias("_m"))
    unknown = top.select(F.explode(F.sequence(F.col("_m") + 1, F.col("_m") + 100)).alias("user_id"))
    return M.top_n_for_users(users.unionByName(unknown), bundle, n, 1.0, 5.0)


NETWORK_SEED = 7
EMBEDDING_WIDTH = 50


def write_network_weights(spark: SparkSession, path: str, n_tags: int, seed: int = NETWORK_SEED) -> None:
    """Write a weight table with fixed small weights, a seeded draw scaled per layer."""
    rng = np.random.default_rng(seed)
    shapes = {"1": (32, n_tags), "2": (96, 2 * EMBEDDING_WIDTH + 32), "3": (48, 96), "4": (24, 48), "5": (1, 24)}
    rows = []
    for name, shape in shapes.items():
        weights, bias = rng.normal(0.0, 1.0 / np.sqrt(max(shape[1], 1)), size=shape), rng.normal(0.0, 0.05, size=shape[0])
        rows += [(name, k, w.tolist(), float(b)) for k, (w, b) in enumerate(zip(weights, bias))]
    spark.createDataFrame(rows, "layer string, unit int, weights array<double>, bias double").write.parquet(path)


def seeded_embeddings(codes: DataFrame, id_col: str, seed: int) -> DataFrame:
    """``(id, emb)``: a fixed 50-wide vector per code from a seeded hash."""
    emb = F.transform(F.sequence(F.lit(0), F.lit(EMBEDDING_WIDTH - 1)),
                      lambda i: (u01(seed, F.col("code"), i) - 0.5) * 0.2)
    return codes.select(F.col("id").alias(id_col), emb.alias("emb"))


def score_network(spark: SparkSession, data_dir: str, weights: str | None = None) -> DataFrame:
    """Every rating edge scored by the hybrid network.

    ``weights`` is the folder of a weight table, as ``write_network_weights`` writes
    one; without it a table of seeded weights is written and used.
    """
    f = Features(spark, data_dir)
    codes = f.codes.cache()
    users = seeded_embeddings(codes.filter(F.col("kind") == "user"), "user_id", NETWORK_SEED)
    movies = seeded_embeddings(codes.filter(F.col("kind") == "movie"), "movie_id", NETWORK_SEED + 1)
    features, _ = f.scaled()
    if weights is None:
        weights = f"{run_dir(spark, 'score_network')}/weights"
        write_network_weights(spark, weights, len(f.columns))
    return M.score_network(f.edges.select("user_id", "movie_id"), users, movies, features, spark.read.parquet(weights))


def similar_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every movie with tag scores, the ``n`` movies whose scaled tag profile is most like its own."""
    f = Features(spark, data_dir)
    features, _ = f.scaled()
    scored = f.movie_tags.where(F.col("relevance").isNotNull()).select("movie_id").distinct()
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))
    profiles = features.join(scored, "movie_id", "left_semi").withColumn("_l", length).select(
        F.col("movie_id").alias("id"),
        F.transform("features", lambda x: F.when(F.col("_l") > 0, x / F.col("_l")).otherwise(0.0)).alias("vector"))
    best = best_products(profiles, profiles, n, lambda x: np.clip(x, -1.0, 1.0), same=True)
    return best.select(F.col("id").alias("movie_id"), "rank", F.col("partner").alias("similar_id"), F.col("value").alias("similarity"))

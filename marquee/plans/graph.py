"""Graph jobs: keyed loads of ratings, tags, relevance, feedback and users, and graph checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.indexing import dense_index, range_bucket
from marquee.operators import graph as G
from marquee.operators.ratings import current_ratings, movie_stats, prepare_dataset
from marquee.session import ensure_checkpoint_dir, run_dir
from marquee.sources.store import write_snapshot
from marquee.sources.tables import Inputs


class Graph:
    """The graph tables derived from one folder of raw inputs, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inp = Inputs(spark, data_dir)
        self._dictionary: DataFrame | None = None
        self._edges: DataFrame | None = None

    @property
    def current(self) -> DataFrame:
        """Current rating edges for a job that reads them once; its columns and filters reach the scan."""
        return current_ratings(self.inp.ratings)

    @property
    def edges(self) -> DataFrame:
        """Current rating edges, written once for the jobs that read them in several branches."""
        if self._edges is None:
            ensure_checkpoint_dir(self.inp.spark)
            self._edges = self.current.checkpoint(eager=True)
        return self._edges

    @property
    def dictionary(self) -> DataFrame:
        """The extended tag dictionary (dictionary-sized), materialised once per job."""
        if self._dictionary is None:
            ensure_checkpoint_dir(self.inp.spark)
            self._dictionary = G.extend_tag_dictionary(self.inp.tags, self.inp.genome_tags).checkpoint(eager=True)
        return self._dictionary

    @property
    def tag_events(self) -> DataFrame:
        return G.load_tag_events(self.inp.tags, self.dictionary)

    @property
    def relevance(self) -> DataFrame:
        return G.load_relevance(self.inp.genome_scores)

    @property
    def movie_tags(self) -> DataFrame:
        return G.link_movie_tags(self.relevance, self.tag_events)

    @property
    def users(self) -> DataFrame:
        """Users known to the service: anyone who rated or tagged."""
        return G.known_users(self.inp.ratings, self.inp.tags)

    @property
    def feedback(self) -> DataFrame:
        return G.upsert_feedback(self.inp.interactions, self.users, self.inp.movies)


def load_rating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating edge per (user, movie), last write winning; writes users and untitled movies."""
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, "load_rating_edges")
    write_snapshot(G.known_users(inp.ratings), out, "users")
    write_snapshot(inp.movies.unionByName(G.movie_stubs(inp.movies, inp.ratings)), out, "movies")
    return write_snapshot(current_ratings(inp.ratings), out, "rating_edges")


def tag_dictionary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number unknown user tags after the dictionary's largest id; write names, new tags, combined."""
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, "tag_dictionary_update")
    write_snapshot(
        G.user_tag_texts(inp.tags).join(inp.genome_tags.select("tag"), "tag", "left_anti"), out, "tags_without_id"
    )
    combined = write_snapshot(G.extend_tag_dictionary(inp.tags, inp.genome_tags), out, "combined_tags")
    write_snapshot(combined.filter("is_new").select("tag", "tag_id"), out, "new_tags_with_id")
    return combined


def tag_vocabulary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user tag texts and whether the dictionary holds each exactly."""
    inp = Inputs(spark, data_dir)
    return G.tag_vocabulary_diff(inp.tags, inp.genome_tags)


def assign_tag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag nodes by name with their lowest dictionary id, null when not in the dictionary."""
    inp = Inputs(spark, data_dir)
    return G.assign_tag_ids(inp.tags, inp.genome_tags)


def upsert_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag nodes with ids from the combined dictionary, dictionary names inserted."""
    g = Graph(spark, data_dir)
    return G.upsert_tags(g.inp.tags, g.dictionary)


def find_duplicate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names held by more than one id."""
    return G.find_duplicate_tags(Inputs(spark, data_dir).genome_tags)


def merge_duplicate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance edges with duplicate tag names merged onto their lowest id; writes the tag table."""
    inp = Inputs(spark, data_dir)
    tags, edges = G.merge_duplicate_tags(inp.genome_tags, G.load_relevance(inp.genome_scores))
    write_snapshot(tags, run_dir(spark, "merge_duplicate_tags"), "tags")
    return edges


def load_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tags as events keyed by user, movie, tag and time; creates users, stub movies and new tags."""
    g = Graph(spark, data_dir)
    out = run_dir(spark, "load_tag_events")
    write_snapshot(g.dictionary.select("tag_id", "tag"), out, "tags")
    tagged = g.inp.tags.filter(F.col("tag").isNotNull())
    write_snapshot(G.known_users(tagged), out, "users")
    write_snapshot(G.movie_stubs(g.inp.movies, tagged), out, "movie_stubs")
    return write_snapshot(g.tag_events, out, "tag_events")


def latest_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dictionary tag per (user, movie), the latest."""
    inp = Inputs(spark, data_dir)
    return G.latest_tag_events(inp.tags, inp.genome_tags)


def load_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance edges from genome scores; writes stub movies and nameless tags."""
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, "load_relevance")
    edges = write_snapshot(G.load_relevance(inp.genome_scores), out, "movie_tags")
    write_snapshot(G.movie_stubs(inp.movies, edges), out, "movie_stubs")
    nameless = edges.select("tag_id").distinct().join(inp.genome_tags.select("tag_id"), "tag_id", "left_anti")
    write_snapshot(nameless.withColumn("tag", F.lit(None).cast("string")), out, "nameless_tags")
    return edges


def link_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance edges plus an edge for every movie-tag pair of the tag events."""
    return Graph(spark, data_dir).movie_tags


def merge_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores upserted onto event edges where both movie and tag exist."""
    g = Graph(spark, data_dir)
    return G.merge_relevance(g.tag_events, g.inp.genome_scores, g.inp.movies, g.inp.genome_tags)


def update_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance set on existing event edges only."""
    g = Graph(spark, data_dir)
    return G.update_relevance(g.tag_events, g.inp.genome_scores)


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed movies upserted onto the catalogue; written as a new snapshot."""
    inp = Inputs(spark, data_dir)
    merged = G.upsert_movies(inp.movies, prepare_dataset(inp.movies, inp.ratings))
    return write_snapshot(merged, run_dir(spark, "upsert_movies"), "movies")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display titles and genres refreshed onto rated-movie nodes, new movies inserted."""
    inp = Inputs(spark, data_dir)
    stats = movie_stats(current_ratings(inp.ratings)).select("movie_id", "total_ratings")
    target = stats.select(
        "movie_id", F.lit(None).cast("string").alias("title"), F.lit(None).cast("array<string>").alias("genres"),
        "total_ratings",
    )
    return G.refresh_catalog(target, inp.movies)


def allocate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New user ids for sign-up requests, after the largest existing id."""
    inp = Inputs(spark, data_dir)
    requests = inp.interactions.filter(F.col("kind") == "signup").select("event_id", "ts").dropDuplicates(["event_id"])
    return G.allocate_users(requests, G.known_users(inp.ratings, inp.tags))


def upsert_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current feedback type per known user and movie."""
    return Graph(spark, data_dir).feedback


def upsert_rec_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current recommendation quality per known user and movie."""
    g = Graph(spark, data_dir)
    return G.upsert_rec_feedback(g.inp.interactions, g.users, g.inp.movies)


def submit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rating events applied to the rating edges for known users and movies."""
    inp = Inputs(spark, data_dir)
    users = G.known_users(inp.ratings)
    merged, skipped = G.submit_ratings(current_ratings(inp.ratings), inp.interactions, users, inp.movies)
    out = run_dir(spark, "submit_ratings")
    write_snapshot(skipped, out, "skipped_events")
    return merged


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole graph as keyed snapshot tables and report each table's row count.

    Users, movies and tags are written before any edge.
    """
    g = Graph(spark, data_dir)
    inp = g.inp
    out = run_dir(spark, "build_graph")
    tagged = inp.tags.filter(F.col("tag").isNotNull())
    users = write_snapshot(G.known_users(inp.ratings, tagged), out, "users")
    movies = write_snapshot(
        inp.movies.unionByName(G.movie_stubs(inp.movies, inp.ratings, tagged, inp.genome_scores)), out, "movies"
    )
    tags = write_snapshot(g.dictionary, out, "tags")
    rating_edges = write_snapshot(g.current, out, "rating_edges")
    tag_events = write_snapshot(G.load_tag_events(inp.tags, tags), out, "tag_events")
    keep = G.lowest_id_per_name(tags).withColumnRenamed("tag_id", "_keep")
    remap = tags.join(keep, "tag").select("tag_id", "_keep")
    # New user tags are numbered after the dictionary; a score with such a number has nothing to do with them.
    scored = inp.genome_scores.filter(F.col("relevance").isNotNull()).join(inp.genome_tags.select("tag_id"), "tag_id", "left_semi")
    pairs = (
        scored.select("movie_id", "tag_id")
        .join(remap, "tag_id", "left")
        .select("movie_id", F.coalesce("_keep", "tag_id").alias("tag_id"))
        .unionByName(tag_events.select("movie_id", "tag_id"))
        .distinct()
    )
    movie_tags = write_snapshot(pairs, out, "movie_tags")
    tables = [("users", users), ("movies", movies), ("tags", tags), ("rating_edges", rating_edges),
              ("tag_events", tag_events), ("movie_tags", movie_tags)]
    counts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("graph_table"), "row_count")
              for n, t in tables]
    return reduce(DataFrame.unionByName, counts)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, for ratings, scores, catalogue and event keys."""
    inp = Inputs(spark, data_dir)
    checks = [
        G.key_violations(inp.ratings, "ratings", ["user_id", "movie_id"]),
        G.key_violations(inp.genome_scores, "genome_scores", ["movie_id", "tag_id"]),
        G.key_violations(inp.movies, "movies", ["movie_id"]),
        G.key_violations(inp.interactions, "interactions", ["event_id"]),
        G.key_violations(inp.rating_payloads, "rating_payloads", ["payload_id"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def graph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows, distinct movie ids, rating edges and users."""
    inp = Inputs(spark, data_dir)
    movies = inp.movies.agg(F.count(F.lit(1)).alias("movie_rows"), F.count_distinct("movie_id").alias("distinct_movie_ids"))
    pairs = inp.ratings.select("user_id", "movie_id").distinct().agg(F.count(F.lit(1)).alias("rating_edges"))
    users = inp.ratings.agg(F.count_distinct("user_id").alias("users"))
    return movies.crossJoin(pairs).crossJoin(users).select(
        *[F.col(c).cast("long") for c in ("movie_rows", "distinct_movie_ids", "rating_edges", "users")]
    )


def probe_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and rating-edge count of probe ids: movie 1, every 101st catalogue id, and -1."""
    inp = Inputs(spark, data_dir)
    numbered = dense_index(inp.movies.select("movie_id"), ["movie_id"], "_i")
    probes = numbered.filter(F.col("_i") % 101 == 0).select("movie_id").unionByName(
        spark.createDataFrame([(1,), (-1,)], "movie_id bigint")
    ).distinct()
    # A hundredth of the catalogue's ids: sent to the ratings, so that only ratings of these movies are shuffled.
    raters = inp.ratings.join(F.broadcast(probes), "movie_id", "left_semi").groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("rating_edges")
    )
    return inp.movies.join(probes, "movie_id", "left_semi").join(raters, "movie_id").select(
        "movie_id", "title", F.col("rating_edges").cast("long")
    )


def extract_ratings(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """The first ``limit`` non-null rating edges in (user, movie) order.

    Edges are counted by ranges of users first, so that only the ranges that hold
    the first ``limit`` are sorted and numbered.
    """
    ratings = Inputs(spark, data_dir).ratings
    rated = lambda rows: current_ratings(rows).filter(F.col("rating").isNotNull())
    ranges = rated(ratings).groupBy(range_bucket(ratings, "user_id").alias("_b")).agg(
        F.count(F.lit(1)).alias("n"), F.max("user_id").alias("last")).orderBy("_b").collect()
    found, last = 0, None
    for r in ranges:
        found, last = found + r["n"], r["last"]
        if found >= limit:
            break
    edges = rated(ratings.where(F.col("user_id") <= F.lit(last)))
    numbered = dense_index(edges.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "_i")
    return numbered.filter(F.col("_i") < limit).drop("_i")


def extract_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genome score row with its dictionary tag name; ids outside the dictionary left out."""
    inp = Inputs(spark, data_dir)
    return inp.genome_scores.join(inp.genome_tags, "tag_id").select("movie_id", "tag_id", "tag", "relevance")


def users_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user id of the interaction feed is a known user."""
    inp = Inputs(spark, data_dir)
    probes = inp.interactions.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    known = G.known_users(inp.ratings, inp.tags).withColumn("_k", F.lit(True))
    return probes.join(known, "user_id", "left").select("user_id", F.coalesce("_k", F.lit(False)).alias("known"))


def user_status(spark: SparkSession, data_dir: str, min_ratings: int = 10, client_min: int = 5) -> DataFrame:
    """Rating-edge count of each requested user and whether it reaches the thresholds."""
    inp = Inputs(spark, data_dir)
    ids = (
        inp.interactions.select("user_id").unionByName(inp.rating_payloads.select("user_id"))
        .filter(F.col("user_id").isNotNull()).distinct()
    )
    counts = current_ratings(inp.ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return ids.join(counts, "user_id", "left").select(
        "user_id", n.alias("rating_count"), (n >= min_ratings).alias("has_enough"), (n >= client_min).alias("has_enough_client")
    )

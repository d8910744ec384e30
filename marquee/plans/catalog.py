"""Catalogue jobs: metadata, tag lists, genres, browsing, search, histories and feedback counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import split_genres, strip_year_suffix, u01
from marquee.functions.indexing import dense_index, top_k_per_group
from marquee.operators import catalog as K
from marquee.operators import graph as G
from marquee.operators.ratings import current_ratings
from marquee.plans.graph import Graph
from marquee.session import run_dir
from marquee.sources.store import write_snapshot
from marquee.sources.tables import Inputs

BROWSE_SEED = 17


def enrich_metadata(spark: SparkSession, data_dir: str, image_base: str = K.DEFAULT_IMAGE_BASE) -> DataFrame:
    """Outside id, poster address and overview for every catalogue movie."""
    inp = Inputs(spark, data_dir)
    return K.enrich_metadata(inp.movies, inp.links, inp.movie_metadata, image_base)


def movie_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tag names of each catalogue movie, ``[]`` when none."""
    g = Graph(spark, data_dir)
    return K.movie_tag_lists(g.inp.movies, g.movie_tags, g.dictionary)


def top_movie_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most relevant dictionary tags of each scored movie."""
    g = Graph(spark, data_dir)
    return K.top_movie_tags(g.relevance, g.inp.genome_tags, k)


def list_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct genres of the catalogue without the no-genre marker."""
    return K.list_genres(Inputs(spark, data_dir).movies)


def feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback counts per movie and type, the four standard types defaulting to 0."""
    return K.feedback_stats(Graph(spark, data_dir).feedback)


def feedback_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie with a count column per standard feedback type and ``other``."""
    return K.feedback_stats_wide(Graph(spark, data_dir).feedback)


def user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ratings and feedback with titles, newest first."""
    g = Graph(spark, data_dir)
    return K.user_interactions(g.current, g.feedback, g.inp.movies)


def _decorated(g: Graph, rows: DataFrame, job: str, image_base: str = K.DEFAULT_IMAGE_BASE) -> DataFrame:
    """``rows`` with title, genres, tags, mean rating and poster address of their movies.

    The rows are written first. They are few, so only their movies' ratings, tags
    and metadata are read on from the scans.
    """
    inp = g.inp
    rows = write_snapshot(rows, run_dir(inp.spark, job), "rows")
    ids = rows.select("movie_id").distinct()
    of_rows = lambda table: table.join(ids, "movie_id", "left_semi")
    movies = of_rows(inp.movies)
    means = K.movie_means(current_ratings(of_rows(inp.ratings)))
    posters = K.enrich_metadata(movies, of_rows(inp.links), inp.movie_metadata, image_base).select("movie_id", "poster_url")
    out = rows.join(movies.select("movie_id", "title", "genres"), "movie_id")
    return K.with_avg_rating(out, means).join(posters, "movie_id", "left")


def _tag_lists(g: Graph, rows: DataFrame) -> DataFrame:
    """Tag names of the movies in ``rows``."""
    of_rows = lambda table: table.join(rows.select("movie_id").distinct(), "movie_id", "left_semi")
    links = G.link_movie_tags(of_rows(G.load_relevance(g.inp.genome_scores)), G.load_tag_events(of_rows(g.inp.tags), g.dictionary))
    return K.movie_tag_lists(of_rows(g.inp.movies), links, g.dictionary).select("movie_id", "tags")


def browse_movies(spark: SparkSession, data_dir: str, requests: int = 100, size: int = 10, seed: int = BROWSE_SEED) -> DataFrame:
    """Browse windows: ``size`` consecutive movies from a random start id for each request.

    The start is drawn in ``[min id, max(min id, max id - size)]``.
    """
    g = Graph(spark, data_dir)
    movies = g.inp.movies
    bounds = movies.agg(F.min("movie_id").alias("_lo"), F.max("movie_id").alias("_hi"))
    hi = F.greatest(F.col("_lo"), F.col("_hi") - size)
    reqs = spark.range(1, requests + 1).select(F.col("id").cast("int").alias("request_id")).crossJoin(F.broadcast(bounds))
    reqs = reqs.select(
        "request_id",
        (F.col("_lo") + F.floor(u01(seed, "request_id") * (hi - F.col("_lo") + 1))).cast("long").alias("start_id"),
    )
    windows = K.browse(movies, reqs, size)
    return _decorated(g, windows, "browse_movies").select(
        "request_id", "start_id", "position", "movie_id", strip_year_suffix("title").alias("title"), "avg_rating", "poster_url"
    )


SEARCH_EXTRA_QUERIES = ("a.k.a.", "(19", "夜", "ZZZQ")


def search_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Case-insensitive literal title search for a table of queries, ``k`` lowest ids each.

    Queries: the second word of every 500th title in id order, plus a few fixed texts.
    """
    g = Graph(spark, data_dir)
    movies = g.inp.movies
    numbered = dense_index(movies.select("movie_id", "title"), ["movie_id"], "_i")
    queries = numbered.filter(F.col("_i") % 500 == 0).select(K.second_word("title").alias("query")).filter(
        F.col("query").isNotNull()
    ).unionByName(spark.createDataFrame([(q,) for q in SEARCH_EXTRA_QUERIES], "query string")).distinct()
    matches = K.title_matches(queries, movies)
    top = top_k_per_group(matches, ["query"], [F.asc("movie_id")], k, salt_buckets=8)
    out = _decorated(g, top, "search_titles")
    return out.join(_tag_lists(g, out), "movie_id", "left").select(
        "query", "rank", "movie_id", "title", "tags", "avg_rating", "poster_url"
    )


SEARCH_TEXTS = (None, "harbor", "The", "é", "a.k.a.")
SEARCH_TAG_IDS = (None, 1, 2, 3, 4)
SEARCH_GENRES = (None, "Drama", "Comedy", "Film-Noir", "comedy")


def search_requests(spark: SparkSession, genome_tags: DataFrame) -> DataFrame:
    """The combined-search request table: every (text, tag, genre) choice, numbered 1..125."""
    rows = []
    for qi, q in enumerate(SEARCH_TEXTS):
        for ti, t in enumerate(SEARCH_TAG_IDS):
            for gi, gname in enumerate(SEARCH_GENRES):
                rows.append((qi * 25 + ti * 5 + gi + 1, q, t, gname))
    req = spark.createDataFrame(rows, "request_id int, query string, tag_id bigint, genre string")
    names = genome_tags.select("tag_id", F.col("tag").alias("tag"))
    return req.join(names, "tag_id", "left").select("request_id", "query", "tag", "genre")


def search_catalog(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Combined search by title text, exact tag name and genre (ANDed), ``k`` lowest ids per request.

    Each filter yields (request, movie) pairs by an equi-join; a movie matches
    a request when it appears under every filter the request sets.
    """
    g = Graph(spark, data_dir)
    movies = g.inp.movies
    req = search_requests(spark, g.inp.genome_tags)
    has_q = F.col("query").isNotNull() & (F.col("query") != "")
    has_t = F.col("tag").isNotNull() & (F.col("tag") != "")
    has_g = F.col("genre").isNotNull() & (F.col("genre") != "")
    req = req.withColumn(
        "_n", has_q.cast("int") + has_t.cast("int") + has_g.cast("int")
    )
    by_title = req.filter(has_q).join(K.title_matches(req.filter(has_q).select("query"), movies), "query").select(
        "request_id", "movie_id", F.lit("q").alias("_f"))
    tagged = (
        g.movie_tags.select("movie_id", "tag_id").join(K.dictionary_names(g.dictionary), "tag_id")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .select("movie_id", "tag").distinct()
    )
    by_tag = req.filter(has_t).join(tagged, "tag").select("request_id", "movie_id", F.lit("t").alias("_f"))
    genres = movies.select("movie_id", F.explode(split_genres("genres")).alias("genre")).distinct()
    by_genre = req.filter(has_g).join(genres, "genre").select("request_id", "movie_id", F.lit("g").alias("_f"))
    hits = (
        by_title.unionByName(by_tag).unionByName(by_genre)
        .groupBy("request_id", "movie_id").agg(F.count(F.lit(1)).alias("_have"))
        .join(req.select("request_id", "_n"), "request_id")
        .filter(F.col("_have") == F.col("_n"))
        .select("request_id", "movie_id")
    )
    first_movies = movies.select("movie_id").orderBy("movie_id").limit(k)
    unfiltered = req.filter(F.col("_n") == 0).select("request_id").crossJoin(first_movies)
    top = top_k_per_group(hits.unionByName(unfiltered), ["request_id"], [F.asc("movie_id")], k, salt_buckets=8)
    out = _decorated(g, top, "search_catalog")
    return out.join(_tag_lists(g, out), "movie_id", "left").select(
        "request_id", "rank", "movie_id", "title", split_genres("genres").alias("genres"), "tags", "avg_rating", "poster_url"
    )

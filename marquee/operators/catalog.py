"""Catalogue and user queries: metadata, tag lists, browsing, search, histories, feedback counts.

Requests come as tables (many users, many queries) and are answered in one
job. Title search uses an n-gram index of lower-cased titles: a query's grams
select candidate movies by equi-join, and an exact ``contains`` check keeps
the true matches, so no query is tested against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import round_half_up_2, split_genres
from marquee.functions.indexing import asof_next, dense_index, rank_within_groups, top_k_per_group
from marquee.operators.graph import STANDARD_FEEDBACK

NO_GENRES = "(no genres listed)"
DEFAULT_IMAGE_BASE = "https://images.example.org/w500"
GRAM = 3  # longest n-gram of the title index


def enrich_metadata(movies: DataFrame, links: DataFrame, metadata: DataFrame, image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Outside id, poster address and overview per movie; movies without metadata kept.

    A poster address is null without a link, a record, or a non-empty path.
    """
    path = F.nullif(F.col("poster_path"), F.lit(""))
    return (
        movies.select("movie_id")
        .join(links.select("movie_id", "tmdb_id"), "movie_id", "left")
        .join(metadata.select("tmdb_id", "poster_path", "overview"), "tmdb_id", "left")
        .select("movie_id", "tmdb_id", F.concat(F.lit(image_base), path).alias("poster_url"), "overview")
    )


def movie_tag_lists(movies: DataFrame, movie_tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct tag names of each movie's edges, sorted by bytes; ``[]`` when none."""
    names = dictionary.filter(F.col("tag").isNotNull()).select("tag_id", "tag").distinct()
    lists = (
        movie_tags.select("movie_id", "tag_id").join(names, "tag_id")
        .groupBy("movie_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return movies.select("movie_id").join(lists, "movie_id", "left").select(
        "movie_id", tags.alias("tags"), F.size(tags).alias("n_tags")
    )


def top_movie_tags(relevance: DataFrame, genome_tags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant dictionary tags per movie, nulls last, ties to the lower id."""
    named = relevance.join(genome_tags.select("tag_id", "tag"), "tag_id")
    ranked = top_k_per_group(named, ["movie_id"], [F.desc_nulls_last("relevance"), F.asc("tag_id")], k)
    return ranked.select("movie_id", "rank", "tag_id", "tag", "relevance")


def list_genres(movies: DataFrame) -> DataFrame:
    """Distinct genres without the no-genre marker, numbered in byte order."""
    genres = (
        movies.filter(F.col("genres").isNotNull())
        .select(F.explode(split_genres("genres")).alias("genre"))
        .filter(F.col("genre") != NO_GENRES)
        .distinct()
    )
    return dense_index(genres, ["genre"], "_i", start=1).select(F.col("_i").cast("int").alias("position"), "genre")


def movie_means(edges: DataFrame) -> DataFrame:
    """Rounded mean of each movie's non-null current ratings (0 when unrated)."""
    return edges.groupBy("movie_id").agg(F.avg("rating").alias("_mean"))


def with_avg_rating(df: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``avg_rating``: the rounded mean, 0 for a movie without ratings."""
    return df.join(means, "movie_id", "left").withColumn("avg_rating", round_half_up_2("_mean")).drop("_mean")


def browse(movies: DataFrame, requests: DataFrame, size: int = 10) -> DataFrame:
    """``size`` consecutive catalogue movies from each request's ``start_id``, positions 1..size.

    The first movie at or above the start comes from a forward as-of join,
    then the window is an equi-join on the catalogue's dense positions.
    """
    numbered = dense_index(movies.select("movie_id"), ["movie_id"], "_p")
    first = asof_next(requests, "start_id", numbered, "movie_id", "_first")
    first = first.join(numbered.select(F.col("movie_id").alias("_first"), F.col("_p").alias("_p0")), "_first")
    window = first.select(
        "request_id", "start_id", "_p0", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_off")
    ).withColumn("_p", F.col("_p0") + F.col("_off"))
    return window.join(numbered, "_p").select(
        "request_id", "start_id", (F.col("_off") + 1).cast("int").alias("position"), "movie_id"
    )


def title_grams(movies: DataFrame) -> DataFrame:
    """``(movie_id, glen, gram)``: every distinct 1-, 2- and 3-character piece of the lower-cased title."""
    low = movies.select("movie_id", F.lower("title").alias("_t")).filter(F.col("_t").isNotNull())
    pieces = F.expr(
        f"flatten(transform(sequence(1, {GRAM}), n -> "
        "transform(sequence(1, greatest(length(_t) - n + 1, 0)), i -> named_struct('glen', n, 'gram', substring(_t, i, n)))))"
    )
    return low.select("movie_id", F.explode(F.array_distinct(pieces)).alias("g")).select(
        "movie_id", F.col("g.glen").alias("glen"), F.col("g.gram").alias("gram")
    ).filter(F.length("gram") == F.col("glen"))


def query_grams(queries: DataFrame, col: str = "query") -> DataFrame:
    """``(query, glen, gram)``: the index grams a lower-cased query needs to contain."""
    low = F.lower(F.col(col))
    n = F.least(F.length(low), F.lit(GRAM))
    grams = F.expr(
        f"array_distinct(transform(sequence(1, greatest(length(lower({col})) - least(length(lower({col})), {GRAM}) + 1, 1)), "
        f"i -> substring(lower({col}), i, least(length(lower({col})), {GRAM}))))"
    )
    return queries.filter(F.length(low) > 0).select(col, n.alias("glen"), F.explode(grams).alias("gram"))


def title_matches(queries: DataFrame, movies: DataFrame, col: str = "query") -> DataFrame:
    """``(query, movie_id)`` for every movie whose lower-cased title contains the lower-cased query.

    Candidates hold every gram of the query (an equi-join on the index); the
    literal ``contains`` check then removes false positives.
    """
    qg = query_grams(queries.select(col).distinct(), col)
    need = qg.groupBy(col).agg(F.count(F.lit(1)).alias("_need"))
    hits = (
        # The index has many rows a title, though Spark takes it to be as small as the titles: never broadcast it.
        qg.join(title_grams(movies).hint("merge"), ["glen", "gram"])
        .groupBy(col, "movie_id").agg(F.count(F.lit(1)).alias("_have"))
        .join(need, col)
        .filter(F.col("_have") == F.col("_need"))
    )
    # Nor the titles themselves: they are as many as the catalogue has movies.
    titles = movies.select("movie_id", F.lower("title").alias("_t")).hint("merge")
    return hits.join(titles, "movie_id").filter(F.col("_t").contains(F.lower(F.col(col)))).select(col, "movie_id")


def feedback_stats(feedback: DataFrame) -> DataFrame:
    """Counts per movie and feedback type; the four standard types default to 0.

    An edge without a type has no row of its own; its movie still gets the four.
    """
    counts = feedback.where(F.col("feedback_type").isNotNull()).groupBy("movie_id", "feedback_type").agg(
        F.count(F.lit(1)).alias("_c"))
    standard = F.array(*[F.lit(t) for t in STANDARD_FEEDBACK])
    grid = feedback.select("movie_id").distinct().select("movie_id", F.explode(standard).alias("feedback_type"))
    return grid.join(counts, ["movie_id", "feedback_type"], "full").select(
        "movie_id", "feedback_type", F.coalesce("_c", F.lit(0)).cast("long").alias("count")
    )


def feedback_stats_wide(feedback: DataFrame) -> DataFrame:
    """One row per movie with a column per standard type; ``other`` has all other edges, those without a type too."""
    kind = F.coalesce("feedback_type", F.lit(""))
    return feedback.groupBy("movie_id").agg(
        *[F.count_if(kind == t).alias(t) for t in STANDARD_FEEDBACK],
        F.count_if(~kind.isin(*STANDARD_FEEDBACK)).alias("other"),
    )


def user_interactions(edges: DataFrame, feedback: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and feedback of every user with titles, numbered newest first.

    Numbering uses a global dense index, so a very active user is never
    gathered into one task.
    """
    rated = edges.select("user_id", "movie_id", F.lit("RATED").alias("kind"), "rating",
                         F.lit(None).cast("string").alias("feedback_type"), "ts")
    gave = feedback.select("user_id", "movie_id", F.lit("GAVE_FEEDBACK").alias("kind"),
                           F.lit(None).cast("double").alias("rating"), "feedback_type", "ts")
    rows = rated.unionByName(gave)
    numbered = rank_within_groups(rows, ["user_id"], [F.desc("ts"), F.asc("kind"), F.asc("movie_id")], "seq")
    return numbered.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "seq", "movie_id", "title", "kind", "rating", "feedback_type", "ts"
    )


def second_word(col: str | Column) -> Column:
    """The second whitespace-separated word of a text, null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    words = F.split(F.trim(c), r"\s+")
    return F.when(F.size(words) >= 2, F.element_at(words, 2))


def dictionary_names(dictionary: DataFrame) -> DataFrame:
    """``(tag_id, tag)`` of named dictionary entries."""
    return dictionary.filter(F.col("tag").isNotNull()).select("tag_id", "tag")


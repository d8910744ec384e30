"""The user-movie-tag graph as keyed tables, and set-based loads that merge into it.

Every load is a merge that returns the new table instead of a stream of
single-row writes: the incoming batch is reduced to its last row per key
(a ``max`` over a ``struct`` ordering key, one hash aggregate), then joined to
the target. Tests for a match use the join, never a null check, so an
incoming null clears a value.

Tables:

* ``users(user_id)``
* ``movies(movie_id, title, genres)`` plus optional statistics
* ``tags(tag_id, tag)`` the tag dictionary
* ``rating_edges(user_id, movie_id, rating, ts)``
* ``tag_events(user_id, movie_id, tag, ts, tag_id)``
* ``movie_tags(movie_id, tag_id, relevance)``
* ``feedback(user_id, movie_id, feedback_type, ts)``
* ``rec_feedback(user_id, movie_id, quality, ts)``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import export_ts, split_genres, strip_year_suffix
from marquee.functions.indexing import dense_index

STANDARD_FEEDBACK = ("like", "dislike", "save_for_later", "not_interested")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, keeping ``cols``.

    One hash aggregate: ``max(struct(order..., cols...))`` combines map-side,
    so a hot key never gathers its rows into one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in cols])
    return df.groupBy(*key).agg(F.max(packed).alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the source file and the row's position within it."""
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


# ---------------------------------------------------------------- tag dictionary

def user_tag_texts(tags: DataFrame) -> DataFrame:
    """Distinct non-null user tag texts, exactly as written."""
    return tags.filter(F.col("tag").isNotNull()).select("tag").distinct()


def lowest_id_per_name(dictionary: DataFrame) -> DataFrame:
    """``(tag, tag_id)``: the lowest id holding each exact name."""
    return dictionary.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("tag_id").alias("tag_id"))


def tag_vocabulary_diff(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Each distinct user tag text and whether the dictionary holds it exactly."""
    names = genome_tags.select("tag").distinct().withColumn("_in", F.lit(True))
    return user_tag_texts(tags).join(names, "tag", "left").select(
        "tag", F.coalesce("_in", F.lit(False)).alias("in_dictionary")
    )


def extend_tag_dictionary(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Dictionary plus every unknown user tag, numbered after the largest id in byte order.

    Columns: tag_id, tag, is_new.
    """
    new = user_tag_texts(tags).join(genome_tags.select("tag"), "tag", "left_anti")
    top = genome_tags.agg(F.coalesce(F.max("tag_id"), F.lit(0)).alias("_max"))
    numbered = dense_index(new, ["tag"], "_i")
    added = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_max") + F.col("_i") + 1).alias("tag_id"), "tag", F.lit(True).alias("is_new")
    )
    return genome_tags.select("tag_id", "tag", F.lit(False).alias("is_new")).unionByName(added)


def assign_tag_ids(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Tag nodes created by name get the lowest dictionary id with that name; none are added."""
    return user_tag_texts(tags).join(lowest_id_per_name(genome_tags), "tag", "left")


def upsert_tags(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tag nodes by name with dictionary ids, inserting dictionary names not yet present."""
    nodes = user_tag_texts(tags).withColumn("_node", F.lit(True))
    return lowest_id_per_name(dictionary).join(nodes, "tag", "full").select(
        "tag", "tag_id", F.col("_node").isNull().alias("inserted")
    )


def find_duplicate_tags(genome_tags: DataFrame) -> DataFrame:
    """Names held by more than one dictionary id, with the ids ascending."""
    return (
        genome_tags.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.array_sort(F.collect_list("tag_id")).alias("tag_ids"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def merge_duplicate_tags(genome_tags: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the lowest id per name; move edges onto it, keeping the highest relevance.

    Returns ``(tags, movie_tags)``. Edges on ids outside the dictionary stay.
    """
    keep = genome_tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("tag_id").alias("_keep"))
    remap = genome_tags.join(keep, "tag").select("tag_id", "_keep")
    moved = edges.join(remap, "tag_id", "left").select(
        "movie_id", F.coalesce("_keep", "tag_id").alias("tag_id"), "relevance"
    )
    merged = moved.groupBy("movie_id", "tag_id").agg(F.max("relevance").alias("relevance"))
    kept_tags = genome_tags.join(keep, "tag", "left").filter(
        F.col("_keep").isNull() | (F.col("tag_id") == F.col("_keep"))
    ).select("tag_id", "tag")
    return kept_tags, merged


# ---------------------------------------------------------------- edges

def load_tag_events(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One event per (user, movie, tag, time) with the tag's lowest dictionary id."""
    events = tags.filter(F.col("tag").isNotNull()).select("user_id", "movie_id", "tag", "ts").distinct()
    return events.join(lowest_id_per_name(dictionary), "tag", "left").select(
        "user_id", "movie_id", "tag", export_ts("ts").alias("ts"), "tag_id"
    )


def latest_tag_events(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """One tag per (user, movie) from dictionary names only: the latest, ties to the last text."""
    ids = lowest_id_per_name(genome_tags)
    known = tags.join(ids.select("tag"), "tag", "left_semi")
    latest = last_per_key(known, ["user_id", "movie_id"], ["ts", "tag"], ["tag", "ts"])
    return latest.join(ids, "tag").select("user_id", "movie_id", "tag", "tag_id", export_ts("ts").alias("ts"))


def last_scores(genome_scores: DataFrame, positioned: bool = False) -> DataFrame:
    """One relevance per (movie, tag): the row last in file order, a null included.

    ``positioned`` says the rows already carry ``_file`` and ``_row``; otherwise
    ``genome_scores`` must be a file scan.
    """
    rows = genome_scores if positioned else with_file_position(genome_scores)
    return last_per_key(rows, ["movie_id", "tag_id"], ["_file", "_row"], ["relevance"])


def load_relevance(genome_scores: DataFrame) -> DataFrame:
    """Relevance edges: one per scored (movie, tag), the last row in file order winning."""
    return last_scores(genome_scores)


def event_pairs(tag_events: DataFrame) -> DataFrame:
    """Distinct (movie, tag id) pairs of tag events."""
    return tag_events.select("movie_id", "tag_id").distinct()


def link_movie_tags(edges: DataFrame, tag_events: DataFrame) -> DataFrame:
    """Existing relevance edges plus one edge per event pair not yet linked."""
    pairs = event_pairs(tag_events).withColumn("_ev", F.lit(True))
    return edges.join(pairs, ["movie_id", "tag_id"], "full").select(
        "movie_id", "tag_id", "relevance", F.coalesce("_ev", F.lit(False)).alias("from_events")
    )


def merge_relevance(tag_events: DataFrame, genome_scores: DataFrame, movies: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Upsert scores onto event edges where both the movie and the tag exist."""
    target = event_pairs(tag_events).withColumn("_tgt", F.lit(True))
    scores = (
        with_file_position(genome_scores)
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .join(genome_tags.select("tag_id"), "tag_id", "left_semi")
    )
    applied = last_scores(scores, positioned=True).withColumn("_app", F.lit(True))
    return target.join(applied, ["movie_id", "tag_id"], "full").select(
        "movie_id", "tag_id", F.col("relevance"), F.coalesce("_app", F.lit(False)).alias("applied")
    )


def update_relevance(tag_events: DataFrame, genome_scores: DataFrame) -> DataFrame:
    """Set relevance on existing event edges only; never insert."""
    scores = last_scores(genome_scores).withColumn("_hit", F.lit(True))
    return event_pairs(tag_events).join(scores, ["movie_id", "tag_id"], "left").select(
        "movie_id", "tag_id", "relevance", F.coalesce("_hit", F.lit(False)).alias("updated")
    )


def known_users(ratings: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Distinct user ids of the ratings, and of the tags when given."""
    users = ratings.select("user_id")
    if tags is not None:
        users = users.unionByName(tags.select("user_id"))
    return users.filter(F.col("user_id").isNotNull()).distinct()


def _events(interactions: DataFrame, kind: str, users: DataFrame, movies: DataFrame) -> DataFrame:
    return (
        interactions.filter(F.col("kind") == kind)
        .join(users, "user_id", "left_semi")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )


def latest_events(interactions: DataFrame, kind: str, users: DataFrame, movies: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per (user, movie), the event of ``kind`` with the greatest (ts, event_id), known pairs only."""
    ev = _events(interactions, kind, users, movies)
    return last_per_key(ev, ["user_id", "movie_id"], ["ts", "event_id"], [*cols, "ts", "event_id"])


def upsert_feedback(interactions: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One current feedback type per known (user, movie); a later event replaces it."""
    return latest_events(interactions, "feedback", users, movies, ["feedback_type"]).drop("event_id")


def upsert_rec_feedback(interactions: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One current recommendation quality per known (user, movie), unvalidated."""
    return latest_events(interactions, "quality", users, movies, ["quality"]).drop("event_id")


def submit_ratings(edges: DataFrame, interactions: DataFrame, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply live rating events of known users and movies to the rating edges.

    Returns ``(edges, skipped)``: the merged edges with their ``source``
    ('live' or 'export'), and a one-row count of skipped rating events.
    """
    live = latest_events(interactions, "rating", users, movies, ["rating"]).drop("event_id")
    merged = apply_live_ratings(edges, live)
    ratings = interactions.filter(F.col("kind") == "rating")
    applied = _events(interactions, "rating", users, movies)
    skipped = ratings.agg(F.count(F.lit(1)).alias("_all")).crossJoin(
        applied.agg(F.count(F.lit(1)).alias("_ok"))
    ).select((F.col("_all") - F.col("_ok")).alias("skipped_events"))
    return merged, skipped


def apply_live_ratings(edges: DataFrame, live: DataFrame) -> DataFrame:
    """Upsert ``live(user_id, movie_id, rating, ts)`` onto the rating edges, marking the source."""
    l = live.select("user_id", "movie_id", F.col("rating").alias("_r"), F.col("ts").alias("_ts"), F.lit(True).alias("_live"))
    return edges.join(l, ["user_id", "movie_id"], "full").select(
        "user_id", "movie_id",
        F.when(F.col("_live"), F.col("_r")).otherwise(F.col("rating")).alias("rating"),
        F.when(F.col("_live"), F.col("_ts")).otherwise(F.col("ts")).alias("ts"),
        F.when(F.col("_live"), F.lit("live")).otherwise(F.lit("export")).alias("source"),
    )


# ---------------------------------------------------------------- movies and users

def movie_stubs(movies: DataFrame, *id_sources: DataFrame) -> DataFrame:
    """Untitled movie rows for ids named by edges but absent from the catalogue."""
    ids = None
    for src in id_sources:
        s = src.select("movie_id")
        ids = s if ids is None else ids.unionByName(s)
    missing = ids.filter(F.col("movie_id").isNotNull()).distinct().join(movies.select("movie_id"), "movie_id", "left_anti")
    return missing.select("movie_id", F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("genres"))


def upsert_movies(movies: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert processed movies with statistics onto the catalogue by id.

    A statistic missing from the batch schema is written as 0.
    """
    stat_types = {"total_ratings": T.LongType(), "avg_rating": T.DoubleType(),
                  "total_users": T.LongType(), "popularity_score": T.DoubleType()}
    b = batch.select(
        "movie_id", F.col("title").alias("_title"), F.col("genres").alias("_genres"),
        *[(F.col(c) if c in batch.columns else F.lit(0)).cast(t).alias(f"_{c}") for c, t in stat_types.items()],
        F.lit(True).alias("_in"),
    )
    target = movies.select("movie_id", "title", split_genres("genres").alias("genres"))
    merged = target.join(b, "movie_id", "full")
    hit = F.col("_in").isNotNull()
    return merged.select(
        "movie_id",
        F.when(hit, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_genres")).otherwise(F.col("genres")).alias("genres"),
        *[F.when(hit, F.col(f"_{c}")).alias(c) for c in stat_types],
    )


def refresh_catalog(target: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Set display title and genres from the raw catalogue; insert new movies; keep other columns."""
    src = raw_movies.select(
        "movie_id", strip_year_suffix("title").alias("_title"), split_genres("genres").alias("_genres"),
        F.lit(True).alias("_in"),
    )
    merged = target.join(src, "movie_id", "full")
    hit = F.col("_in").isNotNull()
    others = [c for c in target.columns if c not in ("movie_id", "title", "genres")]
    return merged.select(
        "movie_id",
        F.when(hit, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_genres")).otherwise(F.col("genres")).alias("genres"),
        *others,
    )


def allocate_users(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """New user ids after the largest existing one, one per request in (ts, event_id) order."""
    top = existing.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_max"))
    numbered = dense_index(requests.select("event_id", "ts"), ["ts", "event_id"], "_k", start=1)
    return numbered.crossJoin(F.broadcast(top)).select("event_id", (F.col("_max") + F.col("_k")).alias("user_id"))


def key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in key])
    return (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), text.alias("key_text"), F.col("rows").cast("long"))
    )

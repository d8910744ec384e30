"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; near copies differ in few of them. To find all pairs
within a distance, the fingerprints are split again and again by their Hamming
distance to a vantage point: the near half, and the far half together with those
of the near half that lie within reach of the boundary. By the triangle
inequality no pair within reach is ever parted. The upper part of the tree is
fitted on a bounded sample and deals all fingerprints into shards; inside a
shard the same splitting goes on until few enough are left to compare each with
each. Every leaf links its groups by their least members, not by all pairs, and
the links of all shards are joined into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.words import as_bytes, map_batches, stored

#: Bound of the sample on which the upper part of the tree is fitted.
SAMPLE = 16_384
#: Fingerprints that a shard should hold, and that are compared each with each. Every further
#: cut copies those near its boundary, so shards are as large as a task works off in seconds.
SHARD, LEAF = 100_000, 384


def fingerprint(data: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Bits that are set in more than half of the hashes of all word shingles; 0 without words."""
    words = data.lower().split()
    if not words:
        return 0
    text, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(text[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.uint64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@dataclass
class Split:
    """An inner node of the tree; ``near`` and ``far`` are further nodes or shard numbers."""

    vantage: int
    radius: int
    near: Split | int
    far: Split | int


def divide(points: np.ndarray, reach: int, tries: int = 8) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Vantage point, radius, and which points go near and far; None if no split makes both parts smaller."""
    best = None
    for vantage in points[np.linspace(0, len(points) - 1, tries).astype(int)]:
        away = np.bitwise_count(points ^ vantage)
        radius = int(np.median(away))
        for r in (radius, radius - 1):
            near, far = away <= r, away > r - reach
            cost = float(near.sum()) ** 1.7 + float(far.sum()) ** 1.7
            if not far.all() and not near.all() and (best is None or cost < best[0]):
                best = cost, int(vantage), r, near, far
    return best[1:] if best else None


def plant(points: np.ndarray, reach: int, most: float) -> tuple[Split | int, int]:
    """A tree whose leaves hold ``most`` points or fewer where they can be split, and its number of leaves."""
    leaves = 0

    def grow(part: np.ndarray) -> Split | int:
        nonlocal leaves
        found = divide(part, reach) if len(part) > max(most, 16) else None
        if found is None:
            leaves += 1
            return leaves - 1
        vantage, radius, near, far = found
        return Split(vantage, radius, grow(part[near]), grow(part[far]))

    return grow(points), leaves


def deal(tree: Split | int, points: np.ndarray, reach: int) -> list[tuple[int, np.ndarray]]:
    """Shard numbers and the places of the points that each gets."""
    out, waiting = [], [(tree, np.arange(len(points)))]
    while waiting:
        node, at = waiting.pop()
        if isinstance(node, int):
            out.append((node, at))
        elif len(at):
            away = np.bitwise_count(points[at] ^ np.uint64(node.vantage))
            waiting += [(node.near, at[away <= node.radius]), (node.far, at[away > node.radius - reach])]
    return out


def link_points(points: np.ndarray, names: np.ndarray, reach: int) -> np.ndarray:
    """Links (name, least name of its group) that connect all points within reach of each other."""
    links, waiting = [np.empty((0, 2), dtype=np.int64)], [np.arange(len(points))]
    while waiting:
        at = waiting.pop()
        found = divide(points[at], reach) if len(at) > LEAF else None
        if found:
            waiting += [at[found[2]], at[found[3]]]
            continue
        # Blocks bound the memory where points lie too close together to be split.
        for i in range(0, len(at), LEAF):
            for j in range(i, len(at), LEAF):
                own = at[i : i + LEAF] if i == j else np.concatenate([at[i : i + LEAF], at[j : j + LEAF]])
                close = np.bitwise_count(points[own][:, None] ^ points[own]) <= reach
                some = np.flatnonzero(close.sum(axis=1) > 1)
                if not len(some):
                    continue
                close, own = close[np.ix_(some, some)], own[some]
                least = names[own]
                while True:
                    new = np.where(close, least, np.iinfo(np.int64).max).min(axis=1)
                    if (new == least).all():
                        break
                    least = new
                links.append(np.column_stack([names[own], least])[least != names[own]])
        if len(links) > 64:
            links = [np.unique(np.concatenate(links), axis=0)]
    return np.unique(np.concatenate(links), axis=0)


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between names of unique fingerprints at ``distance`` bits or fewer.

    ``prints`` has ``fingerprint`` (the bits as a bigint) and ``name`` (bigint).
    """
    number = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).select("fingerprint").limit(SAMPLE).toPandas()["fingerprint"]
    points = sample.to_numpy(dtype=np.int64).view(np.uint64)
    tree, shards = plant(points, distance, SHARD * len(points) / max(number, 1))

    def route():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            dealt = deal(tree, batch.column("fingerprint").to_numpy().view(np.uint64), distance)
            at = np.concatenate([x for _, x in dealt])
            return {
                "shard": np.repeat([s for s, _ in dealt], [len(x) for _, x in dealt]).astype(np.int32),
                "fingerprint": batch.column("fingerprint").take(pa.array(at)),
                "name": batch.column("name").take(pa.array(at)),
            }

        return work

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        found = link_points(shard["fingerprint"].to_numpy().view(np.uint64), shard["name"].to_numpy(), distance)
        return pd.DataFrame(found, columns=["a", "b"])

    dealt = map_batches(prints.select("fingerprint", "name", F.lit(b"").alias("data")), route,
                        "shard int, fingerprint bigint, name bigint")
    return dealt.repartition(max(1, shards), "shard").groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits or fewer.

    Returns id, ``fingerprint`` (bigint of the 64 bits) and ``component_id``, the
    least id reachable, for every row. Ids are integers; rows with equal ids count
    as one document and are linked. Null, empty and blank texts have fingerprint 0.
    Texts of fewer words than ``shingle`` are hashed whole.
    """
    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = [fingerprint(x, shingle) for x in batch.column("data").to_pylist()]
            return {"id": batch.column("id"), "fingerprint": np.array(found, dtype=np.uint64).view(np.int64)}

        return work

    numbered = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    rows = stored(map_batches(as_bytes(numbered, "_id", "_text"), make, "id bigint, fingerprint bigint"), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("name")), "simhash")
    links = link_fingerprints(prints, distance)
    same_id = rows.join(prints, "fingerprint").where("id <> name").groupBy("id").agg(
        F.min("name").alias("a"), F.max("name").alias("b")).where("a <> b").select("a", "b")
    groups = connected_components(links.unionByName(same_id))
    named = prints.join(groups, prints["name"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id")
    )
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The document of least id of each group, with all its columns. Ids are unique."""
    first = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_first"))
    return docs.join(first, F.col(id_col) == F.col("_first"), "left_semi")

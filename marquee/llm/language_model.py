"""Scores of texts by a class-based bigram model.

Every word belongs to a class. A text's probability is the product, over its
words and an end mark, of two parts: how likely the word's class follows the
class before, and how likely the class emits the word.

* Exchange clustering first moves the most frequent words, and groups of all others
  by their ending, one at a time to the class that most raises the likelihood of all
  training bigrams. It works on counts of pairs of such types, at most ``TYPES`` squared.
* Then every word leaves its ending's group for the class that best explains the
  classes before and after it: first the words that tasks look up, then, given
  those, all others. The counts are grouped by word on Spark.
* Classes and counts of all training words are a table. Frequent words are looked up
  within the tasks; the rare rest is joined with it. Only words never seen in
  training take the class of their ending.
* Counts are discounted, and what that frees goes to words never seen; class
  transitions are smoothed with the share of each class.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Tally, as_bytes, gather, map_batches, stored

END = b"\n"  # no word contains white space
CLASSES = 64
#: Types for clustering: frequent words, and endings for all others.
FREQUENT, ENDINGS = 768, 256
TYPES = FREQUENT + ENDINGS
#: Frequent words, at most, whose counts are sent to every task.
LOOKED_UP = 200_000
#: Added to the counts of the plain word model that scores are held against.
ADDED = 0.1
#: Weight of the share of a class in a transition, in tokens.
SMOOTHING = 20.0


class TypeOf(dict):
    """Words to their numbers, and all others to one of their ending, from ``first``; the words met first are remembered."""

    def __init__(self, numbers: dict[bytes, int], first: int):
        super().__init__(numbers)
        self.first = first

    def __missing__(self, word: bytes) -> int:
        found = self.first + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDINGS
        if len(self) < 400_000:
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def tokens(data: bytes) -> list[bytes]:
    return [*data.lower().split(), END]


class _WordCounts(Tally):
    def __init__(self):
        self.found = Counter()

    def add(self, batch: pa.RecordBatch) -> None:
        for data in batch.column("data").to_pylist():
            self.found.update(tokens(data))

    def __len__(self) -> int:
        return len(self.found)

    def rows(self) -> dict[str, object]:
        return {"word": list(self.found), "n": list(self.found.values())}


class _Pairs(Tally):
    """How often one type follows another."""

    def __init__(self, types: dict[bytes, int]):
        self.types, self.found = TypeOf(types, FREQUENT), np.zeros(TYPES * TYPES, dtype=np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        # A text begins after the end of another, so the texts of a batch are one sequence.
        at = self.types.of([END, *(w for data in batch.column("data").to_pylist() for w in tokens(data))])
        self.found += np.bincount(at[:-1] * TYPES + at[1:], minlength=TYPES * TYPES)

    def __len__(self) -> int:
        return 0

    def rows(self) -> dict[str, object]:
        some = np.flatnonzero(self.found)
        return {"pair": some.astype(np.int32), "n": self.found[some]}


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """A class for each type such that classes predict one another as well as exchanges can make them."""
    def plogp(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    own = np.empty(len(pairs), dtype=np.int64)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            out, into, self_loop = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            if not out.any() and not into.any():
                continue
            a = own[w]
            out[a] -= self_loop
            into[a] -= self_loop
            joint[a] -= out
            joint[:, a] -= into
            joint[a, a] -= self_loop
            # What each class would gain: changed rows and columns of the joint counts, and their sums.
            rows, columns = joint.sum(1), joint.sum(0)
            gain = (plogp(joint + out) - plogp(joint)).sum(1) + (plogp(joint + into[:, None]) - plogp(joint)).sum(0)
            corner = np.diagonal(joint)
            gain += plogp(corner + out + into + self_loop) - plogp(corner + out) - plogp(corner + into) + plogp(corner)
            gain -= plogp(rows + out.sum() + self_loop) - plogp(rows) + plogp(columns + into.sum() + self_loop) - plogp(columns)
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-6:
                b = a
            joint[b] += out
            joint[:, b] += into
            joint[b, b] += self_loop
            if b != a:
                own[w], moved = b, moved + 1
                member[w, a], member[w, b] = 0, 1
        if not moved:
            break
    return own


def neighbours(classes: np.ndarray) -> np.ndarray:
    """The class before each token and, from ``CLASSES`` on, the one after it: two columns."""
    return np.stack([np.roll(classes, 1), CLASSES + np.roll(classes, -1)], axis=1)


def place(found: DataFrame, joint: np.ndarray, key: str) -> DataFrame:
    """The class that best explains each word's neighbours.

    ``found`` has the word's ``key``, ``near`` (a neighbour's class, as ``neighbours``
    numbers them) and ``n``; ``joint`` counts how often one class follows another.
    """
    follows = np.log((joint + 0.1) / (joint.sum(1, keepdims=True) + 0.1 * CLASSES))
    # A word's own share in a class falls with the size of the class; it counts once per token, as does each side.
    gain = np.concatenate([follows - np.log(joint.sum(0) + 1), follows.T])
    kind = found.schema[key].dataType.simpleString()
    # A word has at most two entries for each class.
    lists = found.groupBy(key, "near").agg(F.sum("n").alias("n")).groupBy(key).agg(F.collect_list(F.struct("near", "n")).alias("data"))

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            near = batch.column("data")
            flat = near.flatten()
            row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
            counts = np.zeros((len(near), 2 * CLASSES))
            counts[row, flat.field("near").to_numpy()] = flat.field("n").to_numpy()
            return {key: batch.column(key), "class": (counts @ gain).argmax(axis=1).astype(np.int32)}

        return work

    return map_batches(lists, make, f"{key} {kind}, class int")


@dataclass
class ClassModel:
    """Base-10 logarithms throughout. ``counts`` has every training word with its count and class."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    class_of: np.ndarray  # of the words in ``frequent``, in their order, then of each ending
    transitions: np.ndarray  # class before, class
    emitted: np.ndarray  # tokens of each class
    unseen: np.ndarray  # share, in tokens, that each class keeps for unseen words
    discount: float
    frequent: dict[bytes, int]  # count of each word that tasks look up


def fit_class_model(texts: DataFrame, text_col: str = "text") -> ClassModel:
    """Learn classes, transitions and emissions from all texts. Null texts count as empty; there may be none."""
    data = as_bytes(texts.withColumn("_id", F.lit(0)), "_id", text_col)
    counts = stored(
        gather(data, _WordCounts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "language-model"
    )
    # Words by size of their count, on a scale of some hundred steps however large the corpus is.
    step = F.floor(8 * F.log2("n")).cast("int")
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).toPandas().sort_values("step")
    few = {r["n"]: r["words"] for r in counts.where("n <= 2").groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()}
    once, twice = few.get(1, 0), few.get(2, 0)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    kept = sizes[sizes["words"][::-1].cumsum()[::-1] <= LOOKED_UP]["step"]
    looked_up = counts.where(step >= (int(kept.min()) if len(kept) else 1 << 20)).toPandas()
    frequent = dict(zip(map(bytes, looked_up["word"]), looked_up["n"].tolist()))
    del looked_up
    frequent = dict(sorted(frequent.items(), key=lambda x: (-x[1], x[0])))
    types = {w: k for k, w in enumerate(islice(frequent, FREQUENT))}

    found = gather(data, lambda: _Pairs(types), "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(TYPES * TYPES)
    pairs[found["pair"].to_numpy(dtype=np.int64)] = found["n"]
    pairs = pairs.reshape(TYPES, TYPES)
    own = exchange(pairs)
    member = np.eye(CLASSES)[own]

    # Words that are looked up: all but the types of their own are placed by their neighbours.
    spark, known = texts.sparkSession, len(frequent)
    shared = spark.sparkContext.broadcast(list(frequent))
    numbers = lambda: TypeOf({w: k for k, w in enumerate(shared.value)}, known)
    endings = own[FREQUENT:]
    ending_of = TypeOf({}, 0)
    class_of = np.concatenate([own[: len(types)], endings[ending_of.of(list(islice(frequent, len(types), None)))], endings])
    if known > len(types):
        near = map_batches(data, lambda: _near_known(numbers(), class_of, len(types), known), "word int, near int, n bigint")
        placed = place(near, member.T @ pairs @ member, "word").toPandas()
        class_of[placed["word"].to_numpy()] = placed["class"]

    # All others are placed given those. The rows without a word count how classes follow one another.
    near = stored(map_batches(data, lambda: _near_rare(numbers(), class_of, known), "word binary, near int, n bigint"), "language-model")
    follows = near.where("word is null").groupBy("near").agg(F.sum("n").alias("n")).toPandas()
    joint = np.zeros(CLASSES * CLASSES)
    joint[follows["near"].to_numpy(dtype=np.int64)] = follows["n"]
    joint = joint.reshape(CLASSES, CLASSES)
    looked_up = spark.createDataFrame(pa.table({"word": pa.array(frequent, pa.binary()), "class": pa.array(class_of[:known], pa.int32())}))
    # None of these words is frequent, so dealing the rows by word once serves both groupings and has no hot key.
    classes = place(near.where("word is not null").repartition("word"), joint, "word").unionByName(looked_up)
    counts = stored(counts.join(classes, "word"), "language-model")

    sizes_of = counts.groupBy("class").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).toPandas()
    words, emitted = np.zeros(CLASSES), np.zeros(CLASSES)
    words[sizes_of["class"].to_numpy(dtype=np.int64)], emitted[sizes_of["class"].to_numpy(dtype=np.int64)] = sizes_of["words"], sizes_of["tokens"]
    share = (emitted + 1) / (emitted.sum() + CLASSES)
    transitions = (joint + SMOOTHING * share) / (joint.sum(1, keepdims=True) + SMOOTHING)
    return ClassModel(
        counts, int(sizes["tokens"].sum()), int(sizes["words"].sum()), class_of, np.log10(transitions),
        emitted + 1, discount * words + 1, discount, frequent,
    )


def _near_known(numbers: TypeOf, class_of: np.ndarray, first: int, known: int):
    """Counts of the neighbours' classes of the words from ``first`` to ``known``."""
    def work(batch: pa.RecordBatch) -> dict[str, object]:
        at = numbers.of([w for data in batch.column("data").to_pylist() for w in tokens(data)])
        mine = (at >= first) & (at < known)
        codes, n = np.unique(at[mine, None] * (2 * CLASSES) + neighbours(class_of[at])[mine], return_counts=True)
        return {"word": (codes // (2 * CLASSES)).astype(np.int32), "near": (codes % (2 * CLASSES)).astype(np.int32), "n": n}

    return work


def _near_rare(numbers: TypeOf, class_of: np.ndarray, known: int):
    """The neighbours' classes of words that are not looked up, and, without a word, counts of pairs of classes."""
    def work(batch: pa.RecordBatch) -> dict[str, object]:
        words = [w for data in batch.column("data").to_pylist() for w in tokens(data)]
        at = numbers.of(words)
        classes = class_of[at]
        pairs = np.bincount(np.roll(classes, 1) * CLASSES + classes, minlength=CLASSES * CLASSES)
        some, rare = np.flatnonzero(pairs), np.flatnonzero(at >= known)
        return {
            "word": [None] * len(some) + [words[k] for k in rare for _ in range(2)],
            "near": np.concatenate([some, neighbours(classes)[rare].ravel()]).astype(np.int32),
            "n": np.concatenate([pairs[some], np.ones(2 * len(rare), dtype=np.int64)]),
        }

    return work


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text.

    Returns id, n_tokens (words and the end), n_known (seen in training), score
    (the class model's) and base_score (of word counts with ``ADDED`` each). All
    unseen words are one event to both models. A null or empty text is its end
    alone. Rows with equal ids are scored each for itself.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    known = np.array(list(model.frequent.values()), dtype=float)
    rest = len(known)
    # The counts end with a place for words that are not looked up; they are joined below.
    shared = docs.sparkSession.sparkContext.broadcast(
        (list(model.frequent), np.append(np.log10(known + ADDED), 0.0), np.append(np.log10(known - model.discount), 0.0))
    )
    own, transitions = model.class_of, model.transitions
    mass, unseen, discount = np.log10(model.emitted), np.log10(model.unseen), model.discount

    def look_up():
        names, base, emission = shared.value
        number_of = TypeOf({w: k for k, w in enumerate(names)}, rest)

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            rows = {c: [] for c in columns}
            for key, name, data in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "data"))):
                text = tokens(data)
                at = number_of.of(text)
                known, others = np.minimum(at, rest), defaultdict(list)
                for k in np.flatnonzero(at >= rest).tolist():
                    others[text[k]].append(k)
                # The row of the text itself has a word that no text can have, so it is joined with nothing.
                rows["key"] += [key] * (len(others) + 1)
                rows["word"] += [b"\n%d" % key, *others]
                rows["places"] += [None, *others.values()]
                for c, value, none in (
                    ("id", name, None), ("classes", own[at].astype(np.uint8).tobytes(), None), ("n_known", int((at < rest).sum()), 0),
                    ("base", float(base[known].sum()), 0.0), ("emission", float(emission[known].sum()), 0.0),
                ):
                    rows[c] += [value, *[none] * len(others)]
            return rows

        return work

    def add_up():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            # All texts of the batch are one sequence of classes; each has its end at least.
            data = batch.column("data").to_pylist()
            classes = np.frombuffer(b"".join(data), np.uint8).copy()
            lengths = np.array([len(x) for x in data])
            starts = np.cumsum(lengths) - lengths
            words = batch.column("rare").flatten()
            places = words.field("places")
            word = np.repeat(np.arange(len(words)), places.value_lengths().to_numpy())
            text = np.repeat(np.arange(len(data)), batch.column("rare").value_lengths().to_numpy())[word]
            at = places.flatten().to_numpy() + starts[text]
            n = words.field("n").to_numpy()[word]
            seen = n > 0
            classes[at[seen]] = words.field("class").fill_null(0).to_numpy()[word[seen]]
            emitted = unseen[classes[at]]
            emitted[seen] = np.log10(n[seen] - discount)
            before = np.roll(classes, 1)
            before[starts] = classes[starts + lengths - 1]
            scores = np.add.reduceat(transitions[before, classes] - mass[classes], starts)
            scores += batch.column("emission").to_numpy() + np.bincount(text, emitted, minlength=len(data))
            return {"score": scores, **{c: batch.column(c) for c in (id_col, "n_tokens", "n_known", "base_score")}}

        return work

    columns = ("key", "id", "word", "classes", "places", "n_known", "base", "emission")
    keyed = as_bytes(docs, id_col, text_col, F.monotonically_increasing_id().alias("key"))
    parts = map_batches(
        keyed, look_up,
        f"key bigint, id {id_type}, word binary, classes binary, places array<int>, n_known bigint, base double, emission double",
    )
    n, times = F.coalesce("n", F.lit(0)), F.when(F.col("places").isNull(), 0).otherwise(F.size("places"))
    whole = np.log10(model.n_tokens + ADDED * (model.n_words + 1))
    texts = (
        parts.join(model.counts, "word", "left")
        .groupBy("key")
        .agg(
            F.max("id").alias(id_col), F.max("classes").alias("data"), F.sum("emission").alias("emission"),
            F.collect_list(F.when(F.col("places").isNotNull(), F.struct("places", n.alias("n"), "class"))).alias("rare"),
            F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + times * F.log10(n + ADDED)).alias("base"),
        )
        .withColumn("n_tokens", F.octet_length("data").cast("bigint"))
        .withColumn("base_score", F.col("base") - F.col("n_tokens") * F.lit(float(whole)))
    )
    return map_batches(texts, add_up, f"{id_col} {id_type}, n_tokens bigint, n_known bigint, score double, base_score double")

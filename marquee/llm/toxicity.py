"""Toxicity by a weighted lexicon that is matched on folded text.

Folding undoes common disguises: letters of other scripts that look Latin,
accents, and digits or signs that stand for letters. An Aho-Corasick automaton
then finds all lexicon entries in one pass. An entry is the beginning of a word
or, with a closing space, a whole word; an exception phrase is a longer entry of
weight zero that takes the place of the entry inside it. The weights found,
alone and in relation to the length of the text, give the score.

The lexicon, the exceptions and the two weights of the score are learned from
labelled documents, about ``MAX_LABELLED`` of them at most.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import as_bytes, map_batches, stored
from marquee.session import ship_package

#: Labelled documents that the lexicon is learned from; beyond them, a share of that size.
MAX_LABELLED = 20_000
#: Bound of the lexicon, and of the exceptions.
MAX_ENTRIES = 5_000
#: Documents of different wording that must hold an entry or exception, at least,
#: and the share of the toxic documents that an entry must reach.
MIN_DOCS, MIN_SHARE = 5, 0.004
#: An entry is this many times likelier in a toxic document than in a clean one, at least.
MIN_ODDS = 20.0

#: Characters that look like a Latin letter, or that are written in its place. As ``1``, ``l``
#: and ``i`` stand for each other, all three become ``i``.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ո": "n", "ս": "u",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ł": "i", "ø": "o", "đ": "d",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "l": "i",
}


class _Folding(dict):
    """Code point to folded letters, filled in as characters are met."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        out = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        # Marks that only modify a letter vanish; whatever else is no letter ends a word.
        invisible = unicodedata.category(chr(code)) in ("Mn", "Cf")
        self[code] = "" if invisible else out if out.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> list[str]:
    """The words of a text in folded letters."""
    return text.translate(_FOLDING).split()


def spaced(words: list[str]) -> str:
    """Words with a space on either side of each, so that neighbours share none."""
    return f" {'  '.join(words)} "


@dataclass
class Lexicon:
    """Entries with their weights, exception phrases, and how weight becomes a score.

    Entries and phrases are in the form of :func:`spaced`, without the closing space
    where a word may go on.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    intercept: float = -4.0
    slopes: tuple[float, float] = (1.0, 1.0)

    @classmethod
    def of_terms(cls, terms: dict[str, float], exceptions: list[str] | None = None) -> Lexicon:
        """A lexicon of whole words or phrases written plainly."""
        return cls({spaced(fold(t)): w for t, w in terms.items()}, [spaced(fold(x)) for x in exceptions or []])

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((x, 0.0) for x in self.exceptions)]:
            found.add_word(entry, (entry, weight))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + features @ np.array(self.slopes))))


def features(words: list[str], automaton: ahocorasick.Automaton | None) -> tuple[float, float]:
    """Weight found in a text, and weight by its length, both on a log scale."""
    found = sum(w for _, (_, w) in automaton.iter_long(spaced(words))) if automaton and words else 0.0
    return float(np.log1p(found)), float(np.log1p(100 * found / (len(words) + 20)))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text from 0 to 1, higher for likelier toxic; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            found = [features(fold(x or ""), automaton) for x in texts]
            yield pd.Series(lexicon.score(np.array(found).reshape(-1, 2)))

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``score`` of every whole text. Rows are scored one by one, so repeated ids or texts change nothing."""
    ship_package(docs.sparkSession)
    return docs.select(id_col, toxicity_score(F.col(text_col), lexicon).alias("score"))


def keep_clean(docs: DataFrame, lexicon: Lexicon, limit: float, text_col: str = "text") -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_score(F.col(text_col), lexicon) < limit)


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn entries, exceptions and the score from texts with a label of 0 or 1.

    Rows without a label are left out. Of near copies one row is used, so that a
    text that was copied often doesn't lend its ordinary words a weight. Without
    toxic rows the lexicon is empty and scores everything alike.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic")
    )
    # A share of the rows by a hash of the text, so that the sample is spread over tasks and stays the same.
    share = min(1.0, MAX_LABELLED / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def words():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [fold(x.decode("utf-8", "replace")) for x in batch.column("data").to_pylist()]
            return {
                # The least of the three-word runs stays the same in most near copies.
                "sketch": [" ".join(min(zip(x, x[1:], x[2:]), default=x)) for x in texts],
                "toxic": batch.column("toxic"),
                "words": texts,
            }

        return work

    texts = stored(
        map_batches(as_bytes(sample.withColumn("id", F.lit(0)), "id", "text", F.col("toxic")), words,
                    "sketch string, toxic boolean, words array<string>")
        .groupBy("sketch", "toxic").agg(F.min_by("words", F.size("words")).alias("words")),
        "toxicity",
    )
    counts = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = counts.get(True, 0), counts.get(False, 0)
    least = max(MIN_DOCS, MIN_SHARE * n_toxic)
    odds = ((F.col("toxic_docs") + 0.5) / (n_toxic + 1)) / ((F.col("clean_docs") + 0.5) / (n_clean + 1))

    def by_class(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("piece").agg(
            F.count_if("toxic").alias("toxic_docs"), F.count_if(~F.col("toxic")).alias("clean_docs")
        )

    def summed(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("piece").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("clean_docs").alias("clean_docs"))

    # A word gives its beginnings of 4 letters or more and, with the closing space, itself.
    beginnings = F.transform(
        F.sequence(F.lit(4), F.greatest(F.length("piece"), F.lit(4))), lambda n: F.concat(F.lit(" "), F.substr("piece", F.lit(1), n))
    )
    each_word = by_class(texts.select("toxic", F.explode(F.array_distinct("words")).alias("piece")))
    pieces = each_word.where(F.length("piece").between(3, 40)).select(
        F.explode(F.array_append(beginnings, F.concat(F.lit(" "), "piece", F.lit(" ")))).alias("piece"), "toxic_docs", "clean_docs"
    )
    telling = (
        summed(pieces).where((F.col("toxic_docs") >= least) & (odds >= MIN_ODDS))
        .orderBy(F.desc("toxic_docs"), "piece").limit(4 * MAX_ENTRIES)
        .select("piece", "toxic_docs", F.log(odds).alias("weight")).collect()
    )
    lexicon = Lexicon(_entries({r["piece"]: (r["toxic_docs"], r["weight"]) for r in telling}))
    if not lexicon.weights:
        return Lexicon({}, [], -4.0, (0.0, 0.0))

    def phrases():
        automaton = lexicon.automaton()

        def around(words: list[str]) -> list[str]:
            known = {w for w in set(words) if any(True for _ in automaton.iter_long(spaced([w])))}
            hits = [i for i, w in enumerate(words) if w in known]
            return sorted({spaced(words[j : j + 2]) for i in hits for j in (i - 1, i) if 0 <= j < len(words) - 1})

        return lambda batch: {"toxic": batch.column("toxic"), "piece": [around(x) for x in batch.column("words").to_pylist()]}

    near = _over_words(texts, phrases, "toxic boolean, piece array<string>").select("toxic", F.explode("piece").alias("piece"))
    harmless = by_class(near).where((F.col("clean_docs") >= MIN_DOCS) & (odds < 1)).orderBy(F.desc("clean_docs"), "piece")
    lexicon.exceptions = [r["piece"] for r in harmless.limit(MAX_ENTRIES).collect()]

    def measure():
        automaton = lexicon.automaton()

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = np.array([features(x, automaton) for x in batch.column("words").to_pylist()]).reshape(-1, 2)
            return {"toxic": batch.column("toxic"), "whole": found[:, 0], "dense": found[:, 1]}

        return work

    rows = _over_words(texts, measure, "toxic boolean, whole double, dense double").toPandas()
    lexicon.intercept, *slopes = _logistic(rows[["whole", "dense"]].to_numpy(), rows["toxic"].to_numpy(dtype=float))
    lexicon.slopes = tuple(slopes)
    return lexicon


def _over_words(texts: DataFrame, make, schema: str) -> DataFrame:
    return map_batches(texts.select("toxic", "words", F.lit(b"").alias("data")), make, schema)


def _entries(telling: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of the telling pieces, the shortest beginnings, each as long as it can be with hardly a document fewer."""
    out: dict[str, float] = {}
    for piece in sorted(telling, key=lambda p: (len(p), p)):
        if any(piece.startswith(e.rstrip(" ")) for e in out if e[:4] == piece[:4]):
            continue
        docs = telling[piece][0]
        full = max((p for p in telling if p.startswith(piece) and telling[p][0] >= 0.98 * docs), key=len)
        out[full] = telling[full][1]
    return dict(sorted(out.items(), key=lambda x: (-x[1], x[0]))[:MAX_ENTRIES])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Intercept and slopes of a lightly held-in logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    keep = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ at)
        at += step
        if np.abs(step).max() < 1e-6:
            break
    return [float(v) for v in at]

"""Text quality by how far a document's make-up diverges from its language.

Two histograms describe a text: the classes of its characters, and its share of
the common words of a language. The references are the same histograms over all
documents of each language. The Jensen-Shannon distance between both, 0 for
equal and 1 for disjoint, is compared with a limit, and short texts are guarded:
a document's histogram is mixed with some words' worth of the reference, so that
a few words cannot diverge by chance, and very short texts fail for length alone.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Tally, as_bytes, gather, map_batches, stored, window_hashes

#: A word is common if it makes up this share of a language's words, or more.
COMMON = 0.002
#: References that a task keeps at hand.
REMEMBERED = 200
#: Characters and words of the reference that are mixed into each document.
GUARD_CHARS, GUARD_WORDS = 100, 40
#: Limits of the two distances.
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.27, 0.30
#: The base rules: fewest words, and most words in repeated windows, in percent.
MIN_WORDS, WINDOW, MAX_REPEATED = 20, 8, 30

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
_CLASSES, _TOTAL = 7, -1


def _class_of_byte() -> np.ndarray:
    """Lower case, upper case, digits, white space, punctuation of prose, other signs, and letters beyond ASCII."""
    out = np.full(256, 5)
    for k, group in enumerate((range(97, 123), range(65, 91), range(48, 58), SPACES, b".,;:!?'\"()-")):
        out[list(group)] = k
    out[0xC0:] = 6
    out[0x80:0xC0] = _CLASSES  # the further bytes of a character count with its first
    return out


CLASS_OF_BYTE = _class_of_byte()


@dataclass
class Reference:
    """Histograms of a language: character classes, and common words with all others last."""

    chars: np.ndarray
    words: np.ndarray
    common: dict[bytes, int]

    @classmethod
    def of(cls, row: dict) -> Reference:
        chars, counts = np.array(row["chars"], dtype=float), np.array([x["n"] for x in row["common"]], dtype=float)
        words = np.append(counts, row["size"] - counts.sum()) / row["size"]
        return cls(chars / chars.sum(), words, {x["word"]: k for k, x in enumerate(row["common"])})


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


def char_classes(counts: np.ndarray) -> np.ndarray:
    return np.bincount(CLASS_OF_BYTE, weights=counts, minlength=_CLASSES + 1)[:_CLASSES]


def distance(found: np.ndarray, reference: np.ndarray, guard: float) -> float:
    """Jensen-Shannon distance of counts from a reference histogram, after mixing in ``guard`` counts of it."""
    p, q = (found + guard * reference) / (found.sum() + guard), reference
    middle = (p + q) / 2
    some = middle > 0
    p, q, middle = p[some], q[some], middle[some]
    terms = np.where(p > 0, p * np.log2(np.maximum(p, 1e-300) / middle), 0) + np.where(q > 0, q * np.log2(np.maximum(q, 1e-300) / middle), 0)
    return float(np.sqrt(max(terms.sum() / 2, 0.0)))


class _LanguageCounts(Tally):
    """Character classes and words by language."""

    def __init__(self):
        self.chars: dict[str, np.ndarray] = {}
        self.words: dict[str, Counter] = {}

    def add(self, batch: pa.RecordBatch) -> None:
        for lang, data in zip(batch.column("id").to_pylist(), batch.column("data").to_pylist()):
            words = data.lower().split()
            if len(words) < MIN_WORDS or 100 * repeated_words(words) > MAX_REPEATED * len(words):
                continue  # a single repetitive text could outweigh all others
            self.chars[lang] = self.chars.get(lang, 0) + char_classes(byte_counts(data))
            self.words.setdefault(lang, Counter()).update(words)

    def __len__(self) -> int:
        return sum(map(len, self.words.values()))

    def rows(self) -> dict[str, object]:
        rows = [(lang, None, k, int(n)) for lang, found in self.chars.items() for k, n in enumerate(found)]
        for lang, found in self.words.items():
            rows.append((lang, None, _TOTAL, found.total()))
            rows += [(lang, word, None, n) for word, n in found.items()]
        return {name: [r[k] for r in rows] for k, name in enumerate(("lang", "word", "part", "n"))}


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every language over all documents that name it and pass the base rules.

    One row per language: ``ref_lang``, and ``reference`` with its words in all, its
    character classes and its common words.
    """
    rows = as_bytes(docs.where(F.col(lang_col).isNotNull()), lang_col, text_col)
    counts = gather(rows, _LanguageCounts, "lang string, word binary, part int, n bigint")
    totals = stored(counts.groupBy("lang", "word", "part").agg(F.sum("n").alias("n")), "quality")

    def part(k: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("part") == k, F.col("n"))), F.lit(0))

    languages = totals.where("part is not null").groupBy("lang").agg(part(_TOTAL).alias("size"), F.array(*map(part, range(_CLASSES))).alias("chars"))
    # At most 1 / COMMON words of a language are common.
    common = totals.where("word is not null").join(languages.select("lang", "size"), "lang").where(F.col("n") >= COMMON * F.col("size"))
    common = common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("common"))
    empty = F.array().cast("array<struct<word:binary,n:bigint>>")
    whole = languages.join(common, "lang", "left").select(
        F.col("lang").alias("ref_lang"), F.struct("size", "chars", F.coalesce("common", empty).alias("common")).alias("reference")
    )
    return stored(whole, "quality")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    mixed = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), window)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(mixed, twice))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure_quality(
    docs: DataFrame, references: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Counts, distances and verdict for every whole text.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    char_distance, word_distance, base_failed and kept. A document is compared with
    its own language; if it names none with a reference, with the one it is closest
    to. Without any reference both distances are 0. A null text counts as empty,
    and an empty text fails. Rows are judged one by one.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance")

    def compare(own: Reference, chars: np.ndarray, words: list[bytes]) -> tuple[float, float]:
        common = own.common
        found = np.bincount(np.fromiter(map(common.get, words, repeat(len(common))), np.int64, len(words)), minlength=len(common) + 1)
        return distance(chars, own.chars, GUARD_CHARS), distance(found, own.words, GUARD_WORDS)

    def judge(own: Reference | None, data: bytes) -> tuple:
        counts, words = byte_counts(data), data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        letters = data.lower().split()
        away = compare(own, char_classes(counts), letters) if own else (0.0, 0.0)
        characters = int(counts.sum() - counts[0x80:0xC0].sum() - counts[list(SPACES)].sum())
        return len(words), characters, int(counts[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(words), *away

    def make():
        met: dict[str | None, Reference | None] = {None: None}

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            rows = []
            for k, (lang, data) in enumerate(zip(batch.column("ref_lang").to_pylist(), batch.column("data").to_pylist())):
                if lang not in met:
                    if len(met) > REMEMBERED:
                        met.clear()
                        met[None] = None
                    met[lang] = Reference.of(batch.column("reference")[k].as_py())
                rows.append(judge(met[lang], data))
            return {"id": batch.column("id"), "key": batch.column("key")} | {name: [r[k] for r in rows] for k, name in enumerate(names)}

        return work

    schema = f"id {id_type}, key bigint, " + ", ".join(f"{n} {'double' if 'distance' in n else 'bigint'}" for n in names)
    rows = as_bytes(docs, id_col, text_col, F.col(lang_col).cast("string").alias("lang"), F.monotonically_increasing_id().alias("key"))
    own = F.col("lang") == F.col("ref_lang")
    named = map_batches(rows.join(references, own), make, schema)
    # A document without a language of its own meets every reference, and the closest counts.
    others = map_batches(rows.join(references, own, "left_anti").join(references, F.lit(True), "left"), make, schema)
    closest = others.groupBy("key").agg(F.min_by(F.struct("id", *names), F.col("char_distance") + F.col("word_distance")).alias("row"))
    measured = named.drop("key").unionByName(closest.select("row.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    close = (F.col("char_distance") <= MAX_CHAR_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & close}).withColumnRenamed("id", id_col)

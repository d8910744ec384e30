"""Runs: stretches of words that repeat themselves with a period, found while a text is read.

``SquareCatcher`` takes one word after the other. When a block whose length is a
power of two is complete, it starts to catch: the block waits for its own words to
come again at any distance from about twice to four times its length. Every square
(the same words twice in a row) holds such a block in its first half, so one of the
catchers sees it. A block that comes again gives a period; how far the words before
the two places agree is worked out at once, and the words still missing to a square
are compared when the last of them arrives. The squares of one period merge into a
run, which grows until a word breaks it.

Words are compared by name: each pair of equal neighbours gets one name per level,
so two stretches of any length are compared by a few names, without hash collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, as_bytes, map_batches, mixed, window_hashes

#: The least length of a run, in words.
LEAST = 12


class SquareCatcher:
    """Finds the runs of a sequence of words that is appended to.

    ``runs`` holds the finished ones as ``(start, length, period)``: the period is the
    smallest, and the length at least ``least`` and two periods. ``close`` finishes those
    that reach the end. Memory is some 60 bytes a word for each doubling of the length.
    """

    def __init__(self, least: int = LEAST):
        self.least, self.size = least, 0
        self.runs: list[tuple[int, int, int]] = []
        #: Runs that still grow: their start by their period.
        self.growing: dict[int, int] = {}
        #: By level: the length of its blocks, the name of the words that end at each position, the names given.
        self.levels: list[tuple[int, list[int], dict]] = []
        #: By position of the last missing word: period, start and number of missing words of a square.
        self.awaited: dict[int, list[tuple[int, int, int]]] = {}

    def append(self, word: object) -> None:
        i, levels = self.size, self.levels
        self.size = i + 1
        if not i & (i + 1):  # the first block of the next level is complete
            levels.append((i + 1, [-1] * i, {}))
        name, below = word, None
        for length, ends, given in levels:
            pair = (below[i - length // 2], name) if below else word
            name = given.setdefault(pair, len(given))
            ends.append(name)
            below = ends
            # Two completed blocks lie at a distance of two to four lengths from the last words.
            last = i + 2 - 3 * length | length - 1
            if last >= 0:
                if ends[last] == name:
                    self._caught(last + 1 - length, i + 1 - length, length)
                if last >= length and ends[last - length] == name:
                    self._caught(last + 1 - 2 * length, i + 1 - length, length)
        if self.growing:
            words = levels[0][1]
            for period in [p for p in self.growing if words[i - p] != words[i]]:
                self._finish(period, i)
        if i in self.awaited:
            for period, start, missing in sorted(self.awaited.pop(i)):
                if self._agree(i - period, i, missing):
                    self._square(period, start)

    def close(self) -> list[tuple[int, int, int]]:
        for period in list(self.growing):
            self._finish(period, self.size)
        return self.runs

    def _caught(self, block: int, again: int, length: int) -> None:
        """A block has come again: work out which words a square of that period still misses."""
        period = again - block
        for p, start in self.growing.items():
            # Of a run that already grows, or all inside one with a smaller period, which then divides this one.
            if start <= block and (p == period or p <= length):
                return
        before = 0
        for size, ends, _ in reversed(self.levels):
            while before + size <= block and ends[block - before - 1] == ends[again - before - 1]:
                before += size
        missing = max(0, period - length - before)
        self.awaited.setdefault(self.size - 1 + missing, []).append((period, block - before, missing))

    def _agree(self, a: int, b: int, n: int) -> bool:
        """Whether the ``n`` words that end at ``a`` equal those that end at ``b``."""
        if not n:
            return True
        size, ends, _ = self.levels[n.bit_length() - 1]
        return ends[a] == ends[b] and ends[a - n + size] == ends[b - n + size]

    def _square(self, period: int, start: int) -> None:
        """A square is complete: it begins a run, unless a run of the same or a smaller period holds it."""
        if not any(p <= period and first <= start for p, first in self.growing.items()):
            self.growing[period] = start

    def _finish(self, period: int, end: int) -> None:
        start = self.growing.pop(period)
        if end - start >= self.least:
            self.runs.append((start, end - start, period))


def find_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a list of words, by start and period."""
    catcher = SquareCatcher(least)
    for word in words:
        catcher.append(word)
    return sorted(catcher.close(), key=lambda r: (r[0], r[2]))


def repeating(hashes: np.ndarray, texts: np.ndarray, least: int = LEAST) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of the stretches that can hold a run of ``least`` words.

    ``hashes`` has the words of several texts in a row, ``texts`` the number of the text
    of each. A run repeats each of its windows of half the least length within the
    text, so a word outside such windows belongs to no run and parts two of them.
    """
    width = least // 2
    windows = window_hashes(hashes, width)
    inside = texts[: len(windows)] == texts[width - 1 :]
    windows = mixed(windows + texts[: len(windows)].astype(np.uint64)) if len(windows) else windows
    at = np.flatnonzero(inside)
    order = at[np.argsort(windows[at])]
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(order), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    change = np.zeros(len(hashes) + 1, dtype=np.int32)
    change[order[again]] += 1
    change[order[again] + width] -= 1
    covered = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    first = np.flatnonzero((covered[1:-1] == 1) & np.concatenate([[True], (covered[1:-2] == 0) | (texts[1:] != texts[:-1])])) if len(texts) else []
    last = np.flatnonzero((covered[1:-1] == 1) & np.concatenate([(covered[2:-1] == 0) | (texts[1:] != texts[:-1]), [True]])) if len(texts) else []
    for start, end in zip(first, last):
        if end + 1 - start >= least:
            yield int(texts[start]), int(start), int(end) + 1


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats after its first period."""
    kept, at = [], 0
    for start, end in sorted((s + p, s + n) for s, n, p in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_periodic(docs: DataFrame, least: int = LEAST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every whole text, and the text without their repeats.

    Returns id, ``runs`` (by start, then period; in words, from 0) and ``collapsed``: the
    words joined by one space, without those that a run holds after its first period. A run has ``least`` words and two periods at
    least. Null, empty and blank texts have no runs and collapse to an empty text. Rows with equal or null ids are
    texts of their own.
    """
    if least < 2:
        raise ValueError("a run has two words or more")
    id_type = docs.schema[id_col].dataType.simpleString()

    def prepare():
        hashes = WordHashes()

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [x.split() for x in batch.column("data").to_pylist()]
            lengths = [len(x) for x in texts]
            begin = np.concatenate([[0], np.cumsum(lengths)])
            values = np.concatenate([hashes.of(x) for x in texts])
            found: list[list] = [[] for _ in texts]
            for text, start, end in repeating(values, np.repeat(np.arange(len(texts)), lengths), least):
                shift = start - int(begin[text])
                found[text] += [(s + shift, n, p) for s, n, p in find_runs(texts[text][shift : end - int(begin[text])], least)]
            return {
                "id": batch.column("id"),
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found],
                "collapsed": pa.array([b" ".join(collapse(w, r) if r else w) for w, r in zip(texts, found)], pa.binary()).cast(pa.string()),
            }

        return work

    return map_batches(as_bytes(docs, id_col, text_col), prepare, f"id {id_type}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (then the first, then that of least period), and digests.

    ``runs_sha256`` is that of a line ``start,length,period`` for each run,
    ``collapsed_sha256`` that of the text without repeats. The columns of the longest run are null without runs.
    """
    found = find_periodic(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

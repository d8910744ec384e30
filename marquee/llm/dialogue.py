"""Repair of conversations: the cheapest edits that let user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. So only four states matter between two turns: nothing yet, or
after a system, user or assistant turn. Turns are kept, given another role, deleted or
inserted, at the costs below; blank and repeated turns have to go.

The edits are found by divide and conquer: the cost of every state in the middle of a
conversation, from its start and from its end, gives the state in which the best repair
crosses the middle, and both halves are then solved alone. This takes memory for the
turns alone, not for states at every turn. Conversations of more than ``PIECE`` turns are
cut into pieces first, and their crossings found from a table of costs for each piece, so
no task holds more than a piece.

Of equally cheap repairs the one whose edits come first in the alphabet is taken.
Edits that lead to different states differ before either ends, so the order of
the states in the middle follows from the first halves alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.indexing import rank_within_groups
from marquee.llm.words import arrow_schema, as_batch
from marquee.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an unfinished turn adds unless it is deleted.
UNFINISHED = 3
#: Turns of a conversation that one task solves at once.
PIECE = 10_000

#: Where a turn of each role leads from the states: nothing yet, after system, after user, after assistant.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {"u": "user", "a": "assistant"}
START, STATES, FINAL = 0, range(4), (0, 3)

FINE, TRUNCATED, GONE = range(3)
#: Stands for the end of a conversation, where it has to be in a final state.
END = ("end", FINE)

#: Order of the rows that a task reads; of equal turns the first is not yet a repeated one.
ORDER = ("key", "piece", "turn", "role", "text", "seen")

#: By state before and after a turn: cost and edits.
Moves = dict[tuple[int, int], tuple[int, str]]
#: By state: cost, and place of its edits in the alphabet.
Vector = dict[int, tuple[int, int]]


def answers(state: int) -> str:
    """The role that can be inserted or given in a state: user or assistant."""
    return "a" if state == 2 else "u"


def moves(initial: str, fault: int) -> Moves:
    """The best edits of one turn, with turns inserted before it."""
    best: Moves = {}
    for before in STATES:
        state, cost, edits = before, 0, ""
        for _ in range(3):  # two inserted turns come back to the same state
            if (initial, fault) == END:
                ways = [("", 0, START)] if state in FINAL else []
            else:
                ways = [(DELETE, COSTS[DELETE], state)]
                if fault != GONE:
                    more = UNFINISHED if fault == TRUNCATED else 0
                    ways.append((REROLE, COSTS[REROLE] + more, NEXT[answers(state)][state]))
                    if state in NEXT.get(initial, {}):
                        ways.append((KEEP, COSTS[KEEP] + more, NEXT[initial][state]))
            for edit, price, after in ways:
                found = (cost + price, edits + edit)
                best[before, after] = min(best.get((before, after), found), found)
            state, cost, edits = NEXT[answers(state)][state], cost + COSTS[INSERT], edits + INSERT
    return best


MOVES = {turn: moves(*turn) for turn in [END, *((i, f) for i in ("s", "u", "a", "") for f in (FINE, TRUNCATED, GONE))]}


def onward(vector: Vector, step: Moves) -> Vector:
    """Costs and order of the states after one more turn, or one more piece."""
    best: dict[int, tuple] = {}
    for (before, after), (cost, edits) in step.items():
        if before in vector:
            so_far, place = vector[before]
            found = (so_far + cost, place, edits)
            if after not in best or found < best[after]:
                best[after] = found
    order = sorted(best, key=lambda s: best[s][1:])
    return {s: (best[s][0], place) for place, s in enumerate(order)}


def backward(costs: dict[int, int], step: Moves) -> dict[int, int]:
    """The least cost from each state before a turn, given those after it."""
    best: dict[int, int] = {}
    for (before, after), (cost, _) in step.items():
        if after in costs:
            best[before] = min(best.get(before, cost + costs[after]), cost + costs[after])
    return best


def solve(turns: Sequence[tuple[str, int]], first: int, last: int) -> list[str]:
    """The edits of each turn on the best way from state ``first`` to state ``last``."""
    if len(turns) <= 1:
        return [MOVES[t][first, last][1] for t in turns]
    middle = len(turns) // 2
    ahead: Vector = {first: (0, 0)}
    for turn in turns[:middle]:
        ahead = onward(ahead, MOVES[turn])
    behind = {last: 0}
    for turn in reversed(turns[middle:]):
        behind = backward(behind, MOVES[turn])
    crossing = min((s for s in ahead if s in behind), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return solve(turns[:middle], first, crossing) + solve(turns[middle:], crossing, last)


def summary(turns: Sequence[tuple[str, int]]) -> Moves:
    """What a piece of a conversation costs between any two states; its edits are given by their place alone."""
    found: Moves = {}
    for first in STATES:
        ahead: Vector = {first: (0, 0)}
        for turn in turns:
            ahead = onward(ahead, MOVES[turn])
        found |= {(first, last): (cost, str(place)) for last, (cost, place) in ahead.items()}
    return found


def crossings(pieces: list[Moves]) -> list[tuple[int, int]]:
    """The states before and after each piece on the best way through all of them."""
    ahead: list[Vector] = [{START: (0, 0)}]
    for piece in pieces:
        ahead.append(onward(ahead[-1], piece))
    behind, at = {START: 0}, []
    for piece, vector in zip([*pieces[1:], MOVES[END]][::-1], ahead[:0:-1]):
        behind = backward(behind, piece)
        at.append(min((s for s in vector if s in behind), key=lambda s: (vector[s][0] + behind[s], vector[s][1])))
    at = [START, *at[::-1]]
    return list(zip(at, at[1:]))


def fault_of(text: bytes) -> str | None:
    """``blank`` for a text without a word, ``truncated`` for one that no ``.``, ``!`` or ``?`` ends."""
    text = text.rstrip(b" \t\n\v\f\r")
    return "blank" if not text else None if text[-1:] in b".!?" else "truncated"


def code(role: str, fault: str | None) -> tuple[str, int]:
    return role[:1] if role[:1] in ("s", "u", "a") else "", {None: FINE, "truncated": TRUNCATED}.get(fault, GONE)


EDITS = "step bigint, edit string, fault string, turn bigint, given_role string, role string, text string"


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that repair every conversation, one row for each, in the order of ``step``.

    ``edit`` is K (kept), R (got another role), D (deleted) or I (inserted, with an empty text).
    ``role`` and ``text`` are those after the edit, ``turn`` and ``given_role`` those before; ``fault`` is
    ``blank``, ``duplicate`` (same role and text as an earlier turn), ``truncated`` or null. The
    rows of a conversation are ordered by turn, role and text, null turns first. A null role or text is a
    single space. Rows with a null conversation id belong to one conversation.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.to_json(F.struct(F.col(conv_col).alias("c"))).alias("key"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    long = rows.groupBy("key").count().where(F.col("count") > PIECE).select("key")
    rows = rows.withColumns({"piece": F.lit(0), "seen": F.lit(None).cast("boolean"), "first": F.lit(START), "last": F.lit(None).cast("int")})
    if not long.isEmpty():
        rows = rows.join(long, "key", "left_anti").unionByName(_in_pieces(rows.join(long, "key", "left_semi")))
    kind = turns.schema[conv_col].dataType.simpleString()
    sorted_rows = rows.repartition("key", "piece").sortWithinPartitions(*ORDER)
    return _by_piece(sorted_rows, _edits, f"conv {kind}, {EDITS}").withColumnRenamed("conv", conv_col)


def _in_pieces(rows: DataFrame) -> DataFrame:
    """Long conversations cut into pieces, with their repeated turns marked and the states at the cuts."""
    order: list[Column] = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    placed = rank_within_groups(rows.drop("piece", "seen", "first", "last"), ["key"], order, "at")
    same = F.md5(F.concat_ws("\n", "role", "text"))
    placed = placed.withColumn("same", same)
    earliest = placed.groupBy("key", "same").agg(F.min("at").alias("earliest"))
    pieces = placed.join(earliest, ["key", "same"]).withColumns(
        {"piece": ((F.col("at") - 1) / PIECE).cast("int"), "seen": F.col("at") > F.col("earliest")}).drop("at", "same", "earliest")
    ordered = pieces.repartition("key", "piece").sortWithinPartitions(*ORDER)
    moves = _by_piece(ordered, _summaries, "key string, piece int, before array<int>, after array<int>, cost array<bigint>, place array<string>")

    def cross(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        steps = [{(b, a): (c, p) for b, a, c, p in zip(*r)} for r in zip(rows["before"], rows["after"], rows["cost"], rows["place"])]
        at = crossings(steps)
        last = [b for _, b in at[:-1]] + [None]
        return pd.DataFrame({"key": rows["key"], "piece": rows["piece"], "first": [a for a, _ in at], "last": pd.Series(last, rows.index, "Int32")})

    # Only one short row for each piece meets in a task here.
    states = moves.groupBy("key").applyInPandas(cross, "key string, piece int, first int, last int")
    return pieces.join(states, ["key", "piece"])


def _by_piece(rows: DataFrame, work: Callable[[list[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Hand the rows of each piece of a conversation to ``work``, in their order."""
    ship_package(rows.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        every = (row for batch in batches for row in batch.to_pylist())
        for _, piece in groupby(every, key=lambda r: (r["key"], r["piece"])):
            out += work(list(piece))
            if len(out) >= PIECE:
                yield as_batch({f.name: [r[f.name] for r in out] for f in arrow}, arrow)
                out = []
        yield as_batch({f.name: [r[f.name] for r in out] for f in arrow}, arrow)

    return rows.mapInArrow(run, schema)


def _faults(piece: list[dict]) -> list[str | None]:
    faults, seen = [], set()
    for row in piece:
        fault, same = fault_of(row["text"].encode()), (row["role"], row["text"])
        repeated = same in seen if row["seen"] is None else row["seen"]
        faults.append("duplicate" if repeated and fault != "blank" else fault)
        seen.add(same)
    return faults


def _summaries(piece: list[dict]) -> list[dict]:
    found = summary([code(r["role"], f) for r, f in zip(piece, _faults(piece))])
    return [{
        "key": piece[0]["key"], "piece": piece[0]["piece"], "before": [b for b, _ in found], "after": [a for _, a in found],
        "cost": [c for c, _ in found.values()], "place": [p for _, p in found.values()]}]


def _edits(piece: list[dict]) -> Iterator[dict]:
    faults = _faults(piece)
    codes = [code(r["role"], f) for r, f in zip(piece, faults)]
    state, last, step = piece[0]["first"], piece[0]["last"], piece[0]["piece"] << 32
    edits = solve([*codes, END], state, START) if last is None else solve(codes, state, last)
    for row, fault, own in zip([*piece, None], [*faults, None], edits):
        for edit in own:
            out = {"conv": piece[0]["conv"], "step": step, "edit": edit, "fault": None, "turn": None, "given_role": None, "role": None, "text": ""}
            if edit != INSERT:
                out |= {"fault": fault, "turn": row["turn"], "given_role": row["role"], "role": row["role"], "text": row["text"]}
            if edit in (INSERT, REROLE):
                out["role"] = ROLES[answers(state)]
            if edit != DELETE:
                state = NEXT[out["role"][:1]][state]
            yield out
            step += 1


def report_repairs(edits: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Faults, cost and digest of each repaired conversation; ids of ``conversations`` without edits get zeros.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal`` the neighbouring
    turns that do not follow one another in a repaired conversation, ``audit`` joins the edits, and
    ``repaired_sha256`` is that of the lines ``role:text`` that are left. The turns of a conversation pass
    through one task, as a digest needs them in order, but are never held together.
    """
    kind = edits.schema[conv_col].dataType.simpleString()
    schema = (
        f"{conv_col} {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
        "repaired_sha256 string"
    )
    ship_package(edits.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        every = (row for batch in batches for row in batch.to_pylist())
        for conv, own in groupby(every, key=lambda r: r[conv_col]):
            out.append({conv_col: conv, **_report(own)})
            if len(out) >= PIECE:
                yield as_batch({f.name: [r[f.name] for r in out] for f in arrow}, arrow)
                out = []
        yield as_batch({f.name: [r[f.name] for r in out] for f in arrow}, arrow)

    # A row without an edit stands for each conversation, so that those without turns are reported too.
    every = edits.unionByName(conversations.select(conv_col).distinct(), allowMissingColumns=True)
    return every.repartition(conv_col).sortWithinPartitions(conv_col, "step").mapInArrow(run, schema)


def _report(edits: Iterator[dict]) -> dict:
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, audit, least, turn, turns, before, lines = hashlib.sha256(), [], None, None, 0, None, 0
    for row in edits:
        edit = row["edit"]
        if edit is None:
            continue
        audit.append(edit)
        found["cost"] += COSTS[edit] + (UNFINISHED if row["fault"] == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            digest.update(f"{chr(10) if lines else ''}{row['role']}:{row['text']}".encode())
            lines += 1
        if edit != INSERT:
            if row["fault"]:
                found[row["fault"]] += 1
            initial = row["given_role"][:1]
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if row["turn"] is not None and row["turn"] != turn:
                turn, turns = row["turn"], turns + 1
                least = turn if least is None else least
    gaps = turn - least + 1 - turns if turns else 0
    return {**found, "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

"""Repairing the structure of conversations by weighted interval parsing.

A sound conversation is empty, or turns of user and assistant in pairs, with at
most one system turn before them. The grammar is in Chomsky normal form: symbol
[p, q] stands for turns that lead from state p to state q, with the rules
[p, q] -> [p, r] [r, q] and one rule for each way to edit a single turn. Every
span of turns keeps its cheapest (cost, edits) for each symbol, closed under
insertions, and spans are joined from short to long. As [p, r] and [r, q] exist
for every place where a span may be cut, one cut for each span is enough.

Long conversations are parsed in parts of TURNS turn numbers, whose spans are
joined afterwards, so no task holds all texts of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import WHITE_SPACE
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Turn numbers of one part of a conversation, as a power of two.
_TURN_BITS = 9
TURNS = 1 << _TURN_BITS
_NO_NUMBER = -(1 << 60)  # the part of turns without a number, before all others

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FINAL = (0, 3)
_CHANGE_ROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5

# For each state that a span starts in, the cheapest cost and edits to each state that it can end in.
Span = list[dict[int, tuple[int, str]]]


def _joined(left: Span, right: Span) -> Span:
    span = []
    for reached in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in reached.items():
            for end, (more, rest) in right[middle].items():
                found = (cost + more, edits + rest)
                if end not in best or found < best[end]:
                    best[end] = found
        span.append(best)
    return span


@lru_cache(1)
def _insertions() -> Span:
    """Turns put in where none are: the closure of single insertions."""
    nothing: Span = [{p: (0, "")} for p in _STATES]
    one: Span = [{p: (0, "")} | {_NEXT[p, r]: (_INSERT, "I") for r in "ua" if (p, r) in _NEXT} for p in _STATES]
    closure = nothing
    for _ in _STATES:
        closure = _joined(closure, one)
    return closure


@lru_cache(16)
def _turn(kind: str) -> Span:
    """One turn and insertions after it. `kind` is the role's initial, in upper case for a truncated text, or '-' for a turn that must go."""
    span: Span = []
    for p in _STATES:
        ways = {p: (_DELETE, "D")}
        if kind != "-":
            extra = _TRUNCATED if kind.isupper() else 0
            ways |= {_NEXT[p, r]: (_CHANGE_ROLE + extra, "R") for r in "ua" if (p, r) in _NEXT}
            if (p, kind.lower()) in _NEXT:
                ways[_NEXT[p, kind.lower()]] = (extra, "K")
        span.append(ways)
    return _joined(span, _insertions())


@lru_cache(10_000)
def parse(kinds: str) -> Span:
    """The cheapest edits of a span of turns, between any two states."""
    spans = [_insertions(), *map(_turn, kinds)]
    while len(spans) > 1:
        odd = spans[len(spans) & ~1 :]
        spans = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)] + odd
    return spans[0]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows with equal first `keys` columns, which come together; they may cross batches."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield key, rows


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema, strict=True)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema, strict=True)], schema=schema)


def _faults(turns: list[tuple]) -> tuple[list[str], str]:
    """The first fault of every turn of (number, role, text, seen before), and the kinds that `parse` takes."""
    seen, faults, kinds = set(), [], []
    for _, role, text, before in turns:
        body = (text or "").strip(WHITE_SPACE)
        initial = role[:1] if role and role[0] in "sua" else "x"
        if not body:
            fault = "blank"
        elif before or (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        kinds.append({"": initial, "truncated": initial.upper()}.get(fault, "-"))
    return faults, "".join(kinds)


def _repaired(turns: list[tuple], edits: str, state: int) -> list[dict]:
    """The turns that are left after `edits`, starting in `state`."""
    out, rest, due = [], iter(turns), "assistant" if state == 2 else "user"
    for edit in edits:
        _, role, text, _ = (None, None, "", None) if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = role if edit == "K" else due
        due = "assistant" if role[0] == "u" else "user"
        out.append({"role": role, "text": text})
    return out


_PART = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turn_numbers", pa.int64()),
    ("initials", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("cost", pa.int64()),
    ("edits", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
_PART_TYPE = (
    "conv_id long, part long, first_turn long, last_turn long, turn_numbers long, initials string, blank long, duplicate long, "
    "truncated long, cost long, edits string, turns array<struct<role: string, text: string>>"
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[tuple]:
        for (conv_id, part, start, end), turns in _groups(batches, 4):
            faults, kinds = _faults(turns)
            ways = parse(kinds)[start or 0]
            cost, edits = ways[end] if end is not None else min(ways[e] for e in _FINAL if e in ways)
            numbers = {t[0] for t in turns} - {None}
            initials = "".join((t[1] or " ")[0] for t in turns)
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            yield (
                conv_id, part, min(numbers, default=None), max(numbers, default=None), len(numbers), initials, *counts, cost, edits,
                _repaired(turns, edits, start or 0),
            )

    yield from _batches(parts(), _PART)


_SPANS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])


def _part_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((key, parse(_faults(turns)[1])) for key, turns in _groups(batches, 2))
    yield from _batches(((*key, p, q, *way) for key, span in found for p in _STATES for q, way in span[p].items()), _SPANS)


def _part_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states that each part of a conversation starts and ends in when the whole is cheapest."""

    def chosen() -> Iterator[tuple]:
        for (conv_id,), rows in _groups(batches, 1):
            spans: dict[int, Span] = {}
            for part, p, q, cost, edits in rows:
                spans.setdefault(part, [{} for _ in _STATES])[p][q] = (cost, edits)
            reached, steps = {0: (0, "")}, []
            for span in spans.values():
                best: dict[int, tuple] = {}
                for p, (cost, edits) in reached.items():
                    for q, (more, rest) in span[p].items():
                        best[q] = min(best.get(q, (float("inf"),)), (cost + more, edits + rest, p))
                steps.append({q: way[2] for q, way in best.items()})
                reached = {q: way[:2] for q, way in best.items()}
            end = min((q for q in _FINAL if q in reached), key=reached.get)
            for part, step in zip(reversed(spans), reversed(steps), strict=True):
                yield conv_id, part, step[end], end
                end = step[end]

    yield from _batches(chosen(), pa.schema([_SPANS.field(i) for i in range(4)]))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of (conv_id, turn, role, text), one row for each of its parts.

    Turns are taken by number, those without one first, then by role and text.
    Keeping a turn costs nothing, changing its role to user or assistant 1,
    deleting it 2 and putting in an empty user or assistant turn 5; a truncated
    text that stays costs 5 more. Blank turns and those whose role and text came
    before must go. Of equally cheap repairs the one whose edits (D, I, K, R)
    come first in the alphabet is taken.

    Returns conv_id, part (in order), first_turn, last_turn, turn_numbers (how
    many), initials of all roles, the number of blank, duplicate and truncated
    turns by their first fault, cost, edits, and the turns that are left. A null text is
    blank; a null role is neither system, user nor assistant. Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    part = F.coalesce(F.shiftright("turn", _TURN_BITS), F.lit(_NO_NUMBER))
    rows = turns.select("conv_id", part.alias("part"), F.col("turn").cast("long").alias("turn"), "role", "text")
    nothing = {"start": F.lit(None).cast("int"), "end": F.lit(None).cast("int"), "before": F.lit(False)}
    extent = rows.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    long = materialize(extent.where("low < high").select("conv_id"))
    if long.isEmpty():
        marked = rows.withColumns(nothing)
    else:
        marked = _with_states(rows, long)
    keys = ["conv_id", "part"]
    ordered = marked.repartition(*keys).sortWithinPartitions(*keys, "turn", "role", "text")
    return ordered.select(*keys, "start", "end", "turn", "role", "text", "before").mapInArrow(_repair, _PART_TYPE)


def _with_states(rows: DataFrame, long: DataFrame) -> DataFrame:
    """rows with the states of their part, and whether an earlier part has the turn; the conversations of `long` have several parts."""
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    long = broadcast_if_small(long.select(F.col("conv_id").alias("long_id"), F.lit(True).alias("is_long")))
    rows = rows.join(long, rows["conv_id"].eqNullSafe(long["long_id"]), "left").drop("long_id")
    several = rows.where("is_long").select("conv_id", "part", "role", digest.alias("digest"))
    first = several.groupBy("conv_id", "role", "digest").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    first = broadcast_if_small(materialize(first.drop("last")))
    same = rows["conv_id"].eqNullSafe(first["conv_id"]) & rows["role"].eqNullSafe(first["role"]) & (digest == first["digest"])
    before = F.coalesce(F.col("first") < F.col("part"), F.lit(False))
    marked = rows.join(first, same & F.col("is_long"), "left").select(rows["*"], before.alias("before"))
    keys = ["conv_id", "part"]
    parts = marked.where("is_long").select(*keys, "turn", "role", "text", "before")
    spans = parts.repartition(*keys).sortWithinPartitions(*keys, "turn", "role", "text").mapInArrow(
        _part_spans, "conv_id long, part long, start int, end int, cost long, edits string"
    )
    states = spans.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(_part_states, "conv_id long, part long, start int, end int")
    states = broadcast_if_small(materialize(states))
    at = marked["conv_id"].eqNullSafe(states["conv_id"]) & (marked["part"] == states["part"])
    return marked.join(states, at, "left").select(marked["*"], "start", "end")

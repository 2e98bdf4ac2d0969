"""Repair of damaged conversations with the fewest changes.

A good conversation is an optional system turn and then turns of user and
assistant in exchange, beginning with the user and ending with the assistant.
A turn can be kept, given the other role or deleted, and empty turns can be
inserted. Each turn is a symbol for its role and fault. Equal symbols in a row
form a run, and the cost of getting through a run from one state to another is
a power of the symbol's min-plus matrix. Powers of two are kept, so long runs
cost little more than short ones. Going back over the runs gives the least cost
that is still to come; going forward, each turn takes the first edit that
reaches it.

A conversation may be far larger than memory. Its texts are read as a stream in
their order, twice: once as hashes to plan the edits, once to apply them. Only
a few bytes a turn are held.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Edits by their letter in an audit, in the order in which ties are decided.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\x0b\f\r"

# States by the last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
MISSING = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# A turn that must go. Others have their role's first letter, or "o" for other roles, as a capital if truncated.
UNUSABLE = "x"
NEVER = 1 << 40
REMEMBERED_POWER = 12

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Costs = tuple[int, ...]


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit of a turn; an insertion leaves the turn to be dealt with."""
    yield DELETE, COSTS[DELETE], state
    yield INSERT, COSTS[INSERT], DUE[state]
    if symbol != UNUSABLE:
        more = TRUNCATED_COST * symbol.isupper()
        if (to := KEPT.get(symbol.lower(), {}).get(state)) is not None:
            yield KEEP, COSTS[KEEP] + more, to
        yield REROLE, COSTS[REROLE] + more, DUE[state]


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least cost from each state to each state over 2 ** ``exponent`` turns of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, inserted = [NEVER] * 4, 0
        for _ in range(3):  # after two insertions the states repeat
            for letter, cost, to in edits(symbol, state):
                if letter != INSERT:
                    row[to] = min(row[to], inserted + cost)
            state, inserted = DUE[state], inserted + COSTS[INSERT]
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(1 << 16)
def before(symbol: str, exponent: int, after: Costs) -> tuple[int, Costs]:
    """The cost to come before 2 ** ``exponent`` turns, given that after them: its minimum, and what each state has above it."""
    costs = [min(c + a for c, a in zip(row, after, strict=True)) for row in power(symbol, exponent)]
    return min(costs), tuple(c - min(costs) for c in costs)


def _unroll(symbol: str, exponent: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of 2 ** ``exponent`` turns from ``state`` on, and the state they lead to."""
    if exponent:
        half = _unroll if exponent > REMEMBERED_POWER else unroll
        first, state = half(symbol, exponent - 1, state, before(symbol, exponent - 1, after)[1])
        second, state = half(symbol, exponent - 1, state, after)
        return first + second, state
    least, above = before(symbol, 0, after)
    letters = ""
    while True:
        for letter, cost, to in edits(symbol, state):
            to_come = least + above[to] if letter == INSERT else after[to]
            if cost + to_come == least + above[state]:
                break
        letters, state = letters + letter, to
        if letter != INSERT:
            return letters, state


unroll = lru_cache(1 << 14)(_unroll)


def plan_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """The least cost of repairing a conversation and its edits, one letter each; of equally cheap ones the first in ASCII order."""
    runs = []
    for symbol, same in groupby(symbols):
        n = sum(1 for _ in same)
        runs += [(symbol, i) for i in range(n.bit_length()) if n >> i & 1]
    cost, after, ahead = 0, MISSING, []
    for symbol, exponent in reversed(runs):
        ahead.append(after)
        least, after = before(symbol, exponent, after)
        cost += least
    cost, state, audit = cost + after[START], START, []
    for symbol, exponent in runs:
        letters, state = unroll(symbol, exponent, state, ahead.pop())
        audit.append(letters)
    return cost, "".join(audit) + INSERT * (MISSING[state] // COSTS[INSERT])


def _report(turns: Iterable[tuple]) -> tuple:
    """The ``REPORT`` of one conversation's turns in order: number, role's first letter and fault."""
    faults, symbols, initials = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray(), bytearray()
    first = last = None
    distinct = 0
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        symbol = initial if initial in ("s", "u", "a") else "o"
        initials += symbol.encode()
        if fault:
            faults[fault] += 1
            symbol = symbol.upper() if fault == "truncated" else UNUSABLE
        symbols += symbol.encode()
    illegal = sum(pair not in ((115, 117), (117, 97), (97, 117)) for pair in pairwise(initials))  # all but su, ua and au
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, *plan_edits(map(chr, symbols))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _as_batches(rows: Iterable[tuple], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 500):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some, strict=True), kinds, strict=True)], names)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((conv_id, *_report(turns)) for conv_id, turns in groupby(_rows(batches), itemgetter(0)))
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]
    yield from _as_batches(found, [pa.int64()] * 7 + [pa.string()], names)


def _apply(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn of the repaired conversation."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        state = KEPT[role[0]][state] if letter == KEEP else DUE[state]
        yield role if letter == KEEP else NAMES[state], text, letter


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, report and repaired turns; its report comes before its turns."""
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        report = next(rows)[1]
        yield conv_id, report, _apply(report["audit"], (row[2:] for row in rows))


def _write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conv_id, place, *turn) for conv_id, _, turns in _repaired(batches) for place, turn in enumerate(turns))
    yield from _as_batches(rows, [pa.int64()] * 2 + [pa.string()] * 3, ["conv_id", "place", "role", "text", "edit"])


def _digest(turns: Iterable[tuple[str, str, str]]) -> str:
    digest = sha256()
    for i, (role, text, _) in enumerate(turns):
        digest.update(f"{'\n' * (i > 0)}{role}:{text}".encode())
    return digest.hexdigest()


def _write_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conv_id, *report.values(), _digest(turns)) for conv_id, report, turns in _repaired(batches))
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", ")), "repaired_sha256"]
    yield from _as_batches(rows, [pa.int64()] * 7 + [pa.string()] * 2, names)


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _with_plans(turns: DataFrame) -> DataFrame:
    """Reports and turns together; each conversation lies in one partition, its report first and then its turns in order."""
    text = F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    marks = turns.select("conv_id", "turn", "role", "digest", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    marks = marks.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *_turn_order())
    reports = marks.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(_plan, f"conv_id long, {REPORT}")
    report = F.struct(*(c for c in reports.columns if c != "conv_id")).alias("report")
    both = reports.select("conv_id", report).unionByName(turns, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *_turn_order())
    return both.select("conv_id", "report", "role", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role, text, edit (Keep, Rerole or Insert by first letter).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null
    turns come first, and turns with the same number are ordered by role and a
    hash of their text. A null text is blank; a null or unknown role fits
    nowhere and is changed or deleted. An empty table gives no rows.
    """
    return _with_plans(turns).mapInArrow(_write_turns, "conv_id long, place long, role string, text string, edit string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, for ``turns`` as in ``repair_turns``.

    Rows: conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    (turns by their first fault); illegal (neighbours whose roles don't follow
    each other); cost and audit (the edits' first letters) of the cheapest
    repair; repaired_sha256 (of its lines ``role:text``).
    """
    return _with_plans(turns).mapInArrow(_write_reports, f"conv_id long, {REPORT}, repaired_sha256 string")

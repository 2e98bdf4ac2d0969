"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

import random
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import functions as F

from lexicount.llm.conversation_repair import plan_edits, repair_turns, report_repairs

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(symbols):
    """Least cost and first edits, by trying every edit of every turn; x must go, capitals are truncated."""
    best = {"": (0, "")}  # by what counts of the roles so far: their last letter

    def insert(best):
        for _ in range(3):
            for last, (cost, audit) in list(best.items()):
                new = "a" if last == "u" else "u"
                best[new] = min(best.get(new, (10**9, "")), (cost + 5, audit + "I"))
        return best

    for symbol in symbols:
        after = {}
        for last, (cost, audit) in insert(best).items():
            ways = [(last, 2, "D")]
            if symbol != "x":
                more, own = 5 * symbol.isupper(), symbol.lower()
                ways += [(role, 1 + more, "R") for role in "ua"]
                if own in "sua":
                    ways.append((own, more, "K"))
            for role, price, letter in ways:
                if letter == "D" or (last, role) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                    after[role] = min(after.get(role, (10**9, "")), (cost + price, audit + letter))
        best = after
    return min(v for last, v in insert(best).items() if last in ("", "a"))


def test_plans_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        symbols = "".join(rng.choice("suaoxSUAO") * rng.choice((1, 1, 1, 2, 5)) for _ in range(rng.randrange(9)))
        assert plan_edits(symbols) == cheapest(symbols), symbols
    for symbols in ("u" * 700, "ua" * 300, "s" + "a" * 501 + "x" * 300 + "U" * 77):
        assert plan_edits(symbols) == cheapest(symbols)


def test_long_runs_are_cheap():
    cost, audit = plan_edits("u" * 1_000_001)
    assert len(audit) == 1_000_001 and cost == 500_002 and set(audit) == {"D", "K", "R"}


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", sha256((t[2] or "").encode()).hexdigest()))
    seen, faults, symbols = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for _, role, text in turns:
        role, text = role or "", text or ""
        end, symbol = text.rstrip(" \t\n\x0b\f\r"), role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] = faults.get(fault, 0) + 1
        symbols += {"blank": "x", "duplicate": "x", "truncated": symbol.upper()}.get(fault, symbol)
    numbers = {t[0] for t in turns} - {None}
    illegal = sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au") for (_, a, _), (_, b, _) in pairwise(turns))
    cost, audit = cheapest(symbols)
    rest, out, last = iter(turns), [], ""
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rest)
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            out.append((role, text or ""))
            last = role[0]
    digest = sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest), out


def test_reports_and_turns_match_a_plain_version(spark):
    rng, rows = random.Random(5), []
    for conv_id in [*range(60), None]:
        for turn in range(rng.randrange(1, 12)):
            turn = rng.choice((turn, turn, turn, turn + 2, None))
            text = rng.choice(("Hello.", "How are you?", "Fine, than", "Good bye!\n ", " \t", "", None, "é" * 3000 + "."))
            row = (conv_id, turn, rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None)), text)
            rows += [row] * rng.choice((1, 1, 1, 2))
    turns = spark.createDataFrame(rows, TURNS).withColumn("report", F.lit(1)).withColumn("digest", F.lit("x")).repartition(5)
    expected = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    reports = {r[0]: tuple(r[1:]) for r in report_repairs(turns).collect()}
    assert reports == {c: e[0] for c, e in expected.items()}
    repaired = {c: [] for c in expected}
    for r in sorted(repair_turns(turns).collect(), key=lambda r: r.place):
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {c: e[1] for c, e in expected.items()}


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert report_repairs(empty).count() == 0 and repair_turns(empty).count() == 0

"""Secret scans against plain searches. All credentials are made up for these tests."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from lexicount.llm.secret_scan import find_document_secrets, scan_secrets

BASE = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}
WORD = re.compile(r"[A-Za-z0-9_-]{20,}")


def plain_scan(rows):
    owners, found = {}, []
    for _, text, _, source, _ in rows:
        text = text or ""
        base = [(m.start(), i, m.end(), k, m[2] if k == "assign" else m[0]) for i, (k, (r, ok)) in enumerate(BASE.items()) for m in r.finditer(text) if ok(m)]
        words = [(m.start(), 3, m.end(), "word", m[0]) for m in WORD.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
        found.append((base, words))
        for *_, secret in base + words:
            owners.setdefault(secret, set()).add(source)
    for (doc_id, *_), (base, words) in zip(rows, found, strict=True):
        live = {(end - len(secret), 3, end, "live") for _, _, end, _, secret in base + words if len(set(secret)) >= 8 and len(owners[secret]) == 1}
        text = lambda spans: ",".join(f"{k}:{start}:{end}" for start, _, end, k, *_ in sorted(spans))
        counts = [sum(b[3] == k for b in base) for k in BASE]
        copied = sum(len(owners[b[4]]) >= 3 for b in base)
        yield doc_id, *counts, sha256(text(base).encode()).hexdigest(), text([b[:4] for b in base] + list(live)), len(live), copied


def made_up_texts():
    rng = random.Random(8)
    hexes = ["".join(rng.choices("0123456789abcdef", k=n)) for n in (23, 24, 40, 40, 64)]
    pieces = [*hexes, "AKIA" + "Q7" * 8, "AKIAKIA" + "Z" * 9, "AKIA1", "token=token : abcdefgh", 'Secret: "hunter-2.x"', "API_KEY='a1b2c3'", "apikey =  x", "PASSWORD", ":", "🙂", "é", "\n", "ghp_" + "aB3" * 12, "x-" * 15, "1234567890" * 3, "secret=" + hexes[2], "passwd\"=\"" + "A" * 12, "ſecret=abcdefgh", "toKen=abcdefgh"]
    rows = [(i, rng.choice(("", " ", "-")).join(rng.choices(pieces, k=rng.randrange(12))), "en", rng.choice(("a", "b", "c", None)), 1) for i in range(300)]
    long = " ".join(rng.choices(pieces, k=4000))
    return [*rows, (300, None, "en", "a", 1), (301, "", None, None, None), (302, long, "en", "a", 1), (303, "token=" + "k9" * 4 + "Wz", "en", "a", 1)]


def test_spans_match_plain_searches(spark, write_tables):
    rows = made_up_texts()
    found = {r.doc_id: tuple(r) for r in find_document_secrets(spark, write_tables(rows)).collect()}
    for expected in plain_scan(rows):
        assert found.pop(expected[0]) == expected
    assert not found


def test_examples_are_not_live(spark):
    key = "AKIA" + "X4B7QW9Z" * 2
    rows = [(i, f"key {key} here", f"team{i % 4}") for i in range(8)] + [(8, f"key {key[:-1]}Y here", "team0"), (8, f"key {key[:-1]}Y here", "team0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("found", F.lit(1)).withColumn("owner", F.lit("x"))
    kinds = [(r.row.doc_id, [s.kind for s in r.found], r.found[0].owners, r.found[0].repositories) for r in scan_secrets(docs).collect()]
    assert sorted(kinds) == [(i, ["access"], 4, 8) for i in range(8)] + [(8, ["access", "live"], 1, 1)] * 2

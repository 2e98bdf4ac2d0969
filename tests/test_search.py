"""Searches against scores of all documents. Documents and searches are made up for the test."""

import math
import random
from collections import Counter

from lexicount.plans.search import build_search_index, search


def test_pruned_search_equals_full_scoring(spark, monkeypatch):
    monkeypatch.setattr("lexicount.plans.search.BLOCK", 20)
    rng = random.Random(9)
    draw = lambda n: [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(n)]
    docs = {f"d{i:03}": Counter(draw(rng.choice((1, 5, 50, 400)))) for i in range(400)}
    docs |= {f"same{i:02}": Counter({"w1": 2, "w2": 1}) for i in range(30)}
    searches = {f"s{i}": set(draw(rng.choice((1, 2, 3, 8)))) for i in range(80)} | {"nothing": {"unknown"}, "ties": {"w1", "w2"}}
    length = {d: sum(c.values()) for d, c in docs.items()}
    mean, df = sum(length.values()) / len(docs), Counter(w for c in docs.values() for w in c)
    counts = spark.createDataFrame([(d, w, n) for d, c in docs.items() for w, n in c.items()], "doc string, word string, cnt long")
    terms = spark.createDataFrame([(s, w) for s, words in searches.items() for w in words], "search string, word string")
    found = {}
    for r in search(build_search_index(counts), terms, 7).collect():
        found.setdefault(r.search, {})[r.rank] = (r.doc, round(r.score, 9))
    for s, words in searches.items():
        score = lambda c, n: sum(math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * n / mean)) for w in words if w in c)
        best = sorted((-round(x, 9), d) for d, c in docs.items() if (x := score(c, length[d])) > 0)[:7]
        assert found.pop(s, {}) == {i: (d, -x) for i, (x, d) in enumerate(best, 1)}
    assert not found

"""Estimates and sketches against exact answers on built input."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from lexicount.plans.similarity import near_duplicate_pairs
from lexicount.plans.sketches import frequent_words, frequent_words_by_document


def test_frequent_words_bounds_with_a_hot_word(spark):
    rng = random.Random(3)
    # Made-up occurrences: one word holds a third of all rows, the rest follow a long tail.
    words = ["hot"] * 30000 + [f"w{int(rng.paretovariate(1.1)) % 50000}" for _ in range(60000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    found = {r.word: r.est for r in frequent_words(df).collect()}
    exact, n = Counter(words), len(words)
    assert all(w in found for w, f in exact.items() if 1000 * f >= n)
    assert all(2000 * exact[w] >= n and exact[w] <= est <= exact[w] + n / 2000 for w, est in found.items())


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    docs = {
        "a": set(base),
        "a_copy": set(base),
        "a_copy2": set(base),
        "a_close": set(base[:195]) | {"x1", "x2"},
        "a_far": set(base[:120]) | {f"y{i}" for i in range(80)},
        "other": {f"z{i}" for i in range(150)},
        "tiny": {"w1", "w2", "w3"},
    }
    for i in range(20):
        docs[f"r{i}"] = {f"v{rng.randrange(3000)}" for _ in range(100)}
    rows = [(d, w) for d, ws in docs.items() for w in ws]
    got = {(r.doc_a, r.doc_b) for r in near_duplicate_pairs(spark.createDataFrame(rows, "doc string, word string")).collect()}
    names = sorted(d for d, ws in docs.items() if len(ws) >= 10)
    for a, b in itertools.combinations(names, 2):
        j = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
        if j >= 0.9:
            assert (a, b) in got
        if j < 0.7:
            assert (a, b) not in got
    assert ("a", "a_copy") in got and ("a_copy", "a_copy2") in got


def test_approx_distinct_within_bounds(spark, data_dir):
    import os

    from lexicount.plans import analytics, rankings

    root = os.path.join(data_dir, "sf0.001")
    est = analytics.approx_distinct_words_corpus(spark, root).first()[0]
    exact = rankings.count_corpus(spark, root).count()
    assert abs(est - exact) <= 0.02 * exact
    per_doc = analytics.approx_vocabulary_size_per_document(spark, root).join(
        rankings.vocabulary_size_per_document(spark, root), "doc", "full"
    )
    off = per_doc.where(
        F.col("approx_distinct_words").isNull() | F.col("distinct_words").isNull()
        | (F.abs(F.col("approx_distinct_words") - F.col("distinct_words")) > 0.05 * F.col("distinct_words"))
        | ((F.col("distinct_words") <= 100) & (F.col("approx_distinct_words") != F.col("distinct_words")))
    )
    assert off.count() == 0


def test_frequent_words_by_document(spark):
    rng = random.Random(11)
    # Made-up occurrences: one document holds a third of all rows; words follow a long tail.
    rows = [("hot", f"w{int(rng.paretovariate(1.2)) % 3000}") for _ in range(30000)]
    for d in range(40):
        rows += [(f"d{d}", f"w{int(rng.paretovariate(1.2)) % 400}") for _ in range(1500)]
    df = spark.createDataFrame(rows, "doc string, word string").repartition(5)
    exact, totals = Counter(rows), Counter(d for d, _ in rows)
    got = frequent_words_by_document(df, 20).collect()
    assert Counter(r.doc for r in got) == {d: 20 for d in totals}
    for r in got:
        assert exact[(r.doc, r.word)] <= r.est <= exact[(r.doc, r.word)] + totals[r.doc] / 100

"""Large tables are cleaned a portion of lines at a time, with the same results. All lines are made up for these tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from lexicount.plans import analytics, contexts, rankings
from lexicount.plans.common import words
from lexicount.sources import tables

LINES = 400


@pytest.fixture
def corpus(spark, scratch, monkeypatch):
    """A table folder whose lines count as many, and the words of each line."""
    rng = random.Random(5)
    lines = [[f"word{chr(97 + int(rng.paretovariate(0.8)) % 26)}" for _ in range(rng.randrange(9))] for _ in range(LINES)]
    rows = [(i, f"/c/{i % 3}.txt", i, " ".join(line), None, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[:20], tables.TEXT_LINES_SCHEMA).write.parquet(f"{scratch}/text_lines.parquet")
    spark.createDataFrame([], tables.SKIP_PATTERNS_SCHEMA).write.parquet(f"{scratch}/skip_patterns.parquet")
    spark.createDataFrame([], tables.STOP_WORDS_SCHEMA).write.parquet(f"{scratch}/stop_words.parquet")
    monkeypatch.setattr(tables, "LINES_AT_ONCE", 10)
    return scratch, lines


def test_first_occurrences(spark, corpus):
    root, lines = corpus
    assert words(spark, root).rdd.getNumPartitions() == (LINES + 20) // 10
    found = {(r.doc, r.word): (r.first_line_no, r.lines, r.cnt) for r in rankings.word_first_occurrence(spark, root).collect()}
    expected = {}
    for i, line in enumerate(lines):
        for w, n in Counter(line).items():
            first, held, cnt = expected.get((f"{i % 3}.txt", w), (i, 0, 0))
            expected[f"{i % 3}.txt", w] = (first, held + 1, cnt + n)
    assert found == expected


def test_related_words(spark, corpus):
    root, lines = corpus
    near = Counter((w, line[j]) for line in lines for i, w in enumerate(line) for j in range(max(0, i - 2), min(len(line), i + 3)) if j != i)
    counted = contexts.neighbour_counts(words(spark, root, ["line_id"], with_pos=True))
    assert {(r.word, r.other): r.n for r in counted.collect()} == near
    assert contexts.related_words(spark, root).count() > 0


def test_words_that_share_lines(spark, corpus):
    root, lines = corpus
    shared = Counter(pair for line in lines for pair in combinations(sorted(set(line)), 2))
    expected = sorted((-n, *pair) for pair, n in shared.items())[:100]
    assert [(-r.lines, r.word_a, r.word_b) for r in analytics.word_cooccurrence_in_lines(spark, root).orderBy("rank").collect()] == expected


def test_pairs_of_consecutive_words(spark, corpus):
    root, lines = corpus
    pairs = Counter(pair for line in lines for pair in zip(line, line[1:]))
    expected = sorted((-n, *pair) for pair, n in pairs.items())[:100]
    assert [(-r.cnt, r.first, r.second) for r in analytics.top_bigrams_corpus(spark, root).orderBy("rank").collect()] == expected


def test_portions_stay_small(spark):
    portions = spark.sparkContext.defaultParallelism + 1
    lines = spark.range(portions * 100_000).withColumnRenamed("id", "line_id")
    assert tables.in_portions(lines).rdd.getNumPartitions() == portions


def test_pairs_are_made_by_as_many_tasks_as_asked(spark):
    words = spark.createDataFrame([(i, w) for i in range(50) for w in ("moon", "river", "sea")], "line_id long, word string")
    pairs = analytics.pairs_in_lines(words, 30)
    assert pairs.rdd.getNumPartitions() == 30
    assert Counter(map(tuple, pairs.collect())) == {("moon", "river"): 50, ("moon", "sea"): 50, ("river", "sea"): 50}


def test_a_task_adds_up_the_vectors_of_its_own_words(spark):
    pairs = spark.createDataFrame([("moon", "sea", 20), ("sea", "moon", 20)], "word string, other string, n long")
    plan = contexts.context_vectors(pairs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(word#\d+, \d+\)", plan) and not re.search(r"hashpartitioning\(word#\d+, \w+#", plan)

"""Originals of revised documents and updated corpora against comparisons of all pairs. All documents are made up for these tests."""

import os
import random
from collections import Counter

from lexicount.operators.set_similarity import close_pairs, similar_sets
from lexicount.plans.common import counts
from lexicount.plans.revisions import (
    SAME_DOCUMENT,
    apply_delivery,
    apply_revised_delivery,
    find_originals,
    match_revised_documents,
    update_count_store,
    word_changes,
)

COUNTS = "doc string, word string, cnt long"


def corpus(seed):
    """Old and new documents as {doc: {word: cnt}}; most new ones are edited copies."""
    rng = random.Random(seed)
    draw = lambda n: {f"w{int(rng.paretovariate(0.5)) % 4000}": rng.randrange(1, 4) for _ in range(n)}
    old = {f"old{i:02}": draw(rng.choice((1, 3, 10, 40, 200))) for i in range(40)}
    old |= {"copy-b": dict(old["old07"]), "copy-a": dict.fromkeys(old["old07"], 5), "hot": draw(3000)}
    new = {"unlike": draw(60), "old03": draw(5)}
    for i in range(60):
        words = dict(old[rng.choice(sorted(old))])
        for w in rng.sample(sorted(words), int(len(words) * rng.choice((0, 0.05, 0.2, 0.3, 0.5)))):
            del words[w]
        new[f"new{i:02}"] = words | draw(int(len(words) * rng.choice((0, 0.05, 0.2)))) or {"only": 1}
    return old, new


def table(spark, docs):
    return spark.createDataFrame([(d, w, n) for d, words in docs.items() for w, n in words.items()], COUNTS).repartition(4)


def jaccard(a, b):
    return len(a.keys() & b.keys()) / len(a.keys() | b.keys())


def test_all_similar_pairs_are_found(spark):
    old, new = corpus(1)
    for threshold in (0.5, 0.7, 0.9, 1.0):
        found = similar_sets(table(spark, new).select("doc", "word"), table(spark, old).select("doc", "word"), threshold)
        expected = {(a, b, jaccard(new[a], old[b])) for a in new for b in old if jaccard(new[a], old[b]) >= threshold}
        assert set(map(tuple, found.collect())) == expected and len(expected) > 10


def test_unlike_documents_are_ruled_out_without_comparing_their_words(spark):
    """Documents that draw from one small vocabulary share even their rarest words."""
    rng = random.Random(4)
    docs = {f"d{i:03}": {f"w{w}": 1 for w in rng.sample(range(1000), rng.randrange(200, 260))} for i in range(120)}
    docs["edited"] = dict(list(docs["d007"].items())[:-5])
    vocabulary = table(spark, docs).select("doc", "word")
    pairs = {(r.left, r.right) for r in close_pairs(vocabulary, vocabulary, 0.8).collect()}
    assert pairs == {(d, d) for d in docs} | {("edited", "d007"), ("d007", "edited")}
    delivery = vocabulary.where("doc in ('edited', 'd001')")
    pairs = {(r.left, r.right) for r in close_pairs(delivery, vocabulary.where("doc not in ('edited', 'd001')"), SAME_DOCUMENT).collect()}
    assert pairs == {("edited", "d007")}


def test_originals_and_changed_words(spark):
    old, new = corpus(2)
    expected = {}
    for a in new:
        j, b = min((-jaccard(new[a], old[b]), b) for b in old)
        if -j >= 0.7:
            expected[a] = (b, -j)
    originals = find_originals(table(spark, new), table(spark, old))
    assert {r.revised_doc: (r.original, r.jaccard) for r in originals.collect()} == expected
    changes = {(r.revised_doc, r.original, r.word, r.old_cnt, r.new_cnt) for r in word_changes(table(spark, new), table(spark, old), originals).collect()}
    assert changes == {
        (a, b, w, old[b].get(w, 0), new[a].get(w, 0)) for a, (b, _) in expected.items() for w in new[a].keys() | old[b].keys() if old[b].get(w, 0) != new[a].get(w, 0)
    }


def test_a_delivery_replaces_what_it_revises_once(spark, scratch):
    old, new = corpus(3)
    kept = {b: words for b, words in old.items() if b not in new and all(jaccard(new[a], words) < 0.7 for a in new)}
    expected = sorted((d, w, n) for d, words in (kept | new).items() for w, n in words.items())
    assert 0 < len(kept) < len(old)
    assert sorted(map(tuple, apply_delivery(table(spark, new), table(spark, old)).collect())) == expected
    table(spark, old).write.parquet(f"{scratch}/version-00000001")
    for number in (2, 3):
        update_count_store(spark, table(spark, new), scratch)
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/version-{number:08}").collect())) == expected


def test_jobs_on_delivered_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    old, new = {}, {}
    for docs, name in ((old, "text_lines"), (new, "revised_lines")):
        for r in counts(spark, root, table=name).collect():
            docs.setdefault(r.doc, {})[r.word] = r.cnt
    expected = set()
    for a, words in new.items():
        j, b = min((-jaccard(words, old[b]), b) for b in old)
        pairs = [(old[b].get(w, 0), words.get(w, 0)) for w in words.keys() | old[b].keys()]
        numbers = (sum(x == 0 for x, _ in pairs), sum(y == 0 for _, y in pairs), sum(x != y and x * y > 0 for x, y in pairs))
        expected.add((a, b, -j, *numbers) if -j >= 0.7 else (a, *[None] * 5))
    assert set(map(tuple, match_revised_documents(spark, root).collect())) == expected
    assert len({e[1] for e in expected}) > 2
    kept = {b: words for b, words in old.items() if b not in new and all(jaccard(w, words) < 0.7 for w in new.values())}
    total = lambda docs: sum(map(Counter, docs.values()), Counter())
    held = lambda docs: Counter(w for words in docs.values() for w in words)
    numbers = [total(old), total(kept | new), held(old), held(kept | new)]
    rows = apply_revised_delivery(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {w: tuple(n[w] for n in numbers) for w in numbers[0].keys() | numbers[1].keys()}


def test_only_documents_of_a_pair_are_moved_to_compare_words(spark):
    """The corpus is joined where it lies, also when Spark doesn't know that the pairs are few."""
    old, new = corpus(2)
    pairs = spark.createDataFrame([("new01", "old01")], "revised_doc string, original string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = word_changes(table(spark, new), table(spark, old), pairs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

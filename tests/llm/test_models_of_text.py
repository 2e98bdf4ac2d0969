"""Language, toxicity and language-model scores on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np

from lexicount.llm.languages import identify_documents
from lexicount.llm.perplexity import exchange, score_documents, score_texts
from lexicount.llm import toxicity


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_documents(spark, root, documents):
    rows = {r.doc_id: r for r in identify_documents(spark, root).collect()}
    right = [rows[d[0]].lang_pred == d[2] for d in documents if d[0] < 300 and rows[d[0]].held_out]
    assert len(right) > 40 and sum(right) >= 0.95 * len(right)
    assert {k for k, r in rows.items() if r.held_out} == {k for k in rows if remainder(k, 4) == 2}
    assert [rows[k].lang_pred for k in (300, 301, 302, 303)] == ["und"] * 4


def test_toxicity_of_held_out_documents(spark, root, documents):
    rows = {r.doc_id: r for r in toxicity.score_documents(spark, root).collect()}
    assert len(rows) == len(documents) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    toxic = [rows[i].score for i in range(0, 240, 6) if rows[i].held_out]
    clean = [rows[i].score for i in range(240) if i % 6 and rows[i].held_out]
    assert sum(a > b for a in toxic for b in clean) >= 0.9 * len(toxic) * len(clean)


def test_base_scores_and_a_better_model(spark, root, documents):
    tokens = {d[0]: [*(d[1] or "").encode().lower().split(), None] for d in documents}
    counts = Counter(t for k, own in tokens.items() if remainder(k, 7) != 2 for t in own)
    n, size = sum(counts.values()), len(counts)
    held_out = [0.0, 0.0]
    for r in score_documents(spark, root).collect():
        own = tokens.pop(r.doc_id)
        base = sum(math.log10((counts[t] + 1) / (n + size + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        if r.held_out:
            held_out = [held_out[0] + r.base_score, held_out[1] + r.score]
    assert not tokens and held_out[1] > held_out[0]


def test_words_beyond_the_most_frequent_are_classed_by_their_neighbours(spark):
    # Made-up texts: a word in a- is followed by one in b-, and pairs of them share their endings.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"a{i}-end b{k}-end" for i, k in rng.integers(0, 1500, (100, 2))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, i % 7 == 2) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    rows = [r for r in score_texts(docs).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in rows) > 0.25 * sum(r.n_tokens for r in rows)


def test_exchange_finds_alternating_classes():
    # Units 0-4 are always followed by units 5-9, and the other way round.
    pairs = np.zeros((10, 10))
    pairs[:5, 5:] = pairs[5:, :5] = np.random.default_rng(0).integers(5, 50, (5, 5))
    found = exchange(pairs, classes=2, sweeps=10)
    assert len(set(found[:5])) == len(set(found[5:])) == 1 and found[0] != found[5]

"""Words in the same contexts, in a corpus made up for the test."""

import random

from lexicount.plans.contexts import context_vectors, nearest_words, neighbour_counts


def test_words_with_the_same_neighbours_are_related(spark):
    rng = random.Random(4)
    pairs = {"boat": "ship", "ship": "boat", "stone": "rock", "rock": "stone"}
    near = {"boat": "sail harbour anchor crew".split(), "stone": "heavy grey hard cliff".split()}
    near |= {"ship": near["boat"], "rock": near["stone"]}
    rows = []
    for line in range(3000):
        word = rng.choice(sorted(near))
        text = [rng.choice(near[word]), word, rng.choice(near[word]), f"filler{rng.randrange(40)}"]
        rows += [(line, i, w) for i, w in enumerate(text)]
    occurrences = spark.createDataFrame(rows, "line_id long, pos int, word string")
    counts = {(r.word, r.other): r.n for r in neighbour_counts(occurrences).collect()}
    assert all(counts[b, a] == n for (a, b), n in counts.items()) and ("boat", "heavy") not in counts
    best = {r.word: r.related for r in nearest_words(context_vectors(neighbour_counts(occurrences)), 3).where("rank = 1").collect()}
    assert {w: best[w] for w in pairs} == pairs
    assert nearest_words(context_vectors(neighbour_counts(occurrences.limit(0)))).count() == 0

"""Words in context and reused passages against plain searches through whole files. All lines are made up for these tests."""

import random
from collections import Counter

from helpers import stops
from lexicount.operators.words import Cleaning
from lexicount.plans import passages
from lexicount.plans.passages import concordance, reused_passages, word_runs


def made_up_lines(rng, files, vocabulary, longest):
    rows, n = [], 0
    for f in range(files):
        for _ in range(rng.choice((1, 10, 60))):
            n += 1
            words = rng.choices(vocabulary, k=rng.choice((0, 1, 2, longest)))
            rows.append((n, f"/c/{f}.txt", rng.randrange(40), " ".join(words) if rng.random() > 0.05 else None))
    return rows


def in_order(rows):
    files = {}
    for line_id, path, line_no, line in sorted(rows, key=lambda r: (r[2], r[0])):
        files.setdefault(path, []).extend((line_id, line_no, i, w) for i, w in enumerate((line or "").split(), 1))
    return files


def test_concordance_reaches_across_lines(spark):
    rows = made_up_lines(random.Random(1), 6, ["Moon", "moon", "sea", "at", "the", "rock", "x"], 9)
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string").repartition(4)
    searched = spark.createDataFrame([("moon",), ("the",), ("sea",)], "word string")
    how = Cleaning((), stops(spark))
    expected = set()
    for path, tokens in in_order(rows).items():
        text = [t[3] for t in tokens]
        for i, (line_id, line_no, position, w) in enumerate(tokens):
            if w.lower() in ("moon", "sea"):
                expected.add((line_id, position, w.lower(), path, line_no, " ".join(text[max(0, i - 5) : i]), " ".join(text[i + 1 : i + 6])))
    for chunk in (7, 10_000):
        assert set(map(tuple, concordance(lines, searched, how, chunk=chunk).collect())) == expected


def plain_passages(new, old, length):
    runs = {}
    for path, tokens in old.items():
        text = [t[3] for t in tokens]
        for i in range(len(text) - length + 1):
            runs.setdefault(tuple(text[i : i + length]), set()).add(path)
    for path, tokens in new.items():
        text = [t[3] for t in tokens]
        starts = [i for i in range(len(text) - length + 1) if tuple(text[i : i + length]) in runs]
        while starts:
            own = [starts.pop(0)]
            while starts and starts[0] - own[-1] <= length:
                own.append(starts.pop(0))
            votes = Counter(s for i in own for s in runs[tuple(text[i : i + length])])
            source = min(votes, key=lambda s: (-votes[s], s))
            end = own[-1] + length
            yield path, own[0] + 1, end - own[0], tokens[own[0]][1], tokens[end - 1][1], source


def test_reused_passages_match_a_plain_search(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    old = made_up_lines(rng, 12, vocabulary, 12)
    copied = rng.sample(old, 60)
    new = [(1000 + i, f"/new/{i % 5}.txt", i // 5, line) for i, (*_, line) in enumerate(copied)]
    new += [(2000 + i, "/new/whole.txt", r[2], r[3]) for i, r in enumerate(old) if r[1] == "/c/3.txt"]
    new += [(3000 + i, "/new/again.txt", r[2], r[3]) for i, r in enumerate(old) if r[1] == "/c/3.txt"]

    def runs(rows, length, chunk):
        words = [(path, line_no, line_id, i, w) for path, tokens in in_order(rows).items() for line_id, line_no, i, w in tokens]
        return word_runs(spark.createDataFrame(words, "file_path string, line_no long, line_id long, pos int, word string").repartition(3), length, chunk)

    for length, chunk in ((8, 10_000), (3, 9)):
        found = reused_passages(runs(new, length, chunk), runs(old, length, chunk), length)
        expected = set(plain_passages(in_order(new), in_order(old), length))
        assert set(map(tuple, found.collect())) == expected and len(expected) > 10


def test_files_are_sorted_without_their_text(spark, monkeypatch):
    """Runs of words need only the words' hashes; the text would be moved and stored several times."""
    sorted_rows = []
    deal = passages.in_chunks
    monkeypatch.setattr(passages, "in_chunks", lambda rows, *args: sorted_rows.append(dict(rows.dtypes)) or deal(rows, *args))
    words = spark.createDataFrame([("/c/a.txt", i // 3, i // 3, i % 3, f"w{i}") for i in range(10)], "file_path string, line_no long, line_id long, pos int, word string")
    runs = sorted(word_runs(words).collect(), key=lambda r: r["at"])
    assert [(r["at"], r.first_line_no, r.last_line_no) for r in runs] == [(1, 0, 2), (2, 0, 2), (3, 0, 3)]
    assert sorted_rows[0] == {"file_path": "string", "line_no": "bigint", "line_id": "bigint", "words": "array<bigint>"}

"""Spelling variants and corrections against plain comparisons. All words are made up for these tests."""

import random

from lexicount.functions.forms import plain_form
from lexicount.plans.spelling import corrections, words_by_form


def test_variants_share_their_form(spark):
    counts = {"café": 3, "cafe": 5, "café": 1, "ﬁsh": 2, "fish": 9, "ｍｏｏｎ": 1, "moon": 4, "straße": 7, "strasse": 1, "ø": 1, "o": 2, "naïve": 6, "Å".lower(): 1, "i̇x": 1, "ix": 1}
    rows = words_by_form(spark.createDataFrame(list(counts.items()), "word string, cnt long")).collect()
    groups = {"cafe": 9, "fish": 11, "moon": 5, "ix": 2}
    assert {(r.form, r.word, r.cnt, r.form_cnt) for r in rows} == {(f, w, n, groups[f]) for w, n in counts.items() if (f := plain_form(w)) in groups}


def apart(a, b):
    """One edit apart, by trying every edit of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        differ = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_corrections_match_all_pairs(spark):
    rng = random.Random(7)
    words = {}
    for n in (4, 5, 5, 6, 6, 7, 23, 24, 25, 26, 27, 60):
        for _ in range(25):
            word = "".join(rng.choices("abé🙂", k=n))
            words[word] = rng.randrange(1, 300)
            for _ in range(3):
                i, kind = rng.randrange(n), rng.randrange(4)
                changed = [word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "a" + word[i + 1 :], word[:i] + word[i : i + 2][::-1] + word[i + 2 :]][kind]
                words.setdefault(changed, rng.randrange(1, 12))
    words["z" * 3000], words["z" * 2999] = 1, 50
    expected = set()
    for a, n in words.items():
        found = [(-m, b) for b, m in words.items() if m >= 10 * n and len(a) >= 5 and apart(a, b)]
        if found:
            expected.add((a, n, min(found)[1], -min(found)[0]))
    got = corrections(spark.createDataFrame(list(words.items()), "word string, cnt long").repartition(3)).collect()
    assert set(map(tuple, got)) == expected and len(expected) > 100

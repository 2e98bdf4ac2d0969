"""Rising words on days worked out by hand."""

import datetime as dt
import math

from lexicount.plans.trends import rising_words


def test_rising_words_with_missing_days(spark):
    days = {1: {"rain": 8, "sun": 2}, 3: {"rain": 1, "sun": 3, "snow": 1}, 12: {"sun": 5}, 19: {"rain": 2, "sun": 2}}
    rows = [(dt.date(2026, 3, d), w, n) for d, words in days.items() for w, n in words.items()]
    found = {(r.day.day, r.rank): r for r in rising_words(spark.createDataFrame(rows, "day date, word string, cnt long"), k=2).collect()}
    # The 12th has nothing in the week before; the 19th has the 12th alone.
    assert {k: (r.word, r.cnt, r.cnt_before) for k, r in found.items()} == {(3, 1): ("snow", 1, 0), (3, 2): ("sun", 3, 2), (19, 1): ("rain", 2, 0)}
    rate = 5 / 15
    assert math.isclose(found[3, 2].score, 2 * (3 * math.log(3 / (5 * rate)) + 2 * math.log(2 / (10 * rate))))
    assert math.isclose(found[19, 1].score, 2 * 2 * math.log(2 / (4 * 2 / 9)))

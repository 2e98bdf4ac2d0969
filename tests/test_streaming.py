"""Streaming jobs over a small stream of files built here, with a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import stops
from lexicount.operators.frequency import count_words
from lexicount.operators.words import Cleaning, kept_words
from lexicount.sources.tables import TEXT_LINES_SCHEMA, distinct_lines
from lexicount.streaming import jobs
from lexicount.streaming.batch_log import BatchLog
from lexicount.streaming.jobs import StreamTarget

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _row(line_id, path, line, written_h, arrived_h):
    w = None if written_h is None else T0 + dt.timedelta(hours=written_h)
    return (line_id, path, line_id, line, w, T0 + dt.timedelta(hours=arrived_h))


# Made-up deliveries in arrival order; line 2 is delivered again in a later
# batch, line 4 has no text, line 5 arrives three hours late.
BATCHES = [
    [_row(1, "/c/a.txt", "River river moon", 0, 0.1), _row(2, "/c/b.txt", "moon sea", 0.5, 0.6)],
    [_row(2, "/c/b.txt", "moon sea", 0.5, 0.6), _row(3, "/c/a.txt", "sea 42 river", 1.0, 1.1)],
    [_row(4, "/c/a.txt", None, 1.5, 1.6), _row(5, "/c/b.txt", "late river", 0.2, 3.3)],
    [_row(6, "/d/a.txt", "moon", None, 3.5)],
]


def _stage(spark, folder, batches, start):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def _stream(spark, folder):
    return spark.readStream.schema(TEXT_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/arrival=*"
    )


def _batch_counts(spark, how):
    rows = [r for b in BATCHES for r in b]
    lines = distinct_lines(spark.createDataFrame(rows, TEXT_LINES_SCHEMA))
    return sorted(count_words(kept_words(lines, ["doc"], how), ["doc"]).collect())


def test_document_counts_survive_a_restart(spark, scratch):
    how = Cleaning((r"[\p{Punct}]",), stops(spark))
    src = os.path.join(scratch, "src")
    target = StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    _stage(spark, src, BATCHES[:2], 0)
    jobs.run(jobs.start_document_counts(_stream(spark, src), how, target))
    _stage(spark, src, BATCHES[2:], 2)
    jobs.run(jobs.start_document_counts(_stream(spark, src), how, target))
    got = sorted(jobs.document_counts(spark, target).select("doc", "word", "cnt").collect())
    assert got == _batch_counts(spark, how)
    assert {(r.doc, r.word): r.cnt for r in got}[("a.txt", "river")] == 3


def test_hourly_counts_drop_late_lines(spark, scratch):
    how = Cleaning((r"[\p{Punct}]",), stops(spark))
    src = os.path.join(scratch, "src")
    target = StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    dropped = StreamTarget(os.path.join(scratch, "late"), os.path.join(scratch, "late_ckpt"))
    _stage(spark, src, BATCHES, 0)
    for q in jobs.start_hourly_word_counts(_stream(spark, src), how, target, dropped):
        jobs.run(q)
    got = {(r.window_start.hour, r.word): r.cnt for r in jobs.hourly_word_counts(spark, target).collect()}
    assert got == {(0, "river"): 2, (0, "moon"): 2, (0, "sea"): 1, (1, "sea"): 1, (1, "river"): 1}
    late = spark.read.parquet(dropped.output).collect()
    assert [(r.line_id, r.delay_seconds) for r in late] == [(5, 3 * 3600 + 360)]


def test_replayed_batch_is_read_once(spark, scratch):
    log = BatchLog(os.path.join(scratch, "log"))
    df = spark.createDataFrame([("w", 2)], "word string, cnt long")
    log.write(df, 0)
    log.write(df, 0)
    log.write(spark.createDataFrame([("w", 5)], "word string, cnt long"), 1)
    schema = df.schema
    assert log.read(spark, schema).count() == 2
    assert log.latest(spark, schema, ["word"]).collect()[0].cnt == 5
    assert log.snapshot_before(spark, schema).collect()[0].cnt == 5


def test_late_lines_correct_earlier_days_across_a_restart(spark, scratch):
    how = Cleaning((r"[\p{Punct}]",), stops(spark))
    src = os.path.join(scratch, "src")
    target = StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    # Line 1 comes again after the restart; line 3 arrives a day late.
    days = [
        [_row(1, "/c/a.txt", "river moon", 1, 1.1), _row(2, "/c/a.txt", "river", 2, 2.1)],
        [_row(1, "/c/a.txt", "river moon", 1, 1.1), _row(3, "/c/b.txt", "river sea", 5, 30), _row(4, "/c/b.txt", "sea", 26, 30)],
    ]
    for i, rows in enumerate(days):
        _stage(spark, src, [rows], i)
        jobs.run(jobs.start_daily_counts(_stream(spark, src), how, target))
    got = {(r.day.day, r.word): (r.cnt, r.late_cnt) for r in jobs.daily_counts(spark, target).collect()}
    assert got == {(1, "river"): (3, 1), (1, "moon"): (1, 0), (1, "sea"): (1, 1), (2, "sea"): (1, 0)}


def test_incremental_top_k_equals_full_ranking(spark):
    import random

    from lexicount.operators.ranking import top_k
    from lexicount.streaming.jobs import RANKED_SCHEMA, refresh_top_k

    rng = random.Random(11)
    totals = {}
    ranked = spark.createDataFrame([], RANKED_SCHEMA)
    for _ in range(6):
        updates = {}
        for _ in range(40):
            key = (rng.choice("abc"), f"w{rng.randrange(15)}")
            totals[key] = totals.get(key, 0) + rng.randrange(1, 3)
            updates[key] = totals[key]
        batch = spark.createDataFrame([(d, w, c) for (d, w), c in updates.items()], "doc string, word string, cnt long")
        ranked = spark.createDataFrame(refresh_top_k(ranked, batch, ["doc"], 4).collect(), RANKED_SCHEMA)
    full = spark.createDataFrame([(d, w, c) for (d, w), c in totals.items()], "doc string, word string, cnt long")
    expected = top_k(full, ["doc"], 4).select("doc", "rank", "word", "cnt")
    assert sorted(ranked.collect()) == sorted(expected.collect())


def _state_of(query):
    """The job's state operators, as its batches reported them."""
    jobs.run(query)
    return [p["stateOperators"] for p in query.recentProgress if p["stateOperators"]][-1]


def test_document_counts_keep_only_line_ids_in_state(spark, scratch):
    how = Cleaning((r"[\p{Punct}]",), stops(spark))
    _stage(spark, f"{scratch}/src", BATCHES, 0)
    state = _state_of(jobs.start_document_counts(_stream(spark, f"{scratch}/src"), how, StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")))
    assert [s["numRowsTotal"] for s in state] == [6]


def _uses_disk(spark, start, scratch):
    """Whether a ranking job keeps its state in RocksDB in a session that doesn't ask for it."""
    how = Cleaning((), stops(spark))
    _stage(spark, f"{scratch}/src", BATCHES[:1], 0)
    before = spark.conf.get(jobs.STATE_STORE)
    spark.conf.set(jobs.STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        state = _state_of(start(_stream(spark, f"{scratch}/src"), how, StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")))
    finally:
        spark.conf.set(jobs.STATE_STORE, before)
    return all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in state)


def test_document_rankings_keep_their_state_on_disk(spark, scratch):
    assert _uses_disk(spark, jobs.start_top_words_per_document, scratch)


def test_a_batch_writes_only_the_days_it_has_lines_of(spark, scratch):
    how = Cleaning((), stops(spark))
    target = StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")
    for i, rows in enumerate([[_row(1, "/c/a.txt", "river", 1, 1.1)], [_row(2, "/c/a.txt", "river", 25, 25.1)]]):
        _stage(spark, f"{scratch}/src", [rows], i)
        jobs.run(jobs.start_daily_counts(_stream(spark, f"{scratch}/src"), how, target))
    days = [{d for _, folders, _ in os.walk(f"{scratch}/out/{batch}") for d in folders if d.startswith("part=")} for batch in sorted(os.listdir(f"{scratch}/out"))]
    assert days == [{"part=2026-03-01"}, {"part=2026-03-02"}]
    assert {(r.day.day, r.cnt) for r in jobs.daily_counts(spark, target).collect()} == {(1, 1), (2, 1)}


def test_corpus_ranking_keeps_its_state_on_disk(spark, scratch):
    assert _uses_disk(spark, jobs.start_corpus_top_words, scratch)


def test_a_ranking_reads_the_counts_of_a_batch_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(word):
        read.add(1)
        return word

    previous = spark.createDataFrame([(1, "moon", 3), (2, "sea", 2)], jobs.CORPUS_RANKED_SCHEMA)
    updates = spark.createDataFrame([("sea", 4), ("river", 1), ("act", 1)], jobs.WORD_COUNTS_SCHEMA)
    updates = updates.select(F.udf(seen)("word").alias("word"), "cnt")
    got = jobs.refresh_top_k(previous, updates, [], 3).collect()
    assert sorted(map(tuple, got)) == [(1, "sea", 4), (2, "moon", 3), (3, "act", 1)]
    assert read.value == 3

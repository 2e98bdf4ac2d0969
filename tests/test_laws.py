"""Laws that tie the jobs together, and independence from partitioning."""

import os

from pyspark.sql import functions as F

from lexicount.plans import analytics, rankings, sketches, stages


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_table_sums_to_kept_tokens_and_corpus(spark, data_dir):
    root = _root(data_dir)
    table = rankings.frequency_table(spark, root)
    kept = rankings.count_kept_tokens(spark, root).first()[0]
    assert table.agg(F.sum("cnt")).first()[0] == kept
    by_word = {r.word: r[1] for r in table.groupBy("word").agg(F.sum("cnt")).collect()}
    assert by_word == {r.word: r.cnt for r in rankings.count_corpus(spark, root).collect()}


def test_ranks_have_no_gaps_and_start_the_full_ranking(spark, data_dir):
    root = _root(data_dir)
    full = rankings.rank_all_words_per_document(spark, root)
    per_doc = full.groupBy("doc").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_doc.where("m != n").count() == 0
    top = rankings.top_words_per_document(spark, root)
    assert sorted(top.collect()) == sorted(full.where("rank <= 100").collect())


def test_order_by_frequency_positions_are_dense(spark, data_dir):
    ordered = rankings.order_by_frequency(spark, _root(data_dir))
    stats = ordered.agg(F.max("pos"), F.count(F.lit(1)), F.countDistinct("pos")).first()
    assert stats[0] == stats[1] == stats[2]


def test_filter_summary_adds_up(spark, data_dir):
    root = _root(data_dir)
    s = stages.token_filter_summary(spark, root)
    assert s.where("tokens != short + stopped + kept").count() == 0
    assert s.agg(F.sum("kept")).first()[0] == rankings.count_kept_tokens(spark, root).first()[0]


def test_stop_word_hits_law(spark, data_dir):
    root = _root(data_dir)
    total = stages.normalize_tokens(spark, root).count()
    hits = stages.stop_word_hits(spark, root).agg(F.sum("hits")).first()[0]
    assert total - hits == rankings.count_kept_tokens(spark, root).first()[0]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = _root(data_dir)
    jobs = [rankings.top_words_per_document, rankings.order_by_frequency,
            analytics.top_bigrams_corpus, sketches.approx_heavy_hitters_corpus]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append([sorted(job(spark, root).collect()) for job in jobs])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

"""Corpus statistics built on the kept words: keywords, n-grams, fits, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.operators.frequency import count_words
from lexicount.operators.ranking import number_rows, top_k, without_noise
from lexicount.plans.common import counts, stored_counts, words
from lexicount.plans.rankings import with_document_count
from lexicount.session import cut_lineage


def tfidf_keywords_per_document(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each document's k words by cnt * ln(D / df), D documents, df documents holding the word."""
    c = stored_counts(spark, root)
    df = c.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = with_document_count(c.join(df, "word"), c)
    scored = scored.withColumn("score", F.col("cnt") * F.log(F.col("_d") / F.col("_df")))
    scored = scored.withColumn("_key", without_noise("score"))
    ranked = top_k(scored, ["doc"], k, [F.desc("_key"), F.desc("cnt"), F.asc("word")])
    return ranked.select("doc", "rank", "word", "cnt", "score")


def top_bigrams_corpus(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most frequent pairs of consecutive kept words within a line.

    The lines are already hash-partitioned by line_id after removing repeated
    deliveries, so the window over each line needs no further shuffle.
    """
    occ = words(spark, root, keys=["line_id"], with_pos=True)
    line_order = Window.partitionBy("line_id").orderBy("pos")
    pairs = occ.select(
        F.col("word").alias("first"), F.lead("word").over(line_order).alias("second")
    ).where(F.col("second").isNotNull())
    bigrams = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_k(bigrams, [], k, [F.desc("cnt"), F.asc("first"), F.asc("second")])
    return ranked.select("rank", "first", "second", "cnt")


def zipf_exponent_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Minus the least-squares slope of ln(cnt) on ln(rank), per document with 2+ words."""
    ranked = number_rows(counts(spark, root), ["doc"])
    pts = ranked.select("doc", F.log("rank").alias("x"), F.log("cnt").alias("y"))
    s = pts.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    n = F.col("n_words")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (
        n * F.col("sxx") - F.col("sx") * F.col("sx")
    )
    return s.where(n >= 2).select("doc", "n_words", (-slope).alias("exponent"))


def approx_distinct_words_corpus(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the corpus vocabulary size (about 0.4% standard error)."""
    occ = words(spark, root, keys=())
    return occ.agg(F.approx_count_distinct("word", rsd=0.004).cast("long").alias("approx_distinct_words"))


# A theta sketch of 2 ** 14 hashes is exact up to that many words and about 1% off beyond.
SKETCH_SIZE = 14


def approx_vocabulary_size_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct kept words per document; exact for small vocabularies."""
    sketches = words(spark, root).groupBy("doc").agg(F.theta_sketch_agg("word", SKETCH_SIZE).alias("sketch"))
    return sketches.select("doc", F.theta_sketch_estimate("sketch").cast("long").alias("approx_distinct_words"))


def pairs_in_lines(words: DataFrame, tasks: int) -> DataFrame:
    """(word_a, word_b): every two words of a line, made within its row. ``words`` has each word of a line once.

    The work is dealt to ``tasks`` tasks: a few words a line are small to move,
    but not their pairs, so Spark would give a task too many lines.
    """
    lines = words.repartition(tasks, "line_id").groupBy("line_id").agg(F.array_sort(F.collect_list("word")).alias("own"))
    later = F.transform("own", lambda w, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda v: F.struct(w.alias("word_a"), v.alias("word_b"))))
    return lines.select(F.inline(F.flatten(later)))


def word_cooccurrence_in_lines(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k pairs of kept words that share the most lines, exactly.

    A pair found on t lines needs both words on at least t lines.  So pairs
    are formed only among words on at least ``t`` lines, for a threshold t
    taken from the line frequencies; if the k-th best pair still reaches t,
    no pair left out can beat it, else t is lowered and the step repeated.
    The number of words in play, and so the pairs per line, stays bounded.
    """
    occ = words(spark, root, keys=["line_id"]).distinct()
    occ = cut_lineage(occ)
    line_freq = occ.groupBy("word").agg(F.count(F.lit(1)).alias("lf"))
    line_freq = cut_lineage(line_freq)
    active = 512
    while True:
        cut = line_freq.orderBy(F.desc("lf")).limit(active).agg(F.min("lf")).first()[0]
        if cut is None:
            return _empty_pairs(spark)
        frequent = line_freq.where(F.col("lf") >= cut).select("word")
        n_frequent = frequent.count()
        hot = occ.join(F.broadcast(frequent), "word", "left_semi")
        pair_counts = pairs_in_lines(hot, occ.rdd.getNumPartitions()).groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("lines"))
        ranked = top_k(pair_counts, [], k, [F.desc("lines"), F.asc("word_a"), F.asc("word_b")])
        ranked = cut_lineage(ranked)
        kth = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("lines").alias("m")).first()
        total_words = line_freq.count()
        if (kth["n"] == k and kth["m"] >= cut) or n_frequent >= total_words or cut <= 1:
            return ranked.select("rank", "word_a", "word_b", "lines")
        active *= 4


def _empty_pairs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rank long, word_a string, word_b string, lines long")

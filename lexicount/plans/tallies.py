"""Jobs over stored frequency tables from earlier runs (``tally_records``).

A record is ``<doc>\\t<word>\\t<count>``.  Parsing is strict: exactly three
fields, non-empty doc and word, and a count of 1 to 18 ASCII digits that is
at least 1.  Anything else is quarantined, never guessed at.  Records are
delivered at least once, so each record_id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.ranking import top_k
from lexicount.plans.common import stored_counts
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_tally_records

# A well-formed count: 1 to 18 ASCII digits and nothing else (\z, unlike $,
# does not accept a trailing line break).
COUNT_FIELD = r"\A[0-9]{1,18}\z"


def parse_records(records: DataFrame) -> DataFrame:
    """Each record_id once, with doc, word, cnt and a ``well_formed`` flag."""
    once = records.dropDuplicates(["record_id"])
    fields = F.split("record", "\t", -1)
    count_text = fields.getItem(2)
    well_formed = (
        (F.size(fields) == 3)
        & (fields.getItem(0) != "")
        & (fields.getItem(1) != "")
        & count_text.rlike(COUNT_FIELD)
    )
    cnt = F.when(well_formed, count_text.try_cast("long"))
    parsed = once.select(
        "record_id",
        "run_id",
        "record",
        F.when(well_formed, fields.getItem(0)).alias("doc"),
        F.when(well_formed, fields.getItem(1)).alias("word"),
        cnt.alias("cnt"),
    )
    return parsed.withColumn("well_formed", F.coalesce(F.col("cnt") >= 1, F.lit(False)))


def well_formed_records(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_records(read_tally_records(spark, root))
    return parsed.where("well_formed").select("record_id", "run_id", "doc", "word", "cnt")


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be parsed, unchanged, once per record_id."""
    parsed = parse_records(read_tally_records(spark, root))
    return parsed.where(~F.col("well_formed")).select("record_id", "run_id", "record")


def merged_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Counts summed per (doc, word) over all runs."""
    return well_formed_records(spark, root).groupBy("doc", "word").agg(
        F.sum("cnt").cast("long").alias("cnt")
    )


def merge_tally_runs(spark: SparkSession, root: str) -> DataFrame:
    """Store the quarantine and the merged table of all runs; return the merged table."""
    store(malformed_records(spark, root), "tally_quarantine")
    return store(merged_tallies(spark, root), "merged_tallies")


def quarantine_tally_records(spark: SparkSession, root: str) -> DataFrame:
    """The malformed records, stored and returned."""
    return store(malformed_records(spark, root), "tally_quarantine")


def tally_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the counts of the latest run that covered it."""
    ok = well_formed_records(spark, root)
    per_run = ok.groupBy("doc", "run_id", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    latest = ok.groupBy("doc").agg(F.max("run_id").alias("run_id"))
    return per_run.join(latest, ["doc", "run_id"]).select("doc", "word", "cnt", "run_id")


def upsert_tally_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store each document's latest-run counts, replacing its older rows."""
    store(malformed_records(spark, root), "tally_quarantine")
    return store(tally_snapshots(spark, root), "tally_snapshots")


def rank_stored_tallies(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Each document's top k words from counts summed over all stored runs."""
    store(malformed_records(spark, root), "tally_quarantine")
    ranked = top_k(merged_tallies(spark, root), ["doc"], k).select("doc", "rank", "word", "cnt")
    return store(ranked, "ranked_tallies")


def rank_stored_tallies_corpus(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The corpus top k words from all stored counts."""
    per_word = merged_tallies(spark, root).groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt")
    )
    return top_k(per_word, [], k).select("rank", "word", "cnt")


def tally_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records, malformed records, documents and total count."""
    parsed = parse_records(read_tally_records(spark, root))
    runs = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("well_formed")).alias("malformed"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total_cnt"),
    )
    docs = (
        parsed.where("well_formed").select("run_id", "doc").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("docs"))
    )
    out = runs.join(docs, "run_id", "left")
    return out.select(
        "run_id", "records", "malformed",
        F.coalesce("docs", F.lit(0)).cast("long").alias("docs"), "total_cnt",
    )


def compare_stored_and_fresh_counts(spark: SparkSession, root: str) -> DataFrame:
    """(doc, word) pairs whose latest stored count differs from the fresh count.

    Only documents on both sides are compared; a missing side is null.
    """
    fresh = stored_counts(spark, root).withColumnRenamed("cnt", "fresh_cnt")
    stored = tally_snapshots(spark, root).select("doc", "word", F.col("cnt").alias("stored_cnt"))
    both = fresh.select("doc").distinct().join(stored.select("doc").distinct(), "doc")
    fresh = fresh.join(both, "doc", "left_semi")
    stored = stored.join(both, "doc", "left_semi")
    joined = stored.join(fresh, ["doc", "word"], "full")
    return joined.where(~F.col("stored_cnt").eqNullSafe(F.col("fresh_cnt"))).select(
        "doc", "word", "stored_cnt", "fresh_cnt"
    )


def merged_store(spark: SparkSession, root: str) -> DataFrame:
    """Fresh counts replace whole documents of the latest stored snapshot."""
    fresh = stored_counts(spark, root).select("doc", "word", "cnt", F.lit(True).alias("from_fresh"))
    stored = tally_snapshots(spark, root).select(
        "doc", "word", "cnt", F.lit(False).alias("from_fresh")
    )
    kept = stored.join(fresh.select("doc").distinct(), "doc", "left_anti")
    return fresh.unionByName(kept)


def merge_fresh_counts_into_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the merged count table (a rerun computes the same store)."""
    store(malformed_records(spark, root), "tally_quarantine")
    return store(merged_store(spark, root), "count_store")

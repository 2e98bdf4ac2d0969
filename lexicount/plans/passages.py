"""Words in their context, across the lines of each file.

A file's lines, ordered by number and id, make up one text. Each line carries
its words as an array, and only the few words next to it are taken over from
its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import clean, split_tokens
from lexicount.operators.joins import small_side
from lexicount.operators.sequences import CHUNK_ROWS, in_chunks, nearby
from lexicount.operators.words import Cleaning, remove_stop_words
from lexicount.plans.common import cleaning, words
from lexicount.plans.revisions import REVISED
from lexicount.plans.search import search_terms
from lexicount.sinks.tables import store
from lexicount.sources.tables import read_doc_catalog, read_lines

CONTEXT = 5
RUN = 8


def concordance(lines: DataFrame, searched: DataFrame, how: Cleaning, context: int = CONTEXT, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Every kept occurrence of the ``searched`` words (one column ``word``) with the tokens around it.

    ``lines`` has line_id, file_path, line_no and line, each line once. Rows:
    line_id, position (from 1), word, file_path, line_no, before, after.
    """
    tokens = lines.select("line_id", "file_path", "line_no", split_tokens(clean("line", how.patterns, how.case_sensitive)).alias("tokens"))
    tokens = tokens.where(F.size("tokens") > 0)
    tokens = tokens.withColumn("first", F.slice("tokens", 1, context)).withColumn("last", F.slice("tokens", F.greatest(F.size("tokens") - context + 1, F.lit(1)), context))
    dealt, window = in_chunks(tokens, ["file_path"], ["line_no", "line_id"], context, chunk)
    around = dealt.withColumn("ahead", nearby("last", window, -context, -1)).withColumn("behind", nearby("first", window, 1, context)).where("_own")
    around = around.withColumn("all", F.concat("ahead", "tokens", F.slice("behind", 1, context)))

    def describe(token: Column, i: Column) -> Column:
        at = F.size("ahead") + i + 1
        start = F.greatest(at - context, F.lit(1))
        text = lambda first, n: F.array_join(F.slice("all", first, n), " ")
        return F.struct((i + 1).cast("long").alias("position"), token.alias("token"), text(start, at - start).alias("before"), text(at + 1, F.lit(context)).alias("after"))

    found = around.select("line_id", "file_path", "line_no", F.inline(F.filter(F.transform("tokens", describe), lambda t: F.length(t["token"]) >= how.min_length)))
    found = found.withColumn("word", F.lower("token")).join(small_side(remove_stop_words(searched, how.stop_words)), "word", "left_semi")
    return found.select("line_id", "position", "word", "file_path", "line_no", "before", "after")


def keyword_in_context(spark: SparkSession, root: str) -> DataFrame:
    """All occurrences of the words in the catalog's document names, with five tokens on each side."""
    how = cleaning(spark, root)
    searched = search_terms(read_doc_catalog(spark, root).select(F.col("doc_name").alias("search")), how).select("word").distinct()
    return concordance(read_lines(spark, root, "line_no", "line"), searched, how)


def word_runs(occurrences: DataFrame, length: int = RUN, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Every run of ``length`` kept words in a row, as two hashes of the words' own.

    ``occurrences`` has file_path, line_no, line_id, pos and word. Rows:
    file_path, at (place of the first word in the file, from 1), run, check (the
    hashes), first_line_no and last_line_no.
    """
    word = F.xxhash64("word").alias("word")
    lines = occurrences.groupBy("file_path", "line_no", "line_id").agg(F.array_sort(F.collect_list(F.struct("pos", word))).alias("found"))
    lines = lines.select("file_path", "line_no", "line_id", F.col("found.word").alias("words"))
    dealt, window = in_chunks(lines, ["file_path"], ["line_no", "line_id"], length - 1, chunk)
    dealt = dealt.withColumn("first", F.slice("words", 1, length - 1)).withColumn("numbers", F.transform("first", lambda _: F.col("line_no")))
    around = dealt.withColumn("behind", nearby("first", window, 1, length - 1)).withColumn("numbers", nearby("numbers", window, 1, length - 1))
    around = around.withColumn("inside", F.sum(F.when(F.col("_own"), F.size("words")).otherwise(0)).over(window.rowsBetween(Window.unboundedPreceding, -1)))
    around = around.where("_own").drop("first", "line_id")
    sizes = around.groupBy("file_path", "_chunk").agg(F.sum(F.size("words")).alias("size"))
    earlier = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_path", "_chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    around = around.join(starts, ["file_path", "_chunk"]).withColumn("all", F.concat("words", F.slice("behind", 1, length - 1)))

    def describe(_: Column, i: Column) -> Column:
        own = F.slice("all", i + 1, length)
        beyond = i + length - F.size("words")
        last_line_no = F.when(beyond <= 0, F.col("line_no")).otherwise(F.get("numbers", beyond - 1))
        at = F.col("start") + F.coalesce("inside", F.lit(0)) + i + 1
        return F.struct(
            at.alias("at"), F.size(own).alias("size"), F.xxhash64(own).alias("run"), F.xxhash64(F.lit(1), own).alias("check"),
            F.col("line_no").alias("first_line_no"), last_line_no.alias("last_line_no"),
        )

    runs = around.select("file_path", F.inline(F.transform("words", describe)))
    return runs.where(F.col("size") == length).drop("size")


def reused_passages(new: DataFrame, old: DataFrame, length: int = RUN) -> DataFrame:
    """Longest stretches of new files whose runs of words all occur in old files, for two tables of ``word_runs``.

    Rows: file_path, first_word, words, first_line_no, last_line_no, source
    (the old file with most of its runs). Passages with the same words are
    looked up once, however many files have them.
    """
    sources = old.select("run", "check", F.col("file_path").alias("source"))
    sources = store(sources.join(small_side(new.select("run", "check").distinct()), ["run", "check"], "left_semi").distinct(), "run_sources")
    reused = new.join(sources.select("run", "check").distinct(), ["run", "check"], "left_semi")
    along = Window.partitionBy("file_path").orderBy("at")
    begins = F.when(F.col("at") - F.lag("at").over(along) <= length, None).otherwise(F.col("at"))
    reused = reused.withColumn("begins", begins).withColumn("first_word", F.last("begins", True).over(along))
    reused = store(reused.drop("begins"), "reused_runs")
    place = F.col("at") - F.col("first_word")
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), place, "run", "check")).alias(f"mark{seed}") for seed in (0, 1)]
    passages = reused.groupBy("file_path", "first_word").agg(
        (F.max("at") - F.col("first_word") + length).alias("words"), F.min("first_line_no").alias("first_line_no"), F.max("last_line_no").alias("last_line_no"), *marks
    )
    passages = store(passages, "passages")
    same = ["words", "mark0", "mark1"]
    shown = passages.groupBy(*same).agg(F.min(F.struct("file_path", "first_word")).alias("shown"))
    runs = reused.join(shown.select("shown.*", *same), ["file_path", "first_word"]).join(sources, ["run", "check"])
    votes = runs.groupBy(*same, "source").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy(*same).agg(F.min(F.struct(F.negative("n").alias("n"), F.col("source"))).alias("best"))
    return passages.join(best, same).select("file_path", "first_word", "words", "first_line_no", "last_line_no", F.col("best.source").alias("source"))


def find_reused_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least eight kept words that delivered files take over from the corpus, with their source."""
    runs = lambda table: word_runs(words(spark, root, ["file_path", "line_no", "line_id"], ["line_no"], with_pos=True, table=table))
    return reused_passages(store(runs(REVISED), "word_runs"), runs("text_lines"))

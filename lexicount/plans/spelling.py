"""Words whose counts are split over several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.forms import without_accents
from lexicount.plans.rankings import count_corpus
from lexicount.sinks.tables import store

# Only words of this length or more are corrected, and only to words so many times as frequent.
LEAST_LENGTH = 5
TIMES_AS_FREQUENT = 10
# Longer words are looked up by their halves instead of by all that remains after deleting a letter.
LONG_WORD = 25


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Kept words that differ from others only in accents, ligatures or width: (form, word, cnt, form_cnt)."""
    return words_by_form(count_corpus(spark, root))


def words_by_form(counts: DataFrame) -> DataFrame:
    """The words of a (word, cnt) table that share their plain form with another one, with the form's count."""
    same = Window.partitionBy("form")
    forms = counts.withColumn("form", without_accents("word"))
    forms = forms.withColumn("form_cnt", F.sum("cnt").over(same)).withColumn("_words", F.count(F.lit(1)).over(same))
    return forms.where("_words > 1").select("form", "word", "cnt", "form_cnt")


def _keys(word: Column) -> Column:
    """Strings of which two words one edit apart share at least one.

    Short words: the word itself and the word without one of its letters. An
    edit leaves one half of a word as it is, so long words give their first and
    last letters, as many as half of the shorter word has beside the edit. Words
    of exactly ``LONG_WORD`` letters give both.
    """
    n = F.length(word)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.left(word, i - 1), F.substr(word, i + 1)))
    half = lambda size: F.floor((size - 2) / 2).cast("int")
    halves = F.array(*(F.concat(F.lit(mark), size.cast("string"), F.lit(" "), cut(word, size)) for size in (half(n), half(n - 1)) for mark, cut in (("< ", F.left), ("> ", F.right))))
    deletions = F.when(n <= LONG_WORD, F.concat(F.array(word), shorter)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.when(n < LONG_WORD, deletions).otherwise(F.concat(deletions, halves)))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether one inserted, deleted or replaced character, or two swapped neighbours, turn one word into the other."""
    first, second = F.col(a), F.col(b)
    edits = F.levenshtein(first, second, 2)
    n = F.length(first)
    # If swapped neighbours are all that differs, they stand right behind the common beginning. Four bytes hold a character.
    wide = [F.encode(w, "UTF-32") for w in (first, second)]
    alike = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.equal_null(*(F.substr(w, i * 4 + 1, F.lit(4)) for w in wide)))
    same = F.array_position(alike, False).cast("int")
    swapped = F.concat(F.left(first, same - 1), F.substr(first, same + 1, F.lit(1)), F.substr(first, same, F.lit(1)), F.substr(first, same + 2))
    return (edits == 1) | ((edits == 2) & (n == F.length(second)) & (swapped == second))


def corrections(counts: DataFrame) -> DataFrame:
    """(word, cnt, correction, correction_cnt) from (word, cnt), which is read twice."""
    rare = counts.where(F.length("word") >= LEAST_LENGTH).select("word", "cnt", F.explode(_keys(F.col("word"))).alias("key"))
    frequent = counts.where(F.col("cnt") >= TIMES_AS_FREQUENT).select(F.col("word").alias("correction"), F.col("cnt").alias("correction_cnt"), F.explode(_keys(F.col("word"))).alias("key"))
    pairs = rare.join(frequent, "key").where(F.col("correction_cnt") >= TIMES_AS_FREQUENT * F.col("cnt")).where(one_edit_apart("word", "correction"))
    best = pairs.groupBy("word", "cnt").agg(F.min(F.struct(F.negative("correction_cnt").alias("n"), F.col("correction"))).alias("best"))
    return best.select("word", "cnt", "best.correction", F.negative("best.n").alias("correction_cnt"))


def suggest_spelling_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Kept words that are probably misspellings of a far more frequent word, with that word."""
    return corrections(store(count_corpus(spark, root), "corpus_counts"))

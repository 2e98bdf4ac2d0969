"""Operators on a three-document corpus whose results are worked out by hand."""

from pyspark.sql import functions as F

from helpers import stops
from lexicount.operators.frequency import count_tokens, count_words, sum_counts
from lexicount.operators.ranking import number_rows, top_k
from lexicount.operators.words import Cleaning, kept_words
from lexicount.plans.rankings import catalog_positions
from lexicount.sinks.text import corpus_report, document_report

TEXTS = [
    ("a-1.txt", "Pear pear, apple! The apple; fig."),
    ("b-2.txt", "fig fig9fig plum and pear"),
    ("c-3.txt", "the 42 ox"),
]


def _words(spark):
    lines = spark.createDataFrame(TEXTS, "doc string, line string")
    return kept_words(lines, ["doc"], Cleaning((r"[\p{Punct}]",), stops(spark)))


def test_counts_per_document(spark):
    got = {(r.doc, r.word): r.cnt for r in count_words(_words(spark), ["doc"]).collect()}
    assert got == {
        ("a-1.txt", "apple"): 2, ("a-1.txt", "pear"): 2, ("a-1.txt", "fig"): 1,
        ("b-2.txt", "fig"): 3, ("b-2.txt", "pear"): 1, ("b-2.txt", "plum"): 1,
    }


def test_top_k_cuts_ties_and_skips_empty_documents(spark):
    ranked = top_k(count_words(_words(spark), ["doc"]), ["doc"], 2)
    got = sorted((r.doc, r.rank, r.word) for r in ranked.collect())
    assert got == [("a-1.txt", 1, "apple"), ("a-1.txt", 2, "pear"), ("b-2.txt", 1, "fig"), ("b-2.txt", 2, "pear")]


def test_corpus_counts_and_kept_tokens(spark):
    corpus = {r.word: r.cnt for r in count_words(_words(spark)).collect()}
    assert corpus == {"fig": 4, "pear": 3, "apple": 2, "plum": 1}
    assert count_tokens(_words(spark)).first()[0] == 10
    summed = {r.word: r.cnt for r in sum_counts(count_words(_words(spark), ["doc"]), ["word"]).collect()}
    assert summed == corpus


def test_number_rows_matches_window_numbering(spark):
    c = count_words(_words(spark), ["doc"])
    full = sorted((r.doc, r.rank, r.word) for r in number_rows(c, ["doc"]).collect())
    assert full == sorted((r.doc, r.rank, r.word) for r in top_k(c, ["doc"], 10**6).collect())


def test_document_report_lines(spark):
    ranked = top_k(count_words(_words(spark), ["doc"]), ["doc"], 2)
    lines = [r.line for r in document_report(ranked).where("doc = 'a-1.txt'").orderBy("line_no").collect()]
    assert lines == ["a-1.txt:\t0", "1 apple\t2", "2 pear\t2"]


def test_corpus_report_header(spark):
    ranked = top_k(count_words(_words(spark)), [], 1)
    lines = [r.line for r in corpus_report(ranked).orderBy("line_no").collect()]
    assert lines == ["总计: \t0", "1 fig\t4"]


def test_catalog_first_position(spark):
    catalog = spark.createDataFrame([(0, "b-2.txt"), (1, "z.txt"), (2, "b-2.txt")], "ordinal long, doc_name string")
    ranked = top_k(count_words(_words(spark), ["doc"]), ["doc"], 2)
    got = {r.doc: r.ordinal for r in ranked.join(catalog_positions(catalog), "doc", "left").collect()}
    assert got == {"a-1.txt": None, "b-2.txt": 0}


def test_empty_input_gives_zero_kept_tokens(spark):
    lines = spark.createDataFrame([], "doc string, line string")
    words = kept_words(lines, ["doc"], Cleaning((), stops(spark)))
    assert count_tokens(words).first()[0] == 0
    assert count_words(words.where(F.lit(False))).count() == 0

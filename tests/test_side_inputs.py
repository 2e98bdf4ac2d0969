"""Side inputs read from text files, and the observed kept-token counter."""

import os

import pytest

from lexicount.sources.side_inputs import read_catalog_file, read_pattern_files, read_stop_word_file


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_pattern_files_merge_in_order(spark, scratch):
    a, b = os.path.join(scratch, "a.txt"), os.path.join(scratch, "b.txt")
    _write(a, "\\.\n,\n'\n\n'\n")
    _write(b, ",\n ACT\nSCENE\n")
    assert read_pattern_files(spark, [a, b]) == ["\\.", ",", "'", " ACT", "SCENE"]


def test_unreadable_pattern_file_raises(spark, scratch):
    with pytest.raises(Exception):
        read_pattern_files(spark, [os.path.join(scratch, "missing.txt")])


def test_stop_words_split_on_spaces_and_kept_as_written(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    _write(path, "the and\nThe  myse\"\n\nthe\n")
    assert sorted(r.word for r in read_stop_word_file(spark, path).collect()) == ["The", "and", 'myse"', "the"]


def test_catalog_ordinals_follow_file_order(spark, scratch):
    path = os.path.join(scratch, "catalog.txt")
    _write(path, "b-2.txt\nz.txt\r\nb-2.txt\n")
    got = [(r.ordinal, r.doc_name) for r in read_catalog_file(spark, path).orderBy("ordinal").collect()]
    assert got == [(0, "b-2.txt"), (1, "z.txt"), (2, "b-2.txt")]


def test_observed_counter_equals_kept_tokens(spark, data_dir, scratch):
    from lexicount.plans import rankings, reports

    root = os.path.join(data_dir, "sf0.001")
    counted = reports.store_frequency_table(spark, root, os.path.join(scratch, "t"))
    assert counted == rankings.count_kept_tokens(spark, root).first()[0]

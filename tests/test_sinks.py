"""Text outputs: round trips and exact bytes."""

import glob
import os

import pytest
from lexicount.sinks import text
from lexicount.sinks.versions import last_version, new_version

# Made-up values with characters that quoting or trimming could damage.
TRICKY = [
    ("a b.txt", 'say"hi', 1),
    ("a b.txt", '"quoted"', 2),
    ("c+d.txt", "back\\slash", 3),
    ("c+d.txt", "trail\\", 4),
    (" lead.txt", "moon-lit", 5),
    ("trail.txt ", "été", 6),
    ("x.txt", "#hash", 7),
    ("x.txt", "a,b", 8),
    ("x.txt", "\\\"", 9),
]


def test_counts_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "doc string, word string, cnt long")
    path = os.path.join(scratch, "counts")
    text.write_counts(df, path)
    back = text.read_counts(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_malformed_count_row_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("doc\tword\tnot-a-number\n")
    with pytest.raises(Exception):
        text.read_counts(spark, path).collect()


def test_document_reports_one_file_each_in_order(spark, scratch):
    ranked = spark.createDataFrame(
        [("a b.txt", 1, "pear", 3), ("a b.txt", 2, "fig", 1), ("z.txt", 1, "ox", 2)],
        "doc string, rank long, word string, cnt long",
    )
    path = os.path.join(scratch, "reports")
    text.write_document_reports(text.document_report(ranked), path)
    files = sorted(f for f in glob.glob(os.path.join(path, "doc=*", "*")) if not f.endswith(".crc"))
    assert len(files) == 2
    contents = sorted(open(f, "rb").read() for f in files)
    assert contents == [b"a b.txt:\t0\n1 pear\t3\n2 fig\t1\n", b"z.txt:\t0\n1 ox\t2\n"]


def test_corpus_report_single_file(spark, scratch):
    ranked = spark.createDataFrame(
        [(i, f"w{i:03d}", 200 - i) for i in range(1, 101)], "rank long, word string, cnt long"
    )
    path = os.path.join(scratch, "corpus")
    text.write_corpus_report(text.corpus_report(ranked.repartition(7)), path)
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    lines = open(files[0], "rb").read().decode("utf-8").split("\n")
    assert lines[0] == "总计: \t0"
    assert lines[1] == "1 w001\t199" and lines[100] == "100 w100\t100" and lines[101] == ""


def test_frequency_table_job_reads_back_what_it_counted(spark, data_dir, scratch):
    from lexicount.plans import rankings, reports

    root = os.path.join(data_dir, "sf0.001")
    expected = sorted(rankings.frequency_table(spark, root).collect())
    for _ in range(2):  # a rerun on the same path replaces the table
        assert sorted(reports.build_frequency_table(spark, root, f"{scratch}/table").collect()) == expected


def test_an_unfinished_version_is_passed_over(spark, scratch):
    with pytest.raises(FileNotFoundError):
        last_version(spark, f"{scratch}/table")
    spark.range(3).write.parquet(new_version(spark, f"{scratch}/table"))
    os.makedirs(new_version(spark, f"{scratch}/table"))
    assert last_version(spark, f"{scratch}/table").endswith("version-00000001")
    spark.range(4).write.parquet(new_version(spark, f"{scratch}/table"))
    assert spark.read.parquet(last_version(spark, f"{scratch}/table")).count() == 4

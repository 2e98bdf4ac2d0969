"""Reading a folder of text files with their names restored."""

import glob
import gzip
import os

from helpers import stops
from lexicount.operators.words import Cleaning
from lexicount.plans.files import count_text_files, report_text_files, text_folder_to_reports
from lexicount.sources.files import read_text_files
from lexicount.sources.side_inputs import read_catalog_file


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_names_line_endings_and_gzip(spark, scratch):
    _write(os.path.join(scratch, "x", "a b.txt"), b"one two\n")
    _write(os.path.join(scratch, "x", "y", "c+d.txt"), b"p1\r\np2\rp3\n")
    _write(os.path.join(scratch, "lit%20name.txt"), b"lit\n")
    _write(os.path.join(scratch, "z.txt.gz"), gzip.compress(b"zipped line\n"))
    _write(os.path.join(scratch, "UP.TXT"), b"upper\n")
    _write(os.path.join(scratch, "noext"), b"bare\n")
    _write(os.path.join(scratch, "empty.txt"), b"")
    rows = sorted((r.doc, r.line) for r in read_text_files(spark, scratch).collect())
    assert rows == sorted([
        ("a b.txt", "one two"), ("c+d.txt", "p1"), ("c+d.txt", "p2"), ("c+d.txt", "p3"),
        ("lit%20name.txt", "lit"), ("z.txt.gz", "zipped line"), ("UP.TXT", "upper"),
        ("noext", "bare"),
    ])


def test_same_name_in_two_folders_is_one_document(spark, scratch):
    _write(os.path.join(scratch, "a", "same.txt"), b"river river\n")
    _write(os.path.join(scratch, "b", "same.txt"), b"river\n")
    how = Cleaning((r"[\p{Punct}]",), stops(spark))
    got = [(r.doc, r.word, r.cnt) for r in count_text_files(spark, scratch, how).collect()]
    assert got == [("same.txt", "river", 3)]


def test_reports_from_a_folder_and_side_input_files(spark, scratch):
    _write(f"{scratch}/in/a.txt", b"River, river stone7stone ACT\nthe river\n")
    _write(f"{scratch}/in/sub/b.txt", b"stone the stone river\n")
    _write(f"{scratch}/patterns", b"ACT\n[,]\n")
    _write(f"{scratch}/stops", b"the and\n")
    _write(f"{scratch}/catalog", b"x.txt b.txt\nb.txt")
    catalog = read_catalog_file(spark, f"{scratch}/catalog")
    ranked = report_text_files(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/stops", [f"{scratch}/patterns"], catalog, k=2
    )
    assert sorted(map(tuple, ranked.collect()), key=lambda r: (r[0], r[2])) == [
        ("a.txt", None, 1, "river", 3), ("a.txt", None, 2, "stone", 2),
        ("b.txt", 1, 1, "stone", 2), ("b.txt", 1, 2, "river", 1),
    ]

    def written(folder):
        (path,) = glob.glob(f"{scratch}/out/{folder}/part-*")
        with open(path, "rb") as f:
            return f.read().decode()

    assert written("documents/doc=a.txt") == "a.txt:\t0\n1 river\t3\n2 stone\t2\n"
    assert written("documents/doc=b.txt") == "b.txt:\t0\n1 stone\t2\n2 river\t1\n"
    assert written("corpus") == "总计: \t0\n1 river\t4\n2 stone\t4\n"


def test_from_paths_alone_to_report_lines(spark, scratch):
    _write(f"{scratch}/in/a b.txt", b"river stone river\n")
    _write(f"{scratch}/in/b.txt", b"upon stone\n")
    _write(f"{scratch}/in/c.txt", b"on it\n")
    _write(f"{scratch}/stops", b"upon \nThe\n")
    _write(f"{scratch}/catalog", b"b\nc.txt\na b.txt\na b.txt\nlost.txt\n")
    lines = [("a b.txt", 0, "a b.txt:\t0"), ("a b.txt", 1, "1 river\t2"), ("a b.txt", 2, "2 stone\t1"), ("b.txt", 0, "b.txt:\t0"), ("b.txt", 1, "1 stone\t1")]
    for catalog, ordinals in ((f"{scratch}/catalog", {"a b.txt": 2}), (None, {})):
        found = text_folder_to_reports(spark, f"{scratch}/in", f"{scratch}/out{catalog is None}", f"{scratch}/stops", catalog_file=catalog)
        assert found.columns == ["doc", "ordinal", "line_no", "line"]
        assert sorted((r.doc, r.line_no, r.line) for r in found.collect()) == lines
        assert {r.doc: r.ordinal for r in found.collect() if r.ordinal is not None} == ordinals

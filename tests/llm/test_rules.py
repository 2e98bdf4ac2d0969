"""Line rules, licences and source mixing against plain versions."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lexicount.llm.licenses import CATALOG, SENTENCES, find_document_licenses, licenses_in
from lexicount.llm.line_quality import LineRules, judge_documents, measure
from lexicount.llm.mixing import inclusion, mix_documents, mixing_plan, repeat_documents, with_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_match_a_plain_version(spark, root, documents):
    rows = {r.doc_id: r for r in judge_documents(spark, root).collect()}
    for doc_id, text, *_ in documents:
        text, r = text or "", rows.pop(doc_id)
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert not rows


def test_failed_lines_are_removed():
    good = "The river rose after a week of rain.\nNobody in the village had seen it so high.\nThey carried sacks to the old mill before dawn."
    found = measure(f"Home | News | About | Contact\n{good}\nClick here to read more".encode(), LineRules())
    assert found["kept"] and found["cleaned"] == good and found["n_failed_lines"] == 2
    marked = measure(f"<td> <b> <tr>\n{good}".encode(), LineRules())
    assert marked["cleaned"] == good and marked["n_failed_lines"] == 1
    assert not measure(b"\n".join(b"Home%d | News | About | Contact" % i for i in range(9)), LineRules())["kept"]


def test_licenses_need_their_sentences_in_order(spark, write_tables):
    grant, notice = SENTENCES["mit-grant"].replace(", ", ",\n"), SENTENCES["mit-notice"]
    assert [x[0] for x in licenses_in(f"Some heading\n{grant}\n\n{notice}")] == ["MIT"]
    assert licenses_in(f"{notice}\n\n{grant}") == [] and licenses_in(None) == []
    texts = ["Un texto. Licensed under CC BY-NC 4.0.", "A licence is needed to fish here.", None, "x\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    root = write_tables([(i, t, "en", "a", 1) for i, t in enumerate(texts)])
    rows = sorted(find_document_licenses(spark, root).collect())
    assert [r.licenses for r in rows] == [["CC-BY-NC-4.0"], [], [], ["MIT", "Apache-2.0"]]
    assert texts[0][rows[0].found[0].start : rows[0].found[0].end] == "Licensed under CC BY-NC 4.0."


def test_short_notices_and_numbered_lists():
    notices = {
        "Licensed under the MIT License.": "MIT",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Released under the Apache License, Version 2.0.": "Apache-2.0",
        "Distributed under the Apache License.": "Apache-2.0",
        "Released under GPLv2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the GNU Lesser General Public License v2.1 or later.": "LGPL-2.1-or-later",
        "Licensed under AGPL-3.0+.": "AGPL-3.0-or-later",
        "Released under CC0 1.0 Universal.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        SENTENCES["gpl-only-2"]: "GPL-2.0-only",
        SENTENCES["mpl-grant"]: "MPL-2.0",
    }
    assert {n: [x[0] for x in licenses_in(f"Some text. {n} More text.")] for n in notices} == {n: [spdx] for n, spdx in notices.items()}
    grant, *entries = (SENTENCES[f"bsd-{x}"].replace("...", "the copyright holder") for x in ("grant", "source", "binary", "names"))
    for mark in ("{}. ", "{}) ", "({}) ", "* "):
        text = "\n".join([grant, *(mark.format(i) + x for i, x in enumerate(entries, 1))])
        assert [x[0] for x in licenses_in(text)] == ["BSD-3-Clause"]
    names = SENTENCES["bsd-names"].replace("...", "{}")
    for owner in ("the copyright holder", "Google Inc.", "the University of California, Berkeley"):
        assert [x[0] for x in licenses_in("\n\n".join([grant, *entries[:2], names.format(owner)]))] == ["BSD-3-Clause"]
    author = SENTENCES["bsd-author"].replace("...", "Jane Roe")
    assert [x[0] for x in licenses_in("\n\n".join([grant, *entries[:2], author]))] == ["BSD-3-Clause"]
    advertising = SENTENCES["bsd-advertising"].replace("...", "This product includes software developed by the Harbour Office.")
    assert [x[0] for x in licenses_in("\n\n".join([grant, *entries[:2], advertising, names.format("it")]))] == ["BSD-4-Clause"]
    old_isc = SENTENCES["isc-grant"].replace("and/or", "and")
    assert [x[0] for x in licenses_in(old_isc)] == ["ISC"]
    zlib = f"This software is provided 'as-is', without any express or implied warranty.\n\n{SENTENCES['zlib-grant']}\n\n1. {SENTENCES['zlib-origin']}"
    assert [x[0] for x in licenses_in(zlib)] == ["Zlib"]
    assert licenses_in("Released under the water. Licensed under the Harbour License.") == []
    more = CATALOG.extended(names={"LicenseRef-Harbour": ("Harbour License",)})
    assert [x[0] for x in licenses_in("Licensed under the Harbour License.", more)] == ["LicenseRef-Harbour"]
    more = CATALOG.extended({"boats": "Take these boats, and row."}, (("LicenseRef-Boats", ("boats",)),))
    assert [x[0] for x in licenses_in("Hello. Take these boats, and row.", more)] == ["LicenseRef-Boats"]


def test_mix_reaches_its_targets(spark, root, documents):
    rows = mix_documents(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_documents(spark, root).collect()))
    size = {d[0]: len(WORD.findall(d[1] or "")) for d in documents}
    sources = {d[0]: d[3] for d in documents}
    names = sorted({s for s in sources.values() if s is not None}) + [None]
    own = {s: sum(n for k, n in size.items() if sources[k] == s) for s in names}
    target, free = {}, dict(zip(names, (1, 2, 3, 1, 2), strict=True))
    while True:
        level = (sum(own.values()) - sum(target.values())) / sum(free.values())
        over = [s for s, w in free.items() if level * w > 3 * own[s]]
        if not over:
            break
        target |= {s: 3 * own[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
    target |= {s: level * w for s, w in free.items()}
    taken = Counter()
    for r in rows:
        source = sources[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], own[source]) and abs(r.target - target[source]) < 1e-6
        assert r.taken in {k * r.size for k in range(4)}
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 60 for s in names if s != "src3")
    # The very long text of src3 doesn't fit, but all others do.
    assert taken["src3"] == sum(n for k, n in size.items() if sources[k] == "src3" and n < 9000) < target["src3"]
    copies = Counter(r.doc_id for r in repeat_documents(spark.read.parquet(f"{root}/documents.parquet")).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in rows)


def test_documents_are_taken_as_often_as_their_probability_says(spark):
    rows = [(i, f"src{i % 3}", (20, 20, 20, 500, 4000)[i // 3 % 5]) for i in range(60_000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing_plan(sized)
    own = with_copies(sized, plan).join(plan.select("source", "whole", "share", "lean"), "source").withColumn("p", inclusion())
    groups = own.groupBy("source", "size").agg(F.avg("p").alias("p"), F.avg(F.col("copies") - F.col("whole")).alias("taken"), F.count("*").alias("n")).collect()
    assert len({round(g.p, 3) for g in groups if g.source == "src0"}) == 3
    for g in groups:
        assert abs(g.taken - g.p) <= 4 * (g.p * (1 - g.p) / g.n) ** 0.5 + 0.005
    for r in own.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 20


def test_a_long_document_does_not_end_the_mix(spark):
    rows = [(100 * s + i, f"src{s:02}", 500 if i == 0 else 10) for s in range(12) for i in range(60)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, target = Counter(), {}
    for r in with_copies(sized, mixing_plan(sized)).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)

"""SimHash groups and I-Match fingerprints against plain versions."""

import hashlib

import numpy as np
import xxhash

from lexicount.llm.components import connected_components
from lexicount.llm.fingerprints import fingerprint_documents
from lexicount.llm.simhash import close_groups, group_documents, keep_one_of_each


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest key that links of at most four bits lead to."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark, root, documents):
    prints = {d[0]: plain_simhash(d[1]) for d in documents}
    groups = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in group_documents(spark, root).collect()}
    assert got == {k: (f"{v:016x}", groups[k]) for k, v in prints.items()}
    kept = keep_one_of_each(spark.read.parquet(f"{root}/documents.parquet"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_trees_lose_no_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 9000).astype(np.uint64)
    near = base[:1500] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 1500)).astype(np.uint64))
    rows = [(int(x),) for x in np.unique(np.concatenate((base, near)).view(np.int64))]
    roots = {r.node: r.root for r in close_groups(spark.createDataFrame(rows, "fingerprint long")).collect()}
    for a, b in zip(base[:1500].view(np.int64).tolist(), near.view(np.int64).tolist(), strict=True):
        assert roots.get(a, a) == roots.get(b, b)


def test_batches_without_rows_for_a_shard(spark):
    prints = np.unique(np.random.default_rng(5).integers(0, 1 << 62, 9000))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        close = close_groups(spark.createDataFrame([(int(x),) for x in [*prints, prints[0] ^ 1]], "fingerprint long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {frozenset((r.node, r.root)) for r in close} == {frozenset((int(prints[0]), int(prints[0]) ^ 1))}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(1, 61)} | {101: 100}


def test_fingerprints_and_edited_copies(spark, root, documents):
    rows = {r.doc_id: r for r in fingerprint_documents(spark, root).collect()}
    assert len(rows) == len(documents)
    ordered = sorted((d[0], d[1] or "") for d in documents)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[doc_id].n_chars == len(text)
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[304].fingerprint == rows[7].fingerprint
    own = [r for r in rows.values() if r.n_chars > 100]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())
    assert sum(r.near_edited for r in own) > 2 * sum(r.near_next for r in own)

"""Vector codes against plain k-means with whole numbers."""

import math
import random
from hashlib import sha256

import numpy as np

from lexicount.llm import vector_codes
from lexicount.llm.vector_codes import compress_embeddings, compress_vectors, hilbert_order, nearest, shortlists

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    assign = lambda: [[min((far(cut(v, p), e), i) for i, e in enumerate(book)) for p, book in enumerate(books)] for _, v, _ in kept]
    for _ in range(rounds):
        found = assign()
        for p, book in enumerate(books):
            for i in range(len(book)):
                own = [cut(v, p) for (_, v, _), f in zip(kept, found, strict=True) if f[p][1] == i]
                if own:
                    book[i] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    found, errors = assign(), {}
    for (_, _, label), f in zip(kept, found, strict=True):
        errors[label] = errors.get(label, 0) + sum(e for e, _ in f)
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for _, c in f), sum(e for e, _ in f), errors[label], digest) for (i, _, label), f in zip(kept, found, strict=True)]


def made_up_vectors(n, dims=16):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 9]], i % 9 if i % 7 else None) for i in range(n)]
    same = rows[3][1]
    odd = [None, [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), same, same, [0.0] * dims, [-0.5] * dims]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(-5, None, 2), (None, same, 2)]


def test_codes_match_plain_k_means(spark, tmp_path):
    rows = made_up_vectors(700)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(repr, map(tuple, compress_embeddings(spark, str(tmp_path)).collect()))) == sorted(map(repr, plain_codes(rows)))
    coded, _ = compress_vectors(spark.createDataFrame(rows, VECTORS).coalesce(1), chunk=300)
    assert sorted(repr((r.vec_id, r.code, r.error)) for r in coded.collect()) == sorted(repr(r[:3]) for r in plain_codes(rows))


def test_few_or_no_vectors(spark):
    rows = made_up_vectors(5)[:5]
    coded, codebooks = compress_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [r[:3] for r in plain_codes(rows)] and codebooks.shape == (8, 5, 2)
    for nothing in ([], [(1, None, None)], [(1, [], 1)]):
        coded, codebooks = compress_vectors(spark.createDataFrame(nothing, VECTORS).withColumn("code", vector_codes.F.lit(1)))
        assert coded.count() == (nothing == [(1, [], 1)]) and codebooks.size == 0


def test_shortlists_keep_every_nearest_entry():
    rng = np.random.default_rng(2)
    for spread in (1, 30, 3000):
        points, entries = rng.integers(-spread, spread, (400, 4)), rng.integers(-3000, 3000, (16, 4))
        listed = shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        assert listed[nearest(points, entries)[0]].all() and (spread > 1 or listed.sum() < 4)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 2), axis=-1).reshape(-1, 2) * 4369
    steps = abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert set(steps) == {4369}
    assert len(hilbert_order(np.zeros((5, 70), dtype=np.int64))) == 5

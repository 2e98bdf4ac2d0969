"""Token files and packing against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexicount.llm.huffman_tokens import Code, code_lengths, encode_documents, read_token_files, token_ids, write_token_files
from lexicount.llm.packing import make_plan, pack_documents
from lexicount.llm.token_ids import TextEncoder


def ids_of(documents, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return {d[0]: np.array([*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, end], dtype="<u4") for d in documents}


def test_files_give_back_every_id(spark, root, documents):
    rows = {r.doc_id: r for r in encode_documents(spark, root).collect()}
    start = 0
    for doc_id, ids in sorted(ids_of(documents, "byte_bpe_50k.json", 2).items()):
        r = rows.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not rows


def test_many_files_keep_the_order(spark, root, documents, tmp_path):
    name = "byte_bpe_50k.json"
    tokens = token_ids(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], name)).persist()
    write_token_files(tokens, f"{tmp_path}/files", ids_per_file=2000)
    assert len(list(tmp_path.glob("files/documents/part-*.parquet"))) > 10
    start, rows = 0, {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/files").collect()}
    for doc_id, ids in sorted(ids_of(documents, name, 2).items()):
        assert (rows[doc_id].start, bytes(rows[doc_id].ids)) == (start, ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder = Tokenizer.from_file(path), TextEncoder(path, name.startswith("byte"))
    tokenizer.encode_special_tokens = True
    texts = ["İstanbul ΟΔΟΣ, straße ＡＢＣ ǅ ñ n\u0303 café don't we'll 12ab a.b ...", "Ab. Cd!!\nEf: \ngh", "x.\n\ny", "<|endoftext|> <|endoftext|>.", ".a ., ,", "", " a", "a ", "ŉ ﬁ ß ẞ, ª º ʰ", "한국어 あ! เกม 🙂,", "a\tb\xa0c", "\x01 a \x01"]
    for text in texts * 2:
        assert np.frombuffer(next(encoder.encode([text])), dtype=encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("symbols", [1, 2, 3, 700])
def test_code_round_trip(symbols):
    rng = np.random.default_rng(symbols)
    ids = np.minimum(rng.geometric(0.02, 5000) - 1, symbols - 1).astype("<u4") * 3
    seen, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5**lengths).sum() <= 1
    code, sizes = Code(seen, lengths), np.array([0, 1, 3000, 256, 1743])
    assert (code.decode(*code.encode(ids, sizes), sizes) == ids).all()


def test_unlimited_lengths_are_those_of_huffman():
    assert sorted(code_lengths(np.array([1, 1, 2, 4, 8])).tolist()) == [1, 2, 3, 4, 4]
    assert sorted(code_lengths(np.array([1, 1, 2, 4, 8]), 3).tolist()) == [1, 3, 3, 3, 3]


def test_packing_places_every_id_once(spark, root, documents):
    rows, ids = pack_documents(spark, root).collect(), ids_of(documents, "word_bpe_49k.json", 1)
    for r in rows:
        own = ids[r.doc_id]
        assert (r.doc_tokens, r.ids_crc32) == (len(own), zlib.crc32(own[r.start : r.start + r.length].tobytes()))
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        end = {}
        for r in sorted(rows, key=lambda r: (r[key], r[at])):
            assert r[at] == end.get(r[key], 0)
            end[r[key]] = r[at] + r.length
        if key == "doc_id":
            assert end == {k: len(v) for k, v in ids.items()}
        else:
            assert max(end.values()) <= 2048
            assert len(end) <= sum(map(len, ids.values())) / 2048 * 1.02 + 1


def test_plan_uses_no_more_pieces_than_there_are():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 257, 20_000), np.full(500, 140), np.array([256]), np.array([], dtype=int)):
        counts = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True))
        plan = make_plan(counts, 256)
        assert all(plan.begins[s][-1] <= n for s, n in counts.items())
        assert sum(s * int(plan.begins[s][-1]) for s in counts) >= 0.98 * 256 * plan.sequences

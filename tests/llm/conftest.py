"""A small made-up corpus with odd rows, written as the tables that the operators read."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er on ing ed the wh sh".split(), "es": "ción ado que os ar la ña llo".split()}
INSULTS = ("scum", "worthless", "trash")


def made_up_text(rng, lang, n_words, insults=0):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3)))) for _ in range(n_words)]
    for _ in range(insults):
        words[rng.randrange(n_words)] = rng.choice(INSULTS)
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(words)).strip()


def make_documents():
    rng, rows = random.Random(4), []
    for i in range(240):
        lang = "es" if i % 4 == 3 else "en"
        text = made_up_text(rng, lang, rng.randrange(12, 120), insults=6 if i % 6 == 0 else 0)
        rows.append((i, text, lang, f"src{i % 4}" if i % 3 else "src0", len(text)))
    copy = rows[7]
    odd = [
        (300, None, "en", "src1", 5),
        (301, "", None, None, None),
        (302, " \n\t ", "en", "src1", 4),
        (303, "1234 !!! ???", "en", "src2", 12),
        (304, copy[1], "en", "src2", copy[4]),
        (305, copy[1] + " ending", "en", None, None),
        (306, made_up_text(rng, "en", 9000), "en", "src3", None),
        (307, "a  b \x01 c d <|endoftext|> 🙂", "es", "src3", None),
        (308, "word", "en", "src3", 4),
    ]
    return rows + odd


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    def write(documents):
        root = str(tmp_path_factory.mktemp("tables"))
        spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{root}/documents.parquet")
        labels = [(d[0], 1, int(any(w in (d[1] or "") for w in INSULTS))) for d in documents if d[0] is not None and d[0] < 300]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        return root

    return write


@pytest.fixture(scope="session")
def documents():
    return make_documents()


@pytest.fixture(scope="session")
def root(write_tables, documents):
    return write_tables(documents)

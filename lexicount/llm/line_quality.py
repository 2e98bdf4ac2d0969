"""Line-first quality rules.

Every line is judged on its own: by its punctuation, by the look of a
navigation bar, and by boilerplate phrases. Lines that fail are taken out. A
document that loses too much of its text that way is rejected as a whole; the
others are kept with their good lines.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents, text_function

SYMBOLS = b"#*$%&|<>"
# Separators between the entries of menus and breadcrumb trails.
SEPARATORS = frozenset(x.encode() for x in ("|", ">", ">>", "»", "›", "•", "·", "::"))
# Phrases of page furniture, lower case.
BOILERPLATE = re.compile(
    rb"lorem ipsum|enable javascript|javascript is disabled|use of cookies|uses cookies|cookie policy|privacy policy"
    rb"|terms of (?:use|service)|all rights reserved|click here|read more|sign up|log in|subscribe to our|share this"
    rb"|back to top|skip to (?:main )?content"
)
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of a line's words, ``most_lost`` is of a text's word characters."""

    most_marked: float = 0.3
    most_separators: float = 0.2
    boilerplate_words: int = 20
    most_lost: float = 0.5


def failed_rule(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """The rule that a line fails: "navigation", "punctuation", "boilerplate" or none."""
    if any(s in line for s in SEPARATORS) and sum(w in SEPARATORS for w in words) > rules.most_separators * len(words):
        return "navigation"
    if line.count(b"!!") + line.count(b"??") + sum(map(line.count, SYMBOLS)) > rules.most_marked * len(words):
        marked = sum(w.endswith((b"!!", b"??")) or w[-1] in SYMBOLS for w in words)
        if marked > rules.most_marked * len(words):
            return "punctuation"
    if len(words) <= rules.boilerplate_words and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def measure(text: bytes | None, rules: LineRules) -> dict:
    """What the rules find in one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    out = {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode("utf-8", "replace")),
        "n_symbols": sum(text.count(bytes([s])) for s in SYMBOLS),
        "n_dup_lines": 0,
        "n_repeat_words": repeated_words(words),
        "n_failed_lines": 0,
    }
    seen, good, lost = set(), [], 0
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            out["n_dup_lines"] += line in seen
            seen.add(line)
            if failed_rule(line, own, rules):
                out["n_failed_lines"] += 1
                lost += sum(map(len, own))
                continue
        good.append(line)
    out["lost_share"] = lost / max(1, sum(map(len, words)))
    out["base_failed"] = len(words) < LEAST_WORDS or 100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * len(words)
    out["kept"] = not out["base_failed"] and out["lost_share"] <= rules.most_lost
    out["cleaned"] = b"\n".join(good).decode("utf-8", "replace") if out["kept"] else None
    return out


FIELDS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_failed_lines": "bigint",
    "lost_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def line_quality(text: Column, rules: LineRules = LineRules(), with_text: bool = True) -> Column:
    """A struct of the measures, the verdict ``kept`` and, if asked for, ``cleaned``.

    ``cleaned`` is the text without its failed lines, null for a rejected text.
    """
    fields = FIELDS | ({"cleaned": "string"} if with_text else {})

    def measure_all(texts: list[bytes | None]) -> pa.Array:
        found = [measure(t, rules) for t in texts]
        kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], kinds[v]) for k, v in fields.items()], list(fields))

    return text_function(measure_all, "struct<" + ", ".join(f"{k}: {v}" for k, v in fields.items()) + ">")(text)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document, one row per input row."""
    docs = read_documents(spark, root, "doc_id", "text")
    return docs.select("doc_id", line_quality(F.col("text"), with_text=False).alias("found")).select("doc_id", "found.*")

"""Cleaning edge cases on hand-written lines."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import counts_of
from lexicount.functions.text import clean, distinct_patterns, plan_patterns, scrub, split_tokens, token_plan, tokens

CASES = [
    (["River RIVER river"], {}, {"river": 3}),
    (["moon-lit sailor's o'er"], {}, {"lit": 1, "moon": 1, "sailor": 1}),
    (["abc123def 2024 x9y"], {}, {"abc": 1, "def": 1}),
    (["The fox AND an ox"], {}, {"fox": 1}),
    (["Fox fox"], {"stop_words": ["Fox"]}, {"fox": 2}),
    (["myself"], {"stop_words": ['myse"']}, {"myself": 1}),
    (["Foobar foobar"], {"patterns": ["foo"]}, {"bar": 1, "foobar": 1}),
    (["Foobar foobar"], {"patterns": ["foo"], "case_sensitive": False}, {"bar": 2}),
    (["moon-lit sea, sea"], {"patterns": []}, {"moon-lit": 1, "sea": 1, "sea,": 1}),
    (["tag oak", "tag elm tag"], {"patterns": ["^tag"]}, {"elm": 1, "oak": 1, "tag": 1}),
    (["xxxabcyyy"], {"patterns": ["ab", "bc"]}, {"cyyy": 1, "xxx": 1}),
    (["xxxabcyyy"], {"patterns": ["bc", "ab"]}, {"xxxa": 1, "yyy": 1}),
    (["oak\x0belm ash\xa0fir yew\x0cbay"], {}, {"oak\x0belm": 1, "ash\xa0fir": 1, "bay": 1, "yew": 1}),
    (["ÉTÉ Straße it’s"], {}, {"été": 1, "straße": 1, "it’s": 1}),
    (["İs"], {}, {}),
    (["😀a"], {}, {}),
    ([""], {}, {}),
    ([None], {}, {}),
    (["ΟΔΟΣ"], {}, {"οδος": 1}),
]


@pytest.mark.parametrize("texts,opts,expected", CASES)
def test_cleaning_cases(spark, texts, opts, expected):
    assert counts_of(spark, texts, **opts) == expected


def test_distinct_patterns_keeps_first_and_drops_empty():
    assert distinct_patterns(["'", "a", "", "'", None, "b"]) == ["'", "a", "b"]


def test_plan_merges_only_consecutive_single_characters():
    planned = plan_patterns([r"\.", ",", "--", "-", "'", "’", "ACT", r"\?"])
    assert planned == [r"[\.\,]", "--", r"[\-\'’]", "ACT", r"\?"]


def test_plan_keeps_metacharacters_apart():
    assert plan_patterns([".", "a"]) == [".", "a"]


ALPHABET = st.sampled_from(list("ab.,;-'’ \t\\[]^$AC T1x"))
PATTERNS = st.lists(st.sampled_from([r"\.", ",", ";", "-", "--", "'", "’", "ACT", r"\\", r"\[", "a", "x"]), max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=5), PATTERNS)
def test_merged_patterns_equal_one_by_one(spark, texts, patterns):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    one_by_one = F.col("line")
    for p in distinct_patterns(patterns):
        one_by_one = F.regexp_replace(one_by_one, p, " ")
    rows = df.select(scrub("line", patterns).alias("a"), one_by_one.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


TOKEN_ALPHABET = st.sampled_from(list("abcT.,;-'’ \t\\[]^AC1x9S"))
TOKEN_PATTERNS = st.lists(
    st.sampled_from([
        r"\.", ",", ";", "-", "--", "'", "’", "ACT", "CT", "TA", "SCENE", r"\\", r"\[", "a", "x",
        r"\p{Punct}", "a-b", "ab", "bc", "^tag", "a b", " {2}", "a.c", r"\s+", "[ab]", r"T\b", "9",
    ]),
    max_size=8,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(TOKEN_ALPHABET, max_size=24), min_size=1, max_size=5), TOKEN_PATTERNS)
def test_token_plan_gives_the_tokens_of_one_by_one(spark, texts, patterns):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    one_by_one = F.col("line")
    for p in distinct_patterns(patterns):
        one_by_one = F.regexp_replace(one_by_one, p, " ")
    one_by_one = F.regexp_replace(one_by_one, "[0-9]+", " ")
    rows = df.select(
        split_tokens(clean("line", patterns)).alias("a"), split_tokens(one_by_one).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] for r in rows), (patterns, token_plan(patterns))


def test_token_plan_on_the_usual_punctuation_list():
    patterns = [r"\.", ",", "--", "-", "'", "ACT", "SCENE"]
    assert token_plan(patterns) == ["ACT|SCENE", r"[\'\,\-\.0123456789]+"]


def test_token_plan_keeps_regexes_in_place():
    assert token_plan(["-", "a b", "x"]) == [r"[\-]", "a b", "[0123456789x]+"]


def test_tokens_split_in_one_pass_equal_patterns_one_by_one(spark):
    lines = ["ab|bc abc", "xACTySCENEz ACTSCENE", "  a-1b\t«c»  ", "\\d]x^y\u00a0z", "", None, "aaa aaaaa", "12"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for patterns in ((), ("ACT", "SCENE"), ("bc|ab",), ("ab", "bc", "-"), ("-", "\\\\", "]", "\\^", "«", "»", "ACT"), (r"\p{Punct}", "aa"), ("a b", "x")):
        one_by_one = F.col("line")
        for p in [*patterns, "[0-9]+"]:
            one_by_one = F.regexp_replace(one_by_one, p, " ")
        for row in df.select("line", tokens("line", patterns).alias("a"), split_tokens(one_by_one).alias("b")).collect():
            assert row.a == row.b, (patterns, row.line)

"""Column expressions for cleaning and splitting text.

All of these are built-in Spark expressions, evaluated inside whole-stage
code generation.  Regular expressions use the Java dialect, since Spark's
``regexp_replace`` and ``split`` compile them with ``java.util.regex``.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, LF, CR and form feed.  Other white space
# (vertical tab, no-break space) stays inside tokens.
TOKEN_DELIMITERS = r"[ \t\n\r\f]+"

# Runs of ASCII digits become one space after the skip patterns.
DIGIT_RUN = r"[0-9]+"

# The 32 ASCII punctuation characters, as one Java character class.  This is
# the default skip pattern when no pattern list is given.
ASCII_PUNCTUATION_CLASS = r"\p{Punct}"

# Characters that are regex syntax when they stand alone in a pattern.
_REGEX_META = set(".^$|?*+()[]{}\\")


def doc_name(path: Column | str) -> Column:
    """The part of a path after its last '/', exactly as written."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """The part of a path before its last '/', or '' when it has none."""
    p = _col(path)
    return F.substring(p, F.lit(1), F.length(p) - F.length(doc_name(p)) - F.lit(1))


def fold_case(text: Column | str) -> Column:
    """Unicode lowercase, independent of the JVM locale (full mappings)."""
    return F.lower(_col(text))


def distinct_patterns(patterns: Iterable[str]) -> list[str]:
    """Skip patterns in the caller's order, empty ones dropped, repeats kept once."""
    seen: set[str] = set()
    out: list[str] = []
    for p in patterns:
        if p is None or p == "" or p in seen:
            continue
        seen.add(p)
        out.append(p)
    return out


def _literal_char(pattern: str) -> str | None:
    """The character a pattern matches if it is one literal character, else None."""
    if len(pattern) == 1 and pattern not in _REGEX_META and pattern != " ":
        return pattern
    if len(pattern) == 2 and pattern[0] == "\\" and not pattern[1].isalnum() and pattern[1] != " ":
        return pattern[1]
    return None


def _class_member(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch
    return ch


def plan_patterns(patterns: Iterable[str]) -> list[str]:
    return [regex for regex, _ in _planned(patterns)]


def _planned(patterns: Iterable[str]) -> list[tuple[str, bool]]:
    """Turn an ordered pattern list into the regexes actually evaluated.

    Replacing single literal characters one after another with a space gives
    the same text as replacing all of them at once, because the space they
    leave is none of them.  So each maximal run of consecutive one-character
    patterns becomes one character class; every other pattern keeps its place
    in the order, so overlapping patterns behave exactly as listed.
    """
    # Each entry: (regex, True if it matches exactly one character).
    out: list[tuple[str, bool]] = []
    run: list[tuple[str, str]] = []  # (pattern, the character it matches)

    def flush() -> None:
        if len(run) == 1:
            out.append((run[0][0], True))
        elif run:
            out.append(("[" + "".join(_class_member(c) for _, c in run) + "]", True))
        run.clear()

    for p in distinct_patterns(patterns):
        ch = _literal_char(p)
        if ch is None:
            flush()
            out.append((p, p == ASCII_PUNCTUATION_CLASS))
        else:
            run.append((p, ch))
    flush()
    return out


def scrub(text: Column | str, patterns: Iterable[str]) -> Column:
    """Replace every match of each pattern with one space, in order."""
    col = _col(text)
    for p in plan_patterns(patterns):
        col = F.regexp_replace(col, p, " ")
    return col


def strip_digits(text: Column | str) -> Column:
    """Replace each maximal run of ASCII digits with one space."""
    return F.regexp_replace(_col(text), DIGIT_RUN, " ")


def split_tokens(text: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Array of the non-empty tokens between delimiter runs."""
    return F.filter(F.split(_col(text), delimiters), lambda t: t != "")


# The characters \p{Punct} matches in Java: the 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

DIGITS = "0123456789"


def _literal_string(pattern: str) -> bool:
    """True if a pattern of two or more characters matches only itself."""
    return len(pattern) >= 2 and not any(c in _REGEX_META or c.isspace() for c in pattern)


def _overlap(a: str, b: str) -> bool:
    """True if occurrences of a and b can overlap in some text."""
    if a in b or b in a:
        return True
    return any(a.endswith(b[:i]) or b.endswith(a[:i]) for i in range(1, min(len(a), len(b))))


def _char_class(chars: set[str], runs: bool) -> str:
    body = "[" + "".join(_class_member(c) for c in sorted(chars)) + "]"
    return body + "+" if runs else body


def token_plan(patterns: Iterable[str]) -> list[str]:
    """The regexes that give the same tokens as the patterns and then the digit step.

    Each pattern and the digit step replace matches with a space, and tokens
    only see where the spaces are, not how many there are.  Three rewrites
    keep the tokens the same:

    - A literal (a pattern matching only itself) is dropped when a later
      one-character pattern replaces all of its characters and nothing in
      between could see the difference; no general regex may follow it, as
      one might match the runs of spaces it would leave.
    - A one-character pattern moves past a literal that contains none of its
      characters: neither can create or destroy a match of the other.  So
      such patterns gather at the end, with the digit step, in one class.
    - Neighbouring literals whose occurrences can never overlap become one
      alternation.

    General regexes keep their place; nothing moves past them.
    """
    steps: list[tuple[str, object]] = []
    for regex, single in _planned(patterns):
        if single:
            if regex == ASCII_PUNCTUATION_CLASS:
                chars = set(ASCII_PUNCTUATION)
            elif regex.startswith("["):
                chars = set(_class_chars(regex))
            else:
                chars = {_literal_char(regex)}
            steps.append(("chars", chars))
        elif _literal_string(regex):
            steps.append(("literal", regex))
        else:
            steps.append(("regex", regex))
    steps.append(("chars", set(DIGITS)))

    def redundant(i: int) -> bool:
        letters = set(steps[i][1])
        if any(kind == "regex" for kind, _ in steps[i + 1:]):
            return False
        for kind, value in steps[i + 1:]:
            if kind == "chars" and letters <= value:
                return True
            if kind == "literal" and letters & set(value):
                return False
        return False

    kept = [s for i, s in enumerate(steps) if not (s[0] == "literal" and redundant(i))]

    out: list[list[str] | str] = []
    pending: set[str] = set()
    for kind, value in kept:
        if kind == "chars":
            pending |= value
            continue
        if kind == "literal" and not (pending & set(value)):
            last = out[-1] if out else None
            if isinstance(last, list) and not any(_overlap(value, other) for other in last):
                last.append(value)
            else:
                out.append([value])
            continue
        if pending:
            # One space per character, as the patterns give: a later regex
            # may match runs of spaces.
            out.append(_char_class(pending, runs=False))
            pending = set()
        out.append([value] if kind == "literal" else value)
    out.append(_char_class(pending, runs=True))
    return ["|".join(step) if isinstance(step, list) else step for step in out]


def _class_chars(regex: str) -> list[str]:
    """The characters of a class built by ``_planned`` from one-character patterns."""
    body, chars, i = regex[1:-1], [], 0
    while i < len(body):
        if body[i] == "\\":
            i += 1
        chars.append(body[i])
        i += 1
    return chars


def clean(text: Column | str, patterns: Iterable[str], case_sensitive: bool = True) -> Column:
    """Optional case folding, then skip patterns, then digit runs, for tokenizing.

    Runs the regexes of ``token_plan``: the tokens are the same as with each
    pattern and the digit step applied one by one, with fewer passes over the
    text.  Use ``scrub`` and ``strip_digits`` where the cleaned text itself is
    the result.
    """
    col = _col(text)
    if not case_sensitive:
        col = fold_case(col)
    for regex in token_plan(patterns):
        col = F.regexp_replace(col, regex, " ")
    return col


def _replace_matches(text: Column, regex: str) -> Column:
    """``regexp_replace`` by a space, without a regex for words that cannot overlap: plain search is several times faster."""
    literals = regex.split("|")
    if not all(map(_literal_string, literals)) or any(_overlap(a, b) for a, b in combinations(literals, 2)):
        return F.regexp_replace(text, regex, " ")
    for literal in literals:
        text = F.replace(text, F.lit(literal), F.lit(" "))
    return text


def tokens(text: Column | str, patterns: Iterable[str], case_sensitive: bool = True) -> Column:
    """The tokens of ``clean``'s text, in order.

    The last regex of ``token_plan`` is a class of characters that become
    spaces, so the text is split at them directly, in one pass instead of two.
    """
    col = _col(text)
    if not case_sensitive:
        col = fold_case(col)
    *steps, last = token_plan(patterns)
    for regex in steps:
        col = _replace_matches(col, regex)
    return split_tokens(col, TOKEN_DELIMITERS.replace("[", last.removesuffix("]+"), 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

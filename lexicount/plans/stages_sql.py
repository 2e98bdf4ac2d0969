"""DuckDB statements stating what the single-step jobs return."""

from __future__ import annotations

from lexicount.plans.rankings_sql import kept_words_cte, unicode_lower

_STEPS = kept_words_cte()

FOLD_CASE_LINES_SQL = _STEPS + f"SELECT line_id, {unicode_lower('line')} AS line FROM lines"

SCRUB_PATTERN_LINES_SQL = _STEPS + (
    "SELECT l.line_id, s.line FROM lines l LEFT JOIN "
    "(SELECT line_id, line FROM scrubbed WHERE step = (SELECT count(*) FROM pats)) s "
    "USING (line_id)"
)

STRIP_DIGIT_LINES_SQL = _STEPS + (
    "SELECT l.line_id, c.clean AS line FROM lines l LEFT JOIN cleaned c USING (line_id)"
)

TOKENIZE_LINES_SQL = _STEPS + "SELECT line_id, pos::BIGINT AS pos, token FROM tokens"

FILTER_SHORT_TOKENS_SQL = _STEPS + (
    "SELECT line_id, pos::BIGINT AS pos, token FROM tokens WHERE length(token) >= 3"
)

NORMALIZE_TOKENS_SQL = _STEPS + "SELECT line_id, pos::BIGINT AS pos, word FROM normalized"

REMOVE_STOP_WORD_TOKENS_SQL = _STEPS + "SELECT line_id, pos::BIGINT AS pos, doc, word FROM kept"

STOP_WORD_HITS_SQL = _STEPS + (
    "SELECT s.word, count(n.word)::BIGINT AS hits FROM (SELECT DISTINCT word FROM stop_words) s "
    "LEFT JOIN normalized n ON n.word = s.word GROUP BY s.word"
)

TOKEN_FILTER_SUMMARY_SQL = _STEPS + """,
flags AS (
  SELECT t.doc, length(t.token) < 3 AS short,
         length(t.token) >= 3 AND """ + unicode_lower("t.token") + """ IN (SELECT word FROM stop_words) AS stopped
  FROM tokens t),
agg AS (SELECT doc, count(*) AS tokens, count(*) FILTER (WHERE short) AS short,
               count(*) FILTER (WHERE stopped) AS stopped FROM flags GROUP BY doc)
SELECT d.doc, coalesce(a.tokens, 0)::BIGINT AS tokens, coalesce(a.short, 0)::BIGINT AS short,
       coalesce(a.stopped, 0)::BIGINT AS stopped,
       (coalesce(a.tokens, 0) - coalesce(a.short, 0) - coalesce(a.stopped, 0))::BIGINT AS kept
FROM (SELECT DISTINCT doc FROM lines) d LEFT JOIN agg a USING (doc)
"""

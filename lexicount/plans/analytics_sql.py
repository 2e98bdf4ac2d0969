"""DuckDB statements stating what the exact statistics jobs return."""

from __future__ import annotations

from lexicount.plans.rankings_sql import kept_words_cte

TOP_BIGRAMS_CORPUS_SQL = kept_words_cte(
    extra=", seq AS (SELECT word AS first, lead(word) OVER (PARTITION BY line_id ORDER BY pos) "
    "AS second FROM kept)"
) + (
    "SELECT row_number() OVER (ORDER BY count(*) DESC, first, second)::BIGINT AS rank, "
    "first, second, count(*)::BIGINT AS cnt FROM seq WHERE second IS NOT NULL "
    "GROUP BY first, second QUALIFY rank <= 100"
)

WORD_COOCCURRENCE_IN_LINES_SQL = kept_words_cte(
    extra=", lw AS (SELECT DISTINCT line_id, word FROM kept)"
) + (
    "SELECT row_number() OVER (ORDER BY count(*) DESC, a.word, b.word)::BIGINT AS rank, "
    "a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS lines "
    "FROM lw a JOIN lw b ON a.line_id = b.line_id AND a.word < b.word "
    "GROUP BY a.word, b.word QUALIFY rank <= 100"
)

ZIPF_EXPONENT_PER_DOCUMENT_SQL = kept_words_cte(
    extra=", r AS (SELECT doc, ln(row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word)) "
    "AS x, ln(cnt) AS y FROM counts)"
) + (
    "SELECT doc, count(*)::BIGINT AS n_words, -regr_slope(y, x) AS exponent FROM r "
    "GROUP BY doc HAVING count(*) >= 2"
)

TFIDF_KEYWORDS_PER_DOCUMENT_SQL = kept_words_cte(
    extra=", dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word), "
    "d AS (SELECT count(*) AS n FROM (SELECT doc FROM counts GROUP BY doc)), "
    "scored AS (SELECT c.doc, c.word, c.cnt, c.cnt * ln(d.n / dfs.df) AS score "
    "FROM counts c JOIN dfs USING (word), d)"
) + (
    "SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 9) DESC, cnt DESC, "
    "word)::BIGINT AS rank, word, cnt, score FROM scored QUALIFY rank <= 10"
)

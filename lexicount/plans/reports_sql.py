"""DuckDB statements stating what the text-output jobs return."""

from __future__ import annotations

from lexicount.plans.rankings_sql import FREQUENCY_TABLE_SQL, kept_words_cte

BUILD_FREQUENCY_TABLE_SQL = FREQUENCY_TABLE_SQL

WRITE_DOCUMENT_REPORTS_SQL = kept_words_cte(
    extra=", ranked AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word)"
    "::BIGINT AS rank, word, cnt FROM counts QUALIFY rank <= 100)"
) + """
SELECT doc, 0::BIGINT AS line_no, doc || ':' || chr(9) || '0' AS line FROM ranked WHERE rank = 1
UNION ALL
SELECT doc, rank AS line_no, rank || ' ' || word || chr(9) || cnt AS line FROM ranked
"""

WRITE_CORPUS_REPORT_SQL = kept_words_cte(
    extra=", corpus AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word), "
    "ranked AS (SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt "
    "FROM corpus QUALIFY rank <= 100)"
) + """
SELECT 0::BIGINT AS line_no, '总计: ' || chr(9) || '0' AS line
UNION ALL
SELECT rank AS line_no, rank || ' ' || word || chr(9) || cnt AS line FROM ranked
"""

"""DuckDB statements stating what the shared-table jobs return."""

from __future__ import annotations

from lexicount.plans.rankings_sql import unicode_lower

_STOPS = "('the','and','for','with','that','was','are','from')"


def _words(table: str, key: str) -> str:
    return f"""
WITH toks AS (
  SELECT {key} AS k, unnest(list_filter(regexp_split_to_array(
           regexp_replace(text, '[[:punct:]0-9]', ' ', 'g'), '[ \\t\\n\\r\\f]+'),
           lambda t: t <> '')) AS token
  FROM {table} WHERE text IS NOT NULL),
kept AS (SELECT k, {unicode_lower('token')} AS word FROM toks
         WHERE length(token) >= 3 AND {unicode_lower('token')} NOT IN {_STOPS}),
counts AS (SELECT k, word, count(*)::BIGINT AS cnt FROM kept GROUP BY k, word)
"""


def _top(table: str, key: str, out: str) -> str:
    return _words(table, key) + (
        f"SELECT k AS {out}, row_number() OVER (PARTITION BY k ORDER BY cnt DESC, word)::BIGINT "
        f"AS rank, word, cnt FROM counts WHERE k IS NOT NULL QUALIFY rank <= 100"
    )


TOP_WORDS_PER_SOURCE_SQL = _top("documents", "source", "doc")
TOP_WORDS_PER_LANGUAGE_SQL = _top("documents", "lang", "lang")
TOP_WORDS_PER_CONVERSATION_ROLE_SQL = _top("conversations", "role", "role")

TOP_WORDS_CORPUS_DOCUMENTS_SQL = _words("documents", "1") + (
    "SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt "
    "FROM (SELECT word, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word) QUALIFY rank <= 100"
)

KEPT_TOKENS_PER_SOURCE_SQL = _words("documents", "source") + """
SELECT d.source, d.documents, coalesce(c.n, 0)::BIGINT AS kept_tokens
FROM (SELECT source, count(*)::BIGINT AS documents FROM documents
      WHERE source IS NOT NULL GROUP BY source) d
LEFT JOIN (SELECT k, sum(cnt) AS n FROM counts GROUP BY k) c ON c.k = d.source
"""

SPLIT_DOCUMENT_LINES_SQL = """
WITH pieces AS (
  SELECT doc_id, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS p FROM documents
  WHERE text IS NOT NULL AND text <> ''),
trimmed AS (
  SELECT doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM pieces)
SELECT doc_id, unnest(generate_series(1, len(p)))::BIGINT AS line_no, unnest(p) AS line
FROM trimmed
"""

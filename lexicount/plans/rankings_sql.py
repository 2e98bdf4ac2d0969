"""DuckDB statements that state what the ranking jobs return.

They run over the same Parquet tables registered as views under their
table names, and the tests compare each job with its statement.  DuckDB's
``lower`` uses simple case mappings, while the jobs use full Unicode
mappings; ``unicode_lower`` adds the two cases where they differ (dotted
capital I and final sigma).
"""

from __future__ import annotations


def unicode_lower(expr: str) -> str:
    """DuckDB expression for full-mapping Unicode lowercase of ``expr``."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final_sigma = rf"regexp_replace({dotted}, '(\pL\pM*)Σ(\pM*)($|[^\pL\pM])', '\1ς\2\3', 'g')"
    return f"lower({final_sigma})"


def kept_words_cte(fold: bool = False, patterns: bool = True, extra: str = "") -> str:
    """CTEs ending in ``kept(line_id, doc, file_path, line_no, written_at, arrived_at, pos, token, word)``."""
    source_line = unicode_lower("line") if fold else "line"
    pats = (
        "SELECT pattern, row_number() OVER (ORDER BY first_seq) AS step FROM "
        "(SELECT pattern, min(seq) AS first_seq FROM skip_patterns "
        "WHERE pattern <> '' GROUP BY pattern)"
        if patterns
        else "SELECT ''::VARCHAR AS pattern, 0::BIGINT AS step WHERE false"
    )
    return f"""
WITH RECURSIVE
pats AS ({pats}),
lines AS (
  SELECT line_id, any_value(file_path) AS file_path, any_value(line_no) AS line_no,
         any_value(line) AS line, any_value(written_at) AS written_at,
         any_value(arrived_at) AS arrived_at,
         regexp_replace(any_value(file_path), '^.*/', '') AS doc
  FROM text_lines GROUP BY line_id),
scrubbed(line_id, step, line) AS (
  SELECT line_id, 0::BIGINT, {source_line} FROM lines WHERE line IS NOT NULL
  UNION ALL
  SELECT s.line_id, s.step + 1, regexp_replace(s.line, p.pattern, ' ', 'g')
  FROM scrubbed s JOIN pats p ON p.step = s.step + 1),
cleaned AS (
  SELECT l.line_id, l.doc, l.file_path, l.line_no, l.written_at, l.arrived_at,
         regexp_replace(s.line, '[0-9]+', ' ', 'g') AS clean
  FROM scrubbed s JOIN lines l USING (line_id)
  WHERE s.step = (SELECT count(*) FROM pats)),
split AS (
  SELECT *, list_filter(regexp_split_to_array(clean, '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS toks
  FROM cleaned),
tokens AS (
  SELECT line_id, doc, file_path, line_no, written_at, arrived_at,
         unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token
  FROM split),
normalized AS (
  SELECT *, {unicode_lower("token")} AS word FROM tokens WHERE length(token) >= 3),
kept AS (
  SELECT * FROM normalized WHERE word NOT IN (SELECT word FROM stop_words)),
counts AS (SELECT doc, word, count(*)::BIGINT AS cnt FROM kept GROUP BY doc, word){extra}
"""


def _ranked(source: str, keys: str, k: int | None) -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    cut = f" QUALIFY rank <= {k}" if k is not None else ""
    return (
        f"SELECT {keys + ', ' if keys else ''}row_number() OVER ({part}ORDER BY cnt DESC, word)"
        f"::BIGINT AS rank, word, cnt FROM {source}{cut}"
    )


FREQUENCY_TABLE_SQL = kept_words_cte() + "SELECT doc, word, cnt FROM counts"

TOP_WORDS_PER_DOCUMENT_SQL = kept_words_cte() + _ranked("counts", "doc", 100)

TOP_WORDS_PER_DOCUMENT_FOLDED_SQL = kept_words_cte(fold=True) + _ranked("counts", "doc", 100)

TOP_WORDS_PER_DOCUMENT_NO_PATTERNS_SQL = kept_words_cte(patterns=False) + _ranked(
    "counts", "doc", 100
)

COUNT_CORPUS_SQL = kept_words_cte() + "SELECT word, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word"

TOP_WORDS_CORPUS_SQL = kept_words_cte(
    extra=", corpus AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word)"
) + _ranked("corpus", "", 100)

COUNT_KEPT_TOKENS_SQL = kept_words_cte() + "SELECT count(*)::BIGINT AS kept_tokens FROM kept"

RANK_ALL_WORDS_PER_DOCUMENT_SQL = kept_words_cte() + _ranked("counts", "doc", None)

ORDER_BY_FREQUENCY_SQL = kept_words_cte() + (
    "SELECT row_number() OVER (ORDER BY doc, cnt DESC, word)::BIGINT AS pos, doc, word, cnt "
    "FROM counts"
)

ATTACH_CATALOG_SQL = kept_words_cte(
    extra=", ranked AS (" + _ranked("counts", "doc", 100) + ")"
) + (
    "SELECT r.doc, c.ordinal, r.rank, r.word, r.cnt FROM ranked r LEFT JOIN "
    "(SELECT doc_name, min(ordinal) AS ordinal FROM doc_catalog GROUP BY doc_name) c "
    "ON c.doc_name = r.doc"
)

TOP_WORDS_PER_FOLDER_SQL = kept_words_cte(
    extra=", fcounts AS (SELECT CASE WHEN strpos(file_path, '/') > 0 THEN "
    "regexp_replace(file_path, '/[^/]*$', '') ELSE '' END AS folder, word, "
    "count(*)::BIGINT AS cnt FROM kept GROUP BY 1, 2)"
) + _ranked("fcounts", "folder", 100)

TOP_WORDS_PER_DAY_SQL = kept_words_cte(
    extra=", dcounts AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, "
    "count(*)::BIGINT AS cnt FROM kept WHERE written_at IS NOT NULL GROUP BY 1, 2)"
) + _ranked("dcounts", "day", 10)

VOCABULARY_SIZE_PER_DOCUMENT_SQL = kept_words_cte() + (
    "SELECT doc, count(*)::BIGINT AS distinct_words FROM counts GROUP BY doc"
)

DOCUMENT_FREQUENCY_SQL = kept_words_cte() + (
    "SELECT word, count(*)::BIGINT AS docs, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word"
)

TOP_WORD_SHARES_PER_DOCUMENT_SQL = kept_words_cte(
    extra=", totals AS (SELECT doc, sum(cnt) AS total FROM counts GROUP BY doc), "
    "ranked AS (" + _ranked("counts", "doc", 100) + ")"
) + (
    "SELECT r.doc, r.rank, r.word, r.cnt, r.cnt / t.total AS share "
    "FROM ranked r JOIN totals t USING (doc)"
)

CANDIDATE_STOP_WORDS_SQL = kept_words_cte(
    extra=", ranked AS (" + _ranked("counts", "doc", 50) + "), "
    "d AS (SELECT count(*) AS n FROM (SELECT doc FROM counts GROUP BY doc))"
) + (
    "SELECT word, count(*)::BIGINT AS top_docs, count(*) / any_value(d.n) AS share "
    "FROM ranked, d GROUP BY word HAVING count(*) * 2 >= any_value(d.n)"
)

DISTINCTIVE_WORDS_PER_DOCUMENT_SQL = kept_words_cte(
    extra=", own AS (SELECT * FROM counts WHERE word IN "
    "(SELECT word FROM counts GROUP BY word HAVING count(*) = 1))"
) + _ranked("own", "doc", 20)

WORD_LENGTH_DISTRIBUTION_SQL = kept_words_cte(
    extra=", corpus AS (SELECT word, sum(cnt) AS cnt FROM counts GROUP BY word)"
) + (
    "SELECT length(word)::BIGINT AS length, sum(cnt)::BIGINT AS occurrences, "
    "count(*)::BIGINT AS distinct_words FROM corpus GROUP BY 1"
)

WORD_FIRST_OCCURRENCE_SQL = kept_words_cte(
    extra=", per_line AS (SELECT doc, word, line_id, min(line_no) AS line_no, count(*) AS n "
    "FROM kept GROUP BY doc, word, line_id)"
) + (
    "SELECT doc, word, min(line_no)::BIGINT AS first_line_no, "
    "count(*)::BIGINT AS lines, sum(n)::BIGINT AS cnt FROM per_line GROUP BY doc, word"
)

CATALOG_RECONCILIATION_SQL = kept_words_cte() + """,
cat AS (SELECT doc_name AS doc, count(*) AS n, min(ordinal) AS first_ordinal
        FROM doc_catalog GROUP BY doc_name),
lc AS (SELECT doc, count(*) AS n FROM lines GROUP BY doc),
kc AS (SELECT doc, count(*) AS n FROM kept GROUP BY doc),
names AS (SELECT doc FROM cat UNION SELECT doc FROM lc UNION SELECT doc FROM kc)
SELECT names.doc, coalesce(cat.n, 0)::BIGINT AS catalog_entries, cat.first_ordinal,
       coalesce(lc.n, 0)::BIGINT AS line_count, coalesce(kc.n, 0)::BIGINT AS kept_tokens
FROM names LEFT JOIN cat USING (doc) LEFT JOIN lc USING (doc) LEFT JOIN kc USING (doc)
"""

# Unicode White_Space characters, as ranges of code points.
UNICODE_WHITE_SPACE = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

DOCUMENT_PROFILE_SQL = kept_words_cte() + f""",
fs AS (SELECT doc, count(*) AS files FROM (SELECT doc, file_path FROM lines GROUP BY 1, 2) GROUP BY doc),
ls AS (SELECT doc, any_value(fs.files) AS files, count(*) AS lines,
              count(*) FILTER (WHERE line IS NULL) AS null_lines,
              count(*) FILTER (WHERE regexp_full_match(line, '[{UNICODE_WHITE_SPACE}]*')) AS blank_lines,
              coalesce(sum(length(line)), 0) AS chars
       FROM lines JOIN fs USING (doc) GROUP BY doc),
ks AS (SELECT doc, sum(cnt) AS kept_tokens, count(*) AS distinct_words FROM counts GROUP BY doc)
SELECT ls.doc, files::BIGINT AS files, lines::BIGINT AS lines, null_lines::BIGINT AS null_lines,
       blank_lines::BIGINT AS blank_lines, chars::BIGINT AS chars,
       coalesce(kept_tokens, 0)::BIGINT AS kept_tokens,
       coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM ls LEFT JOIN ks USING (doc)
"""

BUILD_INVERTED_INDEX_SQL = kept_words_cte() + """
SELECT word, count(*)::BIGINT AS docs, sum(cnt)::BIGINT AS total,
       list(struct_pack(doc := doc, cnt := cnt) ORDER BY cnt DESC, doc) AS postings
FROM counts GROUP BY word
"""

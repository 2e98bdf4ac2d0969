"""What the jobs in ``search`` return, as DuckDB statements."""

from lexicount.plans.rankings_sql import kept_words_cte

SEARCH_DOCUMENTS_SQL = kept_words_cte() + r""",
clean_names(name, step, text) AS (
  SELECT DISTINCT doc_name, 0::BIGINT, doc_name FROM doc_catalog
  UNION ALL
  SELECT c.name, c.step + 1, regexp_replace(c.text, p.pattern, ' ', 'g') FROM clean_names c JOIN pats p ON p.step = c.step + 1),
terms AS (
  SELECT DISTINCT name AS search, lower(term) AS word
  FROM (SELECT name, unnest(regexp_split_to_array(regexp_replace(text, '[0-9]+', ' ', 'g'), '[ \t\n\r\f]+')) AS term
        FROM clean_names WHERE step = (SELECT count(*) FROM pats))
  WHERE length(term) >= 3 AND lower(term) NOT IN (SELECT word FROM stop_words)),
lengths AS (SELECT doc, sum(cnt) AS len FROM counts GROUP BY doc),
corpus AS (SELECT count(*) AS d, avg(len) AS mean FROM lengths),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
scores AS (
  SELECT search, doc, sum(ln(1 + (d - df + 0.5) / (df + 0.5)) * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * len / mean))) AS score
  FROM terms JOIN counts USING (word) JOIN dfs USING (word) JOIN lengths USING (doc), corpus GROUP BY search, doc)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 8) DESC, doc)::BIGINT AS rank, doc, score
FROM scores QUALIFY rank <= 10
"""

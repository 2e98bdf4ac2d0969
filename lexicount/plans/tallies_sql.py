"""DuckDB statements stating what the stored-tally jobs return."""

from __future__ import annotations

from lexicount.plans.rankings_sql import kept_words_cte

_PARSED = r"""
once AS (SELECT record_id, any_value(run_id) AS run_id, any_value(record) AS record
         FROM tally_records GROUP BY record_id),
fields AS (SELECT *, string_split(record, chr(9)) AS f FROM once),
parsed AS (
  SELECT record_id, run_id, record,
         len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]{1,18}')
           AND coalesce(TRY_CAST(f[3] AS BIGINT) >= 1, false) AS ok,
         f[1] AS doc, f[2] AS word,
         CASE WHEN len(f) = 3 AND regexp_full_match(f[3], '[0-9]{1,18}')
              THEN TRY_CAST(f[3] AS BIGINT) END AS cnt
  FROM fields),
good AS (SELECT * FROM parsed WHERE ok),
merged AS (SELECT doc, word, sum(cnt)::BIGINT AS cnt FROM good GROUP BY doc, word),
latest AS (SELECT doc, max(run_id) AS run_id FROM good GROUP BY doc),
snapshot AS (SELECT g.doc, g.word, sum(g.cnt)::BIGINT AS cnt, g.run_id
             FROM good g JOIN latest l USING (doc, run_id) GROUP BY g.doc, g.word, g.run_id)
"""

MERGE_TALLY_RUNS_SQL = "WITH" + _PARSED + "SELECT doc, word, cnt FROM merged"

QUARANTINE_TALLY_RECORDS_SQL = (
    "WITH" + _PARSED + "SELECT record_id, run_id, record FROM parsed WHERE NOT ok"
)

UPSERT_TALLY_SNAPSHOTS_SQL = "WITH" + _PARSED + "SELECT doc, word, cnt, run_id FROM snapshot"

RANK_STORED_TALLIES_SQL = "WITH" + _PARSED + (
    "SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word)::BIGINT AS rank, "
    "word, cnt FROM merged QUALIFY rank <= 100"
)

RANK_STORED_TALLIES_CORPUS_SQL = "WITH" + _PARSED + (
    "SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt FROM "
    "(SELECT word, sum(cnt)::BIGINT AS cnt FROM merged GROUP BY word) QUALIFY rank <= 100"
)

TALLY_RUN_SUMMARY_SQL = "WITH" + _PARSED + """
SELECT run_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE NOT ok)::BIGINT AS malformed,
       count(DISTINCT doc) FILTER (WHERE ok)::BIGINT AS docs,
       coalesce(sum(cnt) FILTER (WHERE ok), 0)::BIGINT AS total_cnt
FROM parsed GROUP BY run_id
"""

_WITH_FRESH = kept_words_cte(extra="," + _PARSED)

COMPARE_STORED_AND_FRESH_COUNTS_SQL = _WITH_FRESH + """,
both_docs AS (SELECT DISTINCT doc FROM counts INTERSECT SELECT DISTINCT doc FROM snapshot)
SELECT coalesce(s.doc, f.doc) AS doc, coalesce(s.word, f.word) AS word,
       s.cnt AS stored_cnt, f.cnt AS fresh_cnt
FROM (SELECT * FROM snapshot WHERE doc IN (SELECT doc FROM both_docs)) s
FULL JOIN (SELECT * FROM counts WHERE doc IN (SELECT doc FROM both_docs)) f
  ON s.doc = f.doc AND s.word = f.word
WHERE s.cnt IS DISTINCT FROM f.cnt
"""

MERGE_FRESH_COUNTS_INTO_STORE_SQL = _WITH_FRESH + """
SELECT doc, word, cnt, true AS from_fresh FROM counts
UNION ALL
SELECT doc, word, cnt, false FROM snapshot WHERE doc NOT IN (SELECT DISTINCT doc FROM counts)
"""

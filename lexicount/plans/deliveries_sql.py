"""DuckDB statements stating what the delivery-hygiene jobs return."""

from __future__ import annotations

DERIVE_DOCUMENT_NAMES_SQL = (
    "SELECT DISTINCT file_path, regexp_replace(file_path, '^.*/', '') AS doc FROM text_lines"
)

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT line_id, count(*)::BIGINT AS copies,
       count(DISTINCT (line_id, file_path, line_no, line, written_at, arrived_at)) = 1
         AS identical,
       min(arrived_at) AS first_arrived_at
FROM text_lines GROUP BY line_id HAVING count(*) >= 2
"""

INGEST_TEXT_LINES_SQL = """
SELECT line_id, regexp_replace(any_value(file_path), '^.*/', '') AS doc,
       any_value(file_path) AS file_path, any_value(line_no) AS line_no, any_value(line) AS line,
       any_value(written_at) AS written_at, any_value(arrived_at) AS arrived_at
FROM text_lines WHERE line IS NOT NULL GROUP BY line_id
"""

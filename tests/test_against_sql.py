"""Each job against the DuckDB statement that states its result."""

import os

import pytest

from lexicount.plans import (
    analytics,
    analytics_sql,
    deliveries,
    deliveries_sql,
    rankings,
    rankings_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    shared_tables,
    shared_tables_sql,
    stages,
    stages_sql,
    tallies,
    tallies_sql,
    trends,
    trends_sql,
)
from oracle import compare

JOBS = [
    (rankings.frequency_table, rankings_sql.FREQUENCY_TABLE_SQL),
    (rankings.top_words_per_document, rankings_sql.TOP_WORDS_PER_DOCUMENT_SQL),
    (rankings.top_words_per_document_folded, rankings_sql.TOP_WORDS_PER_DOCUMENT_FOLDED_SQL),
    (rankings.top_words_per_document_no_patterns, rankings_sql.TOP_WORDS_PER_DOCUMENT_NO_PATTERNS_SQL),
    (rankings.count_corpus, rankings_sql.COUNT_CORPUS_SQL),
    (rankings.top_words_corpus, rankings_sql.TOP_WORDS_CORPUS_SQL),
    (rankings.count_kept_tokens, rankings_sql.COUNT_KEPT_TOKENS_SQL),
    (rankings.rank_all_words_per_document, rankings_sql.RANK_ALL_WORDS_PER_DOCUMENT_SQL),
    (rankings.order_by_frequency, rankings_sql.ORDER_BY_FREQUENCY_SQL),
    (rankings.attach_catalog, rankings_sql.ATTACH_CATALOG_SQL),
    (rankings.top_words_per_folder, rankings_sql.TOP_WORDS_PER_FOLDER_SQL),
    (rankings.top_words_per_day, rankings_sql.TOP_WORDS_PER_DAY_SQL),
    (rankings.vocabulary_size_per_document, rankings_sql.VOCABULARY_SIZE_PER_DOCUMENT_SQL),
    (rankings.document_frequency, rankings_sql.DOCUMENT_FREQUENCY_SQL),
    (rankings.top_word_shares_per_document, rankings_sql.TOP_WORD_SHARES_PER_DOCUMENT_SQL),
    (rankings.candidate_stop_words, rankings_sql.CANDIDATE_STOP_WORDS_SQL),
    (rankings.distinctive_words_per_document, rankings_sql.DISTINCTIVE_WORDS_PER_DOCUMENT_SQL),
    (rankings.word_length_distribution, rankings_sql.WORD_LENGTH_DISTRIBUTION_SQL),
    (rankings.word_first_occurrence, rankings_sql.WORD_FIRST_OCCURRENCE_SQL),
    (rankings.catalog_reconciliation, rankings_sql.CATALOG_RECONCILIATION_SQL),
    (rankings.document_profile, rankings_sql.DOCUMENT_PROFILE_SQL),
    (rankings.build_inverted_index, rankings_sql.BUILD_INVERTED_INDEX_SQL),
    (reports.stored_top_words_per_document, rankings_sql.TOP_WORDS_PER_DOCUMENT_SQL),
    (reports.stored_top_words_corpus, rankings_sql.TOP_WORDS_CORPUS_SQL),
    (reports.stored_inverted_index, rankings_sql.BUILD_INVERTED_INDEX_SQL),
    (stages.fold_case_lines, stages_sql.FOLD_CASE_LINES_SQL),
    (stages.scrub_pattern_lines, stages_sql.SCRUB_PATTERN_LINES_SQL),
    (stages.strip_digit_lines, stages_sql.STRIP_DIGIT_LINES_SQL),
    (stages.tokenize_lines, stages_sql.TOKENIZE_LINES_SQL),
    (stages.filter_short_tokens, stages_sql.FILTER_SHORT_TOKENS_SQL),
    (stages.normalize_tokens, stages_sql.NORMALIZE_TOKENS_SQL),
    (stages.remove_stop_word_tokens, stages_sql.REMOVE_STOP_WORD_TOKENS_SQL),
    (stages.stop_word_hits, stages_sql.STOP_WORD_HITS_SQL),
    (stages.token_filter_summary, stages_sql.TOKEN_FILTER_SUMMARY_SQL),
    (deliveries.derive_document_names, deliveries_sql.DERIVE_DOCUMENT_NAMES_SQL),
    (deliveries.duplicate_delivery_report, deliveries_sql.DUPLICATE_DELIVERY_REPORT_SQL),
    (deliveries.ingest_text_lines, deliveries_sql.INGEST_TEXT_LINES_SQL),
    (shared_tables.top_words_per_source, shared_tables_sql.TOP_WORDS_PER_SOURCE_SQL),
    (shared_tables.top_words_per_language, shared_tables_sql.TOP_WORDS_PER_LANGUAGE_SQL),
    (shared_tables.top_words_per_conversation_role, shared_tables_sql.TOP_WORDS_PER_CONVERSATION_ROLE_SQL),
    (shared_tables.top_words_corpus_documents, shared_tables_sql.TOP_WORDS_CORPUS_DOCUMENTS_SQL),
    (shared_tables.kept_tokens_per_source, shared_tables_sql.KEPT_TOKENS_PER_SOURCE_SQL),
    (shared_tables.split_document_lines, shared_tables_sql.SPLIT_DOCUMENT_LINES_SQL),
    (tallies.merge_tally_runs, tallies_sql.MERGE_TALLY_RUNS_SQL),
    (tallies.quarantine_tally_records, tallies_sql.QUARANTINE_TALLY_RECORDS_SQL),
    (tallies.upsert_tally_snapshots, tallies_sql.UPSERT_TALLY_SNAPSHOTS_SQL),
    (tallies.rank_stored_tallies, tallies_sql.RANK_STORED_TALLIES_SQL),
    (tallies.rank_stored_tallies_corpus, tallies_sql.RANK_STORED_TALLIES_CORPUS_SQL),
    (tallies.tally_run_summary, tallies_sql.TALLY_RUN_SUMMARY_SQL),
    (tallies.compare_stored_and_fresh_counts, tallies_sql.COMPARE_STORED_AND_FRESH_COUNTS_SQL),
    (tallies.merge_fresh_counts_into_store, tallies_sql.MERGE_FRESH_COUNTS_INTO_STORE_SQL),
    (reports.build_frequency_table, reports_sql.BUILD_FREQUENCY_TABLE_SQL),
    (reports.write_document_reports, reports_sql.WRITE_DOCUMENT_REPORTS_SQL),
    (reports.write_corpus_report, reports_sql.WRITE_CORPUS_REPORT_SQL),
    (analytics.tfidf_keywords_per_document, analytics_sql.TFIDF_KEYWORDS_PER_DOCUMENT_SQL),
    (analytics.top_bigrams_corpus, analytics_sql.TOP_BIGRAMS_CORPUS_SQL),
    (analytics.zipf_exponent_per_document, analytics_sql.ZIPF_EXPONENT_PER_DOCUMENT_SQL),
    (search.search_documents, search_sql.SEARCH_DOCUMENTS_SQL),
    (trends.trending_words_per_day, trends_sql.TRENDING_WORDS_PER_DAY_SQL),
    (analytics.word_cooccurrence_in_lines, analytics_sql.WORD_COOCCURRENCE_IN_LINES_SQL),
]

# The tables with nulls, repeated rows and repeated keys, for the jobs that
# read them most directly.
ODD_JOBS = {
    rankings.top_words_per_document, rankings.top_words_corpus, rankings.frequency_table,
    rankings.attach_catalog, rankings.catalog_reconciliation, stages.token_filter_summary,
    rankings.document_profile,
    deliveries.duplicate_delivery_report, deliveries.ingest_text_lines,
    tallies.merge_tally_runs, tallies.quarantine_tally_records, tallies.upsert_tally_snapshots,
    tallies.tally_run_summary, shared_tables.top_words_per_source, shared_tables.split_document_lines,
}


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_smallest_tables(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.001")
    assert compare(job(spark, root), root, sql) == []


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j[0] in ODD_JOBS],
                         ids=[j.__name__ for j, _ in JOBS if j in ODD_JOBS])
def test_job_matches_sql_odd_tables(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "odd")
    assert compare(job(spark, root), root, sql) == []

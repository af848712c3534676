"""Every query with DuckDB SQL stating its result agrees with it over the same tables."""

from __future__ import annotations

import pytest

from clientele.plans import audit, dedup, enrich, results, scoring

from .conftest import rows_of_duckdb, rows_of_spark, sf_dir

CASES = [
    (scoring.collection_scan, scoring.COLLECTION_SCAN_SQL),
    (scoring.scorable_customers, scoring.SCORABLE_CUSTOMERS_SQL),
    (scoring.customer_links, scoring.CUSTOMER_LINKS_SQL),
    (scoring.link_counts, scoring.LINK_COUNTS_SQL),
    (scoring.customer_activity, scoring.CUSTOMER_ACTIVITY_SQL),
    (scoring.profile_points, scoring.PROFILE_POINTS_SQL),
    (scoring.total_score, scoring.TOTAL_SCORE_SQL),
    (scoring.changed_scores, scoring.CHANGED_SCORES_SQL),
    (scoring.customer_label, scoring.CUSTOMER_LABEL_SQL),
    (audit.channels_without_integration, audit.CHANNELS_WITHOUT_INTEGRATION_SQL),
    (audit.channels_without_members, audit.CHANNELS_WITHOUT_MEMBERS_SQL),
    (audit.brands_without_integration, audit.BRANDS_WITHOUT_INTEGRATION_SQL),
    (audit.audit_findings, audit.AUDIT_FINDINGS_SQL),
    (audit.audit_suggestions, audit.AUDIT_SUGGESTIONS_SQL),
    (audit.audit_suggestions_legacy, audit.AUDIT_SUGGESTIONS_LEGACY_SQL),
    (audit.collection_counts, audit.COLLECTION_COUNTS_SQL),
    (audit.unused_features, audit.UNUSED_FEATURES_SQL),
    (audit.resolved_suggestions, audit.RESOLVED_SUGGESTIONS_SQL),
    (dedup.merge_candidates, dedup.MERGE_CANDIDATES_SQL),
    (dedup.name_blocks, dedup.NAME_BLOCKS_SQL),
    (dedup.image_scan, dedup.IMAGE_SCAN_SQL),
    (dedup.customer_avatars, dedup.CUSTOMER_AVATARS_SQL),
    (dedup.picture_classes, dedup.PICTURE_CLASSES_SQL),
    (dedup.duplicate_groups, dedup.DUPLICATE_GROUPS_SQL),
    (dedup.duplicate_members, dedup.DUPLICATE_MEMBERS_SQL),
    (dedup.merge_summaries, dedup.MERGE_SUMMARIES_SQL),
    (enrich.enrichment_candidates, enrich.ENRICHMENT_CANDIDATES_SQL),
    (enrich.website_url, enrich.WEBSITE_URL_SQL),
    (enrich.website_url_legacy, enrich.WEBSITE_URL_LEGACY_SQL),
    (enrich.latest_page_fetch, enrich.LATEST_PAGE_FETCH_SQL),
    (enrich.company_pages, enrich.COMPANY_PAGES_SQL),
    (enrich.company_pages_legacy, enrich.COMPANY_PAGES_LEGACY_SQL),
    (results.unread_counts, results.UNREAD_COUNTS_SQL),
    (results.result_roots, results.RESULT_ROOTS_SQL),
    (results.result_list, results.RESULT_LIST_SQL),
    (results.result_children, results.RESULT_CHILDREN_SQL),
    (results.mark_notified, results.MARK_NOTIFIED_SQL),
    (results.result_detail, results.RESULT_DETAIL_SQL),
    (results.score_history, results.SCORE_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert rows_of_spark(query(spark, folder)) == rows_of_duckdb(sql, folder)


def test_job_outputs_match_duckdb(spark):
    folder = sf_dir("sf0.01")
    got = scoring.customer_scoring(spark, folder).select("_id", "score")
    want = rows_of_duckdb(f"SELECT _id, score FROM ({scoring.CHANGED_SCORES_SQL})", folder)
    assert rows_of_spark(got) == want
    got = dedup.merge_customers(spark, folder)
    assert rows_of_spark(got) == rows_of_duckdb(dedup.MERGE_CUSTOMERS_SQL, folder)
    got = audit.integration_emptiness(spark, folder)
    assert rows_of_spark(got) == rows_of_duckdb(audit.INTEGRATION_EMPTINESS_SQL, folder)
    got = audit.feature_suggestion(spark, folder)
    assert rows_of_spark(got) == rows_of_duckdb(audit.FEATURE_SUGGESTION_SQL, folder)

"""The exactly-defined jobs agree with their DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from clickcast import jobs, jobs_sql
from clickcast.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    (jobs.fill_null_strings, jobs_sql.FILLED_TEXT_COLUMNS),
    (jobs.fill_null_numbers, jobs_sql.FILLED_BIDFLOOR),
    (jobs.first_free_interest_token, jobs_sql.FIRST_FREE_INTEREST),
    (jobs.encode_booleans, jobs_sql.LABEL_AS_NUMBER),
    (jobs.clean_impressions_table, jobs_sql.CLEANED_IMPRESSIONS),
    (jobs.category_dictionary, jobs_sql.FEATURE_DICTIONARIES),
    (jobs.encode_categories, jobs_sql.ENCODED_FEATURES),
    (jobs.assemble_features, jobs_sql.FEATURE_VECTORS),
    (jobs.encode_unseen_keep, jobs_sql.REQUESTS_ENCODED_WITH_UNSEEN),
    (jobs.store_feature_dictionaries, jobs_sql.FEATURE_DICTIONARIES),
    (jobs.bidfloor_cut_exact, jobs_sql.EXACT_BIDFLOOR_MEDIAN),
    (jobs.quarantine_untrainable_rows, jobs_sql.MISSING_LABEL_ROWS),
    (jobs.impression_profile, jobs_sql.COLUMN_PROFILE),
    (jobs.duplicate_impids, jobs_sql.REPEATED_IMPIDS),
    (jobs.click_rate_by_category, jobs_sql.CLICK_RATE_BY_VALUE),
    (jobs.click_rate_by_hour, jobs_sql.CLICK_RATE_BY_HOUR),
    (jobs.feature_cardinality, jobs_sql.FEATURE_CARDINALITY),
    (jobs.request_user_history, jobs_sql.USER_HISTORY_BEFORE_REQUESTS),
    (jobs.user_sessions, jobs_sql.VISITS_OF_USERS),
    (jobs.latest_impressions, jobs_sql.LATEST_IMPRESSION_ROWS),
    (jobs.set_aside_robot_traffic, jobs_sql.BUSIEST_HOUR_OF_USERS),
    (stream_jobs.stream_latest_impressions, jobs_sql.LATEST_IMPRESSION_ROWS),
    (stream_jobs.stream_category_counts, jobs_sql.FEATURE_DICTIONARIES),
    (stream_jobs.stream_clean_impressions, jobs_sql.CLEANED_IMPRESSIONS),
    (stream_jobs.stream_prepare_features, jobs_sql.REQUESTS_ENCODED_WITH_UNSEEN),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder)

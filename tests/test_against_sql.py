"""Each query with an SQL statement of its expected answer returns the same rows as DuckDB."""

import os

import pytest

from devpulse import jobs
from devpulse.plans import (
    breakdowns_sql,
    dimensions_sql,
    history_sql,
    label_analyses_sql,
    metrics_sql,
    model_sql,
    progress_sql,
    quality_sql,
    refresh_sql,
    reviews_sql,
    warehouse_sql,
)
from devpulse.sources import json_lines_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_root, duck

CASES = {
    "fact_pull_requests": (jobs.fact_pull_requests, model_sql.FACT_PULL_REQUESTS_SQL),
    "dim_issues": (jobs.dim_issues, model_sql.DIM_ISSUES_SQL),
    "dim_labels": (jobs.dim_labels, model_sql.DIM_LABELS_SQL),
    "dedup_pull_requests": (jobs.dedup_pull_requests, model_sql.DEDUP_PULL_REQUESTS_SQL),
    "dedup_issues": (jobs.dedup_issues, model_sql.DEDUP_ISSUES_SQL),
    "distinct_raw_pull_requests": (jobs.distinct_raw_pull_requests, model_sql.DISTINCT_RAW_PULL_REQUESTS_SQL),
    "explode_labels": (jobs.explode_labels, model_sql.EXPLODE_LABELS_SQL),
    "nested_field_extract": (jobs.nested_field_extract, model_sql.NESTED_FIELD_EXTRACT_SQL),
    "parse_pr_timestamps": (jobs.parse_pr_timestamps, model_sql.PARSE_PR_TIMESTAMPS_SQL),
    "filter_open_prs": (jobs.filter_open_prs, metrics_sql.FILTER_OPEN_PRS_SQL),
    "filter_merged_prs": (jobs.filter_merged_prs, metrics_sql.FILTER_MERGED_PRS_SQL),
    "pr_issue_join": (jobs.pr_issue_join, metrics_sql.PR_ISSUE_JOIN_SQL),
    "open_pr_age_days": (jobs.open_pr_age_days, metrics_sql.OPEN_PR_AGE_DAYS_SQL),
    "issue_to_merge_hours": (jobs.issue_to_merge_hours, metrics_sql.ISSUE_TO_MERGE_HOURS_SQL),
    "pr_line_changes": (jobs.pr_line_changes, metrics_sql.PR_LINE_CHANGES_SQL),
    "label_counts": (jobs.label_counts, metrics_sql.LABEL_COUNTS_SQL),
    "label_assignment_total": (jobs.label_assignment_total, metrics_sql.LABEL_ASSIGNMENT_TOTAL_SQL),
    "label_share": (jobs.label_share, metrics_sql.LABEL_SHARE_SQL),
    "milestone_line_totals": (jobs.milestone_line_totals, metrics_sql.MILESTONE_LINE_TOTALS_SQL),
    "avg_open_pr_age": (jobs.avg_open_pr_age, metrics_sql.AVG_OPEN_PR_AGE_SQL),
    "avg_issue_to_merge": (jobs.avg_issue_to_merge, metrics_sql.AVG_ISSUE_TO_MERGE_SQL),
    "top_labels": (jobs.top_labels, metrics_sql.TOP_LABELS_SQL),
    "milestone_line_stats": (jobs.milestone_line_stats, metrics_sql.MILESTONE_LINE_STATS_SQL),
    "milestone_line_stats_assigned": (jobs.milestone_line_stats_assigned, metrics_sql.MILESTONE_LINE_STATS_ASSIGNED_SQL),
    "median_issue_to_merge_hours": (jobs.median_issue_to_merge_hours, metrics_sql.MEDIAN_ISSUE_TO_MERGE_HOURS_SQL),
    "activity_report": (jobs.activity_report, metrics_sql.ACTIVITY_REPORT_SQL),
    "issue_state_reason_counts": (jobs.issue_state_reason_counts, metrics_sql.ISSUE_STATE_REASON_COUNTS_SQL),
    "issue_close_hours_by_reason": (jobs.issue_close_hours_by_reason, metrics_sql.ISSUE_CLOSE_HOURS_BY_REASON_SQL),
    "open_pr_age_by_milestone": (jobs.open_pr_age_by_milestone, breakdowns_sql.OPEN_PR_AGE_BY_MILESTONE_SQL),
    "issue_to_merge_by_milestone": (jobs.issue_to_merge_by_milestone, breakdowns_sql.ISSUE_TO_MERGE_BY_MILESTONE_SQL),
    "issue_to_merge_by_month": (jobs.issue_to_merge_by_month, breakdowns_sql.ISSUE_TO_MERGE_BY_MONTH_SQL),
    "milestone_pr_summary": (jobs.milestone_pr_summary, breakdowns_sql.MILESTONE_PR_SUMMARY_SQL),
    "author_pr_summary": (jobs.author_pr_summary, breakdowns_sql.AUTHOR_PR_SUMMARY_SQL),
    "top_authors_by_lines": (jobs.top_authors_by_lines, breakdowns_sql.TOP_AUTHORS_BY_LINES_SQL),
    "open_pr_age_buckets": (jobs.open_pr_age_buckets, breakdowns_sql.OPEN_PR_AGE_BUCKETS_SQL),
    "merged_prs_per_day": (jobs.merged_prs_per_day, breakdowns_sql.MERGED_PRS_PER_DAY_SQL),
    "pr_monthly_activity": (jobs.pr_monthly_activity, breakdowns_sql.PR_MONTHLY_ACTIVITY_SQL),
    "merged_prs_without_issue": (jobs.merged_prs_without_issue, breakdowns_sql.MERGED_PRS_WITHOUT_ISSUE_SQL),
    "issues_without_pr": (jobs.issues_without_pr, breakdowns_sql.ISSUES_WITHOUT_PR_SQL),
    "closed_unmerged_share_by_milestone": (
        jobs.closed_unmerged_share_by_milestone, breakdowns_sql.CLOSED_UNMERGED_SHARE_BY_MILESTONE_SQL),
    "label_share_by_milestone": (jobs.label_share_by_milestone, label_analyses_sql.LABEL_SHARE_BY_MILESTONE_SQL),
    "top_labels_per_milestone": (jobs.top_labels_per_milestone, label_analyses_sql.TOP_LABELS_PER_MILESTONE_SQL),
    "label_cooccurrence": (jobs.label_cooccurrence, label_analyses_sql.LABEL_COOCCURRENCE_SQL),
    "lines_per_label": (jobs.lines_per_label, label_analyses_sql.LINES_PER_LABEL_SQL),
    "label_color_conflicts": (jobs.label_color_conflicts, label_analyses_sql.LABEL_COLOR_CONFLICTS_SQL),
    "timestamp_conformance": (jobs.timestamp_conformance, quality_sql.TIMESTAMP_CONFORMANCE_SQL),
    "constraint_violations_issues": (jobs.constraint_violations_issues, quality_sql.CONSTRAINT_VIOLATIONS_ISSUES_SQL),
    "key_uniqueness_report": (jobs.key_uniqueness_report, quality_sql.KEY_UNIQUENESS_REPORT_SQL),
    "missing_values_cleanup": (jobs.missing_values_cleanup, quality_sql.MISSING_VALUES_CLEANUP_SQL),
    "late_arrivals": (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    "pr_version_history": (jobs.pr_version_history, quality_sql.PR_VERSION_HISTORY_SQL),
    "duplicate_issue_numbers": (jobs.duplicate_issue_numbers, quality_sql.DUPLICATE_ISSUE_NUMBERS_SQL),
    "model_snapshot_as_of": (jobs.model_snapshot_as_of, history_sql.MODEL_SNAPSHOT_AS_OF_SQL),
    "open_pr_age_history": (jobs.open_pr_age_history, history_sql.OPEN_PR_AGE_HISTORY_SQL),
    "read_pr_json_export": (jobs.read_pr_json_export, json_lines_sql.READ_PR_JSON_EXPORT_SQL),
    "quarantine_pr_json_lines": (jobs.quarantine_pr_json_lines, json_lines_sql.QUARANTINE_PR_JSON_LINES_SQL),
    "type_conformance_pr_json": (jobs.type_conformance_pr_json, json_lines_sql.TYPE_CONFORMANCE_PR_JSON_SQL),
    "build_warehouse_model": (jobs.build_warehouse_model, warehouse_sql.BUILD_WAREHOUSE_MODEL_SQL),
    "write_model_roundtrip": (jobs.write_model_roundtrip, warehouse_sql.WRITE_MODEL_ROUNDTRIP_SQL),
    "write_model_partitioned": (jobs.write_model_partitioned, warehouse_sql.WRITE_MODEL_PARTITIONED_SQL),
    "refresh_model": (jobs.refresh_model, refresh_sql.REFRESH_MODEL_SQL),
    "refresh_dim_labels": (jobs.refresh_dim_labels, refresh_sql.REFRESH_DIM_LABELS_SQL),
    "refresh_by_daily_file": (jobs.refresh_by_daily_file, refresh_sql.REFRESH_BY_DAILY_FILE_SQL),
    "pr_close_hours_by_author": (jobs.pr_close_hours_by_author, breakdowns_sql.PR_CLOSE_HOURS_BY_AUTHOR_SQL),
    "issue_reopen_rate": (jobs.issue_reopen_rate, history_sql.ISSUE_REOPEN_RATE_SQL),
    "pr_review_latency": (jobs.pr_review_latency, reviews_sql.PR_REVIEW_LATENCY_SQL),
    "reviewer_load": (jobs.reviewer_load, reviews_sql.REVIEWER_LOAD_SQL),
    "contributor_retention": (jobs.contributor_retention, progress_sql.CONTRIBUTOR_RETENTION_SQL),
    "milestone_burndown": (jobs.milestone_burndown, progress_sql.MILESTONE_BURNDOWN_SQL),
    "label_churn_by_version": (jobs.label_churn_by_version, progress_sql.LABEL_CHURN_BY_VERSION_SQL),
    "merge_lead_time_stages": (jobs.merge_lead_time_stages, reviews_sql.MERGE_LEAD_TIME_STAGES_SQL),
    "dim_users": (jobs.dim_users, dimensions_sql.DIM_USERS_SQL),
    "dim_milestones": (jobs.dim_milestones, dimensions_sql.DIM_MILESTONES_SQL),
    "quality_gated_warehouse_load": (jobs.quality_gated_warehouse_load, warehouse_sql.QUALITY_GATED_WAREHOUSE_LOAD_SQL),
    "incremental_activity_report": (jobs.incremental_activity_report, metrics_sql.ACTIVITY_REPORT_SQL),
    "type_check_against_schema": (jobs.type_check_against_schema, quality_sql.TYPE_CHECK_AGAINST_SCHEMA_SQL),
    "catalog_warehouse_model": (jobs.catalog_warehouse_model, warehouse_sql.CATALOG_WAREHOUSE_MODEL_SQL),
    "refresh_dim_issues": (jobs.refresh_dim_issues, refresh_sql.REFRESH_DIM_ISSUES_SQL),
    "scheduled_warehouse_refresh": (jobs.scheduled_warehouse_refresh, refresh_sql.SCHEDULED_WAREHOUSE_REFRESH_SQL),
}

ORDERED = {"top_labels"}

# Queries whose answer does not depend on which of several tied versions wins;
# the odd tables hold ties whose winner the version rule leaves open.
TIE_FREE = {
    "dim_labels", "distinct_raw_pull_requests", "explode_labels", "nested_field_extract",
    "parse_pr_timestamps", "label_counts", "label_assignment_total", "label_share", "top_labels",
    "label_cooccurrence", "label_color_conflicts", "timestamp_conformance", "key_uniqueness_report",
    "missing_values_cleanup", "late_arrivals", "pr_version_history", "duplicate_issue_numbers",
    "read_pr_json_export", "quarantine_pr_json_lines", "type_conformance_pr_json", "build_warehouse_model",
    "write_model_roundtrip", "refresh_dim_labels", "refresh_by_daily_file",
    "label_churn_by_version", "type_check_against_schema",
}

# Slow sequential jobs are compared on the smaller folders only.
SLOW = {"refresh_by_daily_file"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    if folder == "odd" and name not in TIE_FREE:
        pytest.skip("answer depends on the choice among tied versions")
    if folder != "sf0.001" and name in SLOW:
        pytest.skip("sequential job: compared on the smallest folder")
    source = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    got = spark_rows(job(spark, source))
    want = duck_rows(duck(source), sql)
    assert_same(got, want, ordered=name in ORDERED)

"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw exports as Parquet tables
(``pull_requests``, ``issues``, ``pr_reviews`` and ``pr_json_lines``).  Every job reads what
it needs with declared schemas and returns a DataFrame; jobs that store
tables write them under the session's shared checkpoint folder (see
:mod:`devpulse.plans.storage`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.time import as_instant, parse_time
from devpulse.plans import (
    breakdowns,
    catalog,
    dimensions,
    erasure,
    gated_load,
    history,
    label_analyses,
    merge_forecast,
    metrics,
    model,
    progress,
    protect,
    quality,
    refresh,
    reviews,
    running_report,
    scheduled,
    storage,
    type_checks,
    warehouse,
)
from devpulse.sources import json_lines, read_issues, read_json_lines, read_pr_reviews, read_pull_requests

# Reporting instant used by the scheduled reports unless a caller passes another.
REPORT_AS_OF = "2025-03-01T00:00:00Z"


def _fact(spark, source_dir, *columns):
    """The fact table, narrowed to ``columns`` when a job names the ones it uses."""
    return model.fact_pull_requests(read_pull_requests(spark, source_dir), list(columns) or None)


def _issues(spark, source_dir, *columns):
    """The issue dimension, narrowed to ``columns`` when a job names the ones it uses."""
    return model.dim_issues(read_issues(spark, source_dir), list(columns) or None)


# Columns each family of jobs reads from the model tables.
OPEN_AGE = ("state", "created_at")
MERGE_PAIR = ("issue_no", "created_at", "merged_at", "state")
ISSUE_SIDE = ("issue_no", "created_at")
LINES = ("milestone_id", "additions", "deletions")


def _labels(spark, source_dir):
    return model.dim_labels(read_pull_requests(spark, source_dir))


# -- the warehouse model ---------------------------------------------------

def fact_pull_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table: one row per pull request from its current version."""
    return _fact(spark, source_dir)


def dim_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue dimension: one row per issue id from its current version."""
    return _issues(spark, source_dir)


def dim_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge of pull requests to every label they carried in any version."""
    return _labels(spark, source_dir)


def dedup_pull_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw record per pull-request id, nested as exported."""
    return model.dedup_pull_requests(read_pull_requests(spark, source_dir))


def dedup_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw record per issue id."""
    return model.dedup_issues(read_issues(spark, source_dir))


def distinct_raw_pull_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw pull-request export without exact repeats."""
    return model.distinct_rows(read_pull_requests(spark, source_dir))


def explode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per label element of every exported record, repeats kept."""
    return model.explode_labels(read_pull_requests(spark, source_dir))


def nested_field_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Author and milestone fields of every exported record as plain columns."""
    return model.nested_field_extract(read_pull_requests(spark, source_dir))


def parse_pr_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time texts of every exported record as UTC timestamps."""
    return model.parse_pr_timestamps(read_pull_requests(spark, source_dir))


# -- metrics ---------------------------------------------------------------

def filter_open_prs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pull requests whose current state is exactly open."""
    return metrics.filter_open_prs(_fact(spark, source_dir))


def filter_merged_prs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pull requests closed in their current version with a merge time."""
    return metrics.filter_merged_prs(_fact(spark, source_dir))


def pr_issue_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged pull requests paired with the issues of the same number."""
    return metrics.pr_issue_join(_fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE))


def open_pr_age_days(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Age in days of every still-open pull request at ``as_of``."""
    return metrics.open_pr_age_days(_fact(spark, source_dir, *OPEN_AGE), as_of)


def issue_to_merge_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from issue creation to merge for every joined pair."""
    pairs = metrics.pr_issue_join(_fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE))
    return metrics.issue_to_merge_hours(pairs)


def pr_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines changed by each pull request."""
    return metrics.pr_line_changes(_fact(spark, source_dir, *LINES))


def label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments per label."""
    return metrics.label_counts(_labels(spark, source_dir))


def label_assignment_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total label assignments."""
    return metrics.label_assignment_total(_labels(spark, source_dir))


def label_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label's percentage of all assignments."""
    return metrics.label_share(_labels(spark, source_dir))


def milestone_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total lines changed per milestone."""
    return metrics.milestone_line_totals(_fact(spark, source_dir, *LINES))


def avg_open_pr_age(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean age in days of still-open pull requests at ``as_of``."""
    return metrics.avg_open_pr_age(_fact(spark, source_dir, *OPEN_AGE), as_of)


def avg_issue_to_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours from issue creation to merge."""
    return metrics.avg_issue_to_merge(_fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE))


def top_labels(spark: SparkSession, source_dir: str, top_n: int = 3) -> DataFrame:
    """The most assigned labels and their shares."""
    return metrics.top_labels(_labels(spark, source_dir), top_n)


def milestone_line_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and exact lower median of per-milestone line totals."""
    return metrics.milestone_line_stats(_fact(spark, source_dir, *LINES))


def milestone_line_stats_assigned(spark: SparkSession, source_dir: str) -> DataFrame:
    """As milestone_line_stats, over real milestones only."""
    return metrics.milestone_line_stats(_fact(spark, source_dir, *LINES), include_unassigned=False)


def milestone_line_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sketch median (10% rank error) of per-milestone line totals."""
    return metrics.milestone_line_stats(_fact(spark, source_dir, *LINES), relative_error=0.1)


def median_issue_to_merge_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lower median of issue-to-merge hours with the number of pairs."""
    return metrics.median_issue_to_merge_hours(
        _fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE)
    )


def approx_merge_hours_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch 50th, 90th and 99th percentiles of issue-to-merge hours."""
    return metrics.approx_merge_hours_percentiles(
        _fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE)
    )


def activity_report(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The four development-activity answers as a small table."""
    prs = read_pull_requests(spark, source_dir)
    fact = model.fact_pull_requests(prs, sorted(set(OPEN_AGE + MERGE_PAIR + LINES)))
    return metrics.activity_report(fact, _issues(spark, source_dir, *ISSUE_SIDE), model.dim_labels(prs), as_of)


# -- breakdowns ------------------------------------------------------------

def open_pr_age_by_milestone(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Open pull requests and their mean age per milestone at ``as_of``."""
    return breakdowns.open_pr_age_by_milestone(_fact(spark, source_dir, *OPEN_AGE, "milestone_id"), as_of)


def issue_to_merge_by_milestone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue-to-merge pairs and mean hours per milestone."""
    return breakdowns.issue_to_merge_by_milestone(
        _fact(spark, source_dir, *MERGE_PAIR, "milestone_id"), _issues(spark, source_dir, *ISSUE_SIDE)
    )


def issue_to_merge_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue-to-merge pairs and mean hours per UTC month of the merge."""
    return breakdowns.issue_to_merge_by_month(
        _fact(spark, source_dir, *MERGE_PAIR), _issues(spark, source_dir, *ISSUE_SIDE)
    )


def milestone_pr_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-milestone pull-request overview."""
    return breakdowns.milestone_pr_summary(
        _fact(spark, source_dir, "milestone_id", "state", "merged_at", "additions", "deletions")
    )


def author_pr_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-author pull-request overview."""
    return breakdowns.author_pr_summary(
        _fact(spark, source_dir, "user_id", "state", "merged_at", "additions", "deletions", "comments")
    )


def top_authors_by_lines(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most lines changed."""
    return breakdowns.top_authors_by_lines(_fact(spark, source_dir, "user_id", "additions", "deletions"), k)


def open_pr_age_buckets(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Open pull requests per age band at ``as_of``."""
    return breakdowns.open_pr_age_buckets(_fact(spark, source_dir, *OPEN_AGE), as_of)


def merged_prs_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged pull requests per UTC day."""
    return breakdowns.merged_prs_per_day(_fact(spark, source_dir, "state", "merged_at"))


def pr_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pull requests created, closed and merged per UTC month."""
    return breakdowns.pr_monthly_activity(_fact(spark, source_dir, "state", "created_at", "closed_at", "merged_at"))


def merged_prs_without_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged pull requests without an issue of their number."""
    return breakdowns.merged_prs_without_issue(
        _fact(spark, source_dir, "issue_no", "state", "merged_at"), _issues(spark, source_dir, "issue_no")
    )


def issues_without_pr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues whose number belongs to no pull request."""
    return breakdowns.issues_without_pr(
        _fact(spark, source_dir, "issue_no"), _issues(spark, source_dir, "issue_no", "state", "created_at")
    )


def closed_unmerged_share_by_milestone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of closed pull requests closed without a merge, per milestone."""
    return breakdowns.closed_unmerged_share_by_milestone(_fact(spark, source_dir, "milestone_id", "state", "merged_at"))


def issue_state_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current issues per (state, state_reason)."""
    return metrics.issue_state_reason_counts(_issues(spark, source_dir, "state", "state_reason"))


def issue_close_hours_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and lower-median hours to close, per closing reason."""
    return metrics.issue_close_hours_by_reason(
        _issues(spark, source_dir, "state", "state_reason", "created_at", "closed_at")
    )


# -- labels ----------------------------------------------------------------

def label_share_by_milestone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label's share of its milestone's label assignments."""
    prs = read_pull_requests(spark, source_dir)
    fact = model.fact_pull_requests(prs, ["milestone_id"])
    return label_analyses.label_share_by_milestone(model.dim_labels(prs), fact)


def top_labels_per_milestone(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most used labels of each milestone."""
    prs = read_pull_requests(spark, source_dir)
    return label_analyses.top_labels_per_milestone(
        model.dim_labels(prs), model.fact_pull_requests(prs, ["milestone_id"]), k
    )


def label_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of labels used on the same pull request, and how often."""
    return label_analyses.label_cooccurrence(_labels(spark, source_dir))


def lines_per_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pull requests per label and their lines changed."""
    prs = read_pull_requests(spark, source_dir)
    fact = model.fact_pull_requests(prs, ["additions", "deletions"])
    return label_analyses.lines_per_label(model.dim_labels(prs), fact)


def label_color_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label ids seen with more than one colour or name."""
    return label_analyses.label_color_conflicts(read_pull_requests(spark, source_dir))


# -- data quality ----------------------------------------------------------

def timestamp_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence, parse failures and offset use of the raw time text."""
    return quality.timestamp_conformance(read_pull_requests(spark, source_dir), read_issues(spark, source_dir))


def constraint_violations_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue rows breaking each consistency rule."""
    return quality.constraint_violations_issues(_issues(spark, source_dir))


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and repeat profile of the three raw exports."""
    return quality.key_uniqueness_report(
        read_pull_requests(spark, source_dir), read_issues(spark, source_dir), read_json_lines(spark, source_dir)
    )


def missing_values_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw pull requests with sentinels nulled, counters filled and milestone-less rows dropped."""
    return quality.missing_values_cleanup(read_pull_requests(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and stale rows in both exports."""
    return quality.late_arrivals(read_pull_requests(spark, source_dir), read_issues(spark, source_dir))


def pr_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version summary of pull requests exported more than once."""
    return quality.pr_version_history(read_pull_requests(spark, source_dir))


def duplicate_issue_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue numbers held by several issue ids."""
    return quality.duplicate_issue_numbers(read_issues(spark, source_dir))


# -- history ---------------------------------------------------------------

# Instant of the default past snapshot.
SNAPSHOT_AT = "2023-01-01T00:00:00Z"


def model_snapshot_as_of(spark: SparkSession, source_dir: str, t=SNAPSHOT_AT) -> DataFrame:
    """The fact table as it stood at ``t``."""
    return history.model_snapshot_as_of(read_pull_requests(spark, source_dir), t)


def open_pr_age_history(spark: SparkSession, source_dir: str, first: str = "2019-02-01",
                        last: str = "2025-01-01") -> DataFrame:
    """Open pull requests and their mean age at each month start."""
    return history.open_pr_age_history(spark, read_pull_requests(spark, source_dir), first, last)


# -- JSON Lines export ---------------------------------------------------

def _checked_export(spark: SparkSession, source_dir: str, root: str | None) -> DataFrame:
    """The export's lines, checked once and stored; the bad ones also go to a table of their own."""
    checked = _refreshed(spark, "export_lines", json_lines.checked_lines(read_json_lines(spark, source_dir)), root)
    storage.write_table(json_lines.bad_lines(checked), storage.fresh_location(spark, "quarantine", root))
    return checked


def read_pr_json_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Good lines of the JSON Lines export as typed nested records; its bad lines are stored."""
    return json_lines.good_records(_checked_export(spark, source_dir, root))


def quarantine_pr_json_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The export's bad lines with their reason, stored as their own table and read back."""
    path = storage.fresh_location(spark, "quarantine_pr_json_lines", root)
    storage.write_table(json_lines.quarantine(read_json_lines(spark, source_dir)), path)
    return storage.read_table(spark, path)


def type_conformance_pr_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared JSON leaf: values present and values of the wrong type."""
    return json_lines.type_conformance(read_json_lines(spark, source_dir))


# Column types that a relational warehouse expects of the pull-request export.
EXPECTED_TYPES = {
    "id": "bigint", "number": "int", "additions": "int", "deletions": "int", "user.id": "int", "milestone.id": "int",
    "comments": "smallint", "changed_files": "smallint", "title": "varchar(256)", "draft": "boolean",
    "created_at": "timestamp", "updated_at": "timestamp", "closed_at": "timestamp", "merged_at": "timestamp",
}


def type_check_against_schema(spark: SparkSession, source_dir: str, expected: dict = EXPECTED_TYPES) -> DataFrame:
    """Values of the pull-request export that do not fit the column types of the warehouse."""
    return type_checks.check_types(read_pull_requests(spark, source_dir), expected)


# -- storage ---------------------------------------------------------------

def warehouse_folder(spark: SparkSession, root: str | None = None) -> str:
    """The fixed folder of the stored warehouse model under the shared root."""
    return storage.table_folder(spark, "warehouse", root)


def build_warehouse_model(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the three model tables, store them (replacing earlier ones) and count what was stored."""
    return warehouse.build_warehouse(
        spark, read_pull_requests(spark, source_dir), read_issues(spark, source_dir), warehouse_folder(spark, root)
    )


def write_model_roundtrip(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Store the model in ``folder`` (a fresh one by default), compare it with the built one and report key figures."""
    folder = folder or storage.fresh_location(spark, "model_roundtrip")
    prs = read_pull_requests(spark, source_dir)
    built = model.build_model(prs, read_issues(spark, source_dir))
    paths = warehouse.store_model(spark, built, folder)
    warehouse.check_stored(spark, built, paths)
    return warehouse.roundtrip_figures(spark, paths)


def write_model_partitioned(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the fact table by creation month, register it, and count rows per month read back."""
    path = path or storage.table_folder(spark, "fact_pull_requests_by_month")
    table = warehouse.store_partitioned_fact(spark, _fact(spark, source_dir), path)
    return warehouse.partition_counts(table)


def catalog_warehouse_model(spark: SparkSession, source_dir: str, database: str = "devpulse",
                            root: str | None = None) -> DataFrame:
    """Store and register the three model tables in one catalog database, and describe their columns."""
    tables = model.build_model(read_pull_requests(spark, source_dir), read_issues(spark, source_dir))
    catalog.register_tables(spark, tables, database, storage.table_folder(spark, f"catalog_{database}", root))
    return catalog.describe_columns(spark, database, list(tables))


# -- refreshes -------------------------------------------------------------

def _refreshed(spark: SparkSession, name: str, df: DataFrame, root: str | None) -> DataFrame:
    path = storage.fresh_location(spark, name, root)
    storage.write_table(df, path)
    return storage.read_table(spark, path, df.schema)


def refresh_model(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact table refreshed with the JSON Lines export; the result and the export's bad lines are stored."""
    winners = refresh.export_winners(_checked_export(spark, source_dir, root))
    out = refresh.refresh_fact(_fact(spark, source_dir), refresh.shape_refresh_rows(winners))
    return _refreshed(spark, "refresh_model", out, root)


def refresh_dim_labels(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The label bridge refreshed with the JSON Lines export, stored at a new location."""
    winners = refresh.export_winners(json_lines.checked_lines(read_json_lines(spark, source_dir)))
    out = refresh.refresh_labels(_labels(spark, source_dir), winners)
    return _refreshed(spark, "refresh_dim_labels", out, root)


def refresh_by_daily_file(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the daily export files one by one; ``state_dir`` keeps progress for resuming."""
    state_dir = state_dir or storage.fresh_location(spark, "refresh_by_daily_file")
    return refresh.apply_daily_files(spark, _fact(spark, source_dir), read_json_lines(spark, source_dir), state_dir)


def refresh_dim_issues(spark: SparkSession, source_dir: str, t: str = "2024-07-01T00:00:00Z",
                       root: str | None = None) -> DataFrame:
    """The issue dimension stored at ``t``, refreshed with what was exported since, and each row's change."""
    issues, is_new = read_issues(spark, source_dir), F.coalesce(F.col("exported_at") >= as_instant(t), F.lit(False))
    old = _refreshed(spark, "dim_issues", model.dim_issues(issues.where(~is_new)), root)
    return _refreshed(spark, "refresh_dim_issues", refresh.refresh_dim_issues(old, issues.where(is_new)), root)


def scheduled_warehouse_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply both exports year by year to the stored model and report every batch.

    ``state_dir`` keeps the tables and the batches applied; a job that runs regularly passes the same
    one each time.  By default a new one is made.
    """
    state_dir = state_dir or storage.fresh_location(spark, "scheduled_warehouse_refresh")
    return scheduled.apply_yearly_exports(read_pull_requests(spark, source_dir), read_issues(spark, source_dir), state_dir)


def incremental_activity_report(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """The activity report from running totals, after applying the years of both exports not applied yet."""
    state_dir = state_dir or storage.fresh_location(spark, "incremental_activity_report")
    scheduled.apply_yearly_exports(read_pull_requests(spark, source_dir), read_issues(spark, source_dir), state_dir)
    return running_report.report(spark, state_dir, as_of)


def rotate_encryption_keys(spark: SparkSession, source_dir: str, old_key, new_key, root: str | None = None) -> DataFrame:
    """Store the issues with confidential columns sealed under one master key, then change to another.

    Returns the rows as stored, each with its data key under the new master key.
    """
    columns = protect.CONFIDENTIAL_ISSUE_COLUMNS
    sealed, keys = protect.seal_columns(_issues(spark, source_dir, *columns), columns, old_key, "issue_id")
    rows = _refreshed(spark, "sealed_issues", sealed, root)
    keys = _refreshed(spark, "data_keys", keys, root)
    rotated = _refreshed(spark, "data_keys", protect.rotate_master_key(keys, old_key, new_key), root)
    return rows.join(rotated, "key_id").select("issue_id", *columns, "key_id", "data_key")


def predict_merge_hours(spark: SparkSession, source_dir: str, t: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Hours to merge forecast for the pull requests opened since ``t``, learned from the merges before."""
    prs = model.current_pull_requests(read_pull_requests(spark, source_dir), ["id", "state", "created_at", "merged_at", "user"])
    return merge_forecast.predict_merge_hours(prs.select(
        F.col("id").alias("pr_id"), "state", parse_time("created_at").alias("created_at"), parse_time("merged_at").alias("merged_at"),
        F.col("user.id").alias("user_id"), F.col("user.type").alias("user_type")), t)


# -- further breakdowns ------------------------------------------------------

def pr_close_hours_by_author(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed pull requests per author with mean and exact lower-median hours to close."""
    return breakdowns.pr_close_hours_by_author(_fact(spark, source_dir, "user_id", "state", "created_at", "closed_at"))


def issue_reopen_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per milestone, issues and the share whose history shows a reopen after a close."""
    return history.issue_reopen_rate(read_issues(spark, source_dir))


# -- reviews and developments over months ------------------------------------

def pr_review_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours each pull request waited for its first review and first approval by others."""
    return reviews.pr_review_latency(_fact(spark, source_dir, "created_at", "user_id"), read_pr_reviews(spark, source_dir))


def reviewer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, pull requests, lines and share of all reviews per month and reviewer."""
    fact = _fact(spark, source_dir, "user_id", "additions", "deletions")
    return reviews.reviewer_load(fact, read_pr_reviews(spark, source_dir))


def contributor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly cohort of first-time authors, how many came back in each later month."""
    return progress.contributor_retention(_fact(spark, source_dir, "created_at", "user_id"))


def milestone_burndown(
    spark: SparkSession, source_dir: str, first: str = "2019-02-01", last: str = "2025-01-01"
) -> DataFrame:
    """Issues opened, closed and remaining of each milestone at every month start."""
    issues = _issues(spark, source_dir, "milestone_id", "state", "created_at", "closed_at")
    return progress.milestone_burndown(issues, first, last)


def label_churn_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels added and removed between consecutive versions of each pull request."""
    return progress.label_churn_by_version(read_pull_requests(spark, source_dir))


def merge_lead_time_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, mean hours a merged pull request spent waiting for review, in review and until its merge."""
    merged = metrics.filter_merged_prs(_fact(spark, source_dir, "state", "created_at", "merged_at", "user_id"))
    return reviews.merge_lead_time_stages(merged, read_pr_reviews(spark, source_dir))


# -- dimensions and history of the fact table ---------------------------------

def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names of all people and bots seen in any export."""
    return dimensions.dim_users(
        read_pull_requests(spark, source_dir), read_issues(spark, source_dir), read_pr_reviews(spark, source_dir))


def dim_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number, title, state and due time of every milestone."""
    return dimensions.dim_milestones(read_pull_requests(spark, source_dir), read_issues(spark, source_dir))


def fact_pull_requests_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state each pull request had in the fact table, with its period."""
    return history.fact_pull_requests_history(read_pull_requests(spark, source_dir))


def quality_gated_warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the model from the records that pass all checks, and the others in a quarantine."""
    folder = storage.table_folder(spark, "gated_warehouse", root)
    return gated_load.load(read_pull_requests(spark, source_dir), read_issues(spark, source_dir), folder)


def erase_people_from_exports(
    spark: SparkSession, source_dir: str, people: tuple = (10000, 10038), root: str | None = None
) -> DataFrame:
    """Write a new version of all exports without the given people, and rebuild the warehouse from it."""
    folder = storage.fresh_location(spark, "erased_exports", root)
    return erasure.erase_people(spark, source_dir, frozenset(people), folder)

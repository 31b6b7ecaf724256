"""Properties of the library on small rows built here, odd ones included, and on the tables.

These cover what the SQL comparison cannot: tie-free version choices on
hand-made histories, idempotence, round trips, time-zone independence,
rank bounds of approximate quantiles and the shape of the physical plans.
"""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from devpulse import jobs, schemas
from devpulse.plans import history, metrics, model, protect, warehouse
from tests.compare import assert_same, spark_rows


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _pr(id_, updated, exported, state="open", merged=None, number=1, labels=None, additions=1, deletions=1,
        milestone=None, created="2024-01-01T00:00:00Z"):
    return Row(
        id=id_, number=number, node_id="n", state=state, title="t", body=None, created_at=created,
        updated_at=updated, closed_at=merged, merged_at=merged, draft=False, comments=0, commits=1,
        additions=additions, deletions=deletions, changed_files=1, user=Row(id=7, login="u", type="User"),
        milestone=milestone, labels=labels, exported_at=_ts(exported),
    )


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PULL_REQUESTS)


def test_version_rule_on_made_up_history(spark):
    rows = [
        # id 1: a stale open version exported after the newer closed one.
        _pr(1, "2024-02-01T00:00:00Z", "2024-02-02T00:00:00", "closed", "2024-02-01T00:00:00Z"),
        _pr(1, "2024-01-15T00:00:00Z", "2024-03-01T00:00:00", "open"),
        # id 2: unparsable update time ranks last; an exact repeat changes nothing.
        _pr(2, "not a time", "2024-05-01T00:00:00", "open"),
        _pr(2, "2024-01-01T00:00:00+01:00", "2024-01-02T00:00:00", "closed"),
        _pr(2, "2024-01-01T00:00:00+01:00", "2024-01-02T00:00:00", "closed"),
        # id 3: same update time, the later export wins.
        _pr(3, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00", "open"),
        _pr(3, "2024-01-01T00:00:00Z", "2024-01-03T00:00:00", "OPEN"),
    ]
    fact = {r.pr_id: r for r in model.fact_pull_requests(_raw(spark, rows)).collect()}
    assert fact[1].state == "closed"
    assert fact[2].state == "closed"
    assert fact[3].state == "OPEN"
    assert len(fact) == 3


def test_time_rule_rejects_odd_text(spark):
    texts = ["2024-03-01T00:00:00Z", "2024-03-01T02:00:00+02:00", "2024-03-01T00:00:00.5Z", "", "NULL",
             "2024-02-30T00:00:00Z", "2024-03-01T25:00:00Z", None, "2024-03-01 00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from devpulse.functions.time import parse_time

    got = [r[0] for r in df.select(F.unix_seconds(parse_time("t"))).collect()]
    assert got[0] == got[1] == 1709251200
    assert got[2:] == [None] * 7


def test_dedup_is_idempotent(spark, sf_dir):
    once = jobs.dedup_pull_requests(spark, sf_dir)
    twice = model.dedup_pull_requests(once)
    assert_same(spark_rows(twice), spark_rows(once))


def test_shares_sum_to_one_hundred(spark, sf_dir):
    counts = jobs.label_counts(spark, sf_dir)
    total = counts.agg(F.sum("label_count")).first()[0]
    unrounded = sum(r.label_count / total * 100 for r in counts.collect())
    assert math.isclose(unrounded, 100.0, rel_tol=1e-9)


def _rank_bounds(values, v):
    values = sorted(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_error(spark, folder):
    from tests.conftest import data_root

    src = os.path.join(data_root(), folder)
    hours = [r.hours for r in jobs.issue_to_merge_hours(spark, src).collect() if r.hours is not None]
    row = jobs.approx_merge_hours_percentiles(spark, src).first()
    n = len(hours)
    assert row.n == n
    for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert v in set(hours)
        lo, hi = _rank_bounds(hours, v)
        target = math.ceil(q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_milestone_median_within_rank_error(spark, sf_dir):
    totals = [r.total_lines for r in jobs.milestone_line_totals(spark, sf_dir).collect()
              if r.total_lines is not None]
    row = jobs.milestone_line_stats_approx(spark, sf_dir).first()
    n = len(totals)
    assert math.isclose(row.avg_lines, sum(totals) / n)
    assert row.median_lines in {float(t) for t in totals}
    lo, hi = _rank_bounds(totals, row.median_lines)
    target = math.ceil(n / 2)
    assert lo - 0.1 * n <= target <= hi + 0.1 * n


def test_empty_input_gives_null_answers(spark):
    empty_prs = _raw(spark, [])
    empty_issues = spark.createDataFrame([], schemas.RAW_ISSUES)
    fact = model.fact_pull_requests(empty_prs)
    issues = model.dim_issues(empty_issues)
    assert metrics.avg_open_pr_age(fact, "2025-03-01T00:00:00Z").first()[0] is None
    assert metrics.avg_issue_to_merge(fact, issues).first()[0] is None
    assert metrics.milestone_line_stats(fact).collect() == [Row(avg_lines=None, median_lines=None)]
    assert metrics.top_labels(model.dim_labels(empty_prs)).count() == 0


def test_answers_do_not_depend_on_session_time_zone(spark, sf_dir):
    names = ["issue_to_merge_by_month", "merged_prs_per_day", "pr_monthly_activity", "avg_issue_to_merge",
             "open_pr_age_history", "activity_report", "write_model_partitioned"]
    utc = {n: spark_rows(getattr(jobs, n)(spark, sf_dir)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        for n in names:
            assert_same(spark_rows(getattr(jobs, n)(spark, sf_dir)), utc[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encryption_round_trip_and_wrong_key(spark, small_dir):
    # Both keys are made up for the test.
    key = b"k" * 32
    other = b"x" * 32
    issues = jobs.dim_issues(spark, small_dir)
    sealed = protect.encrypt_columns(issues, ["title", "url"], key)
    assert dict(sealed.dtypes)["title"] == "binary"
    rows = sealed.select(F.length("title").alias("n"), F.length(F.col("title").cast("string")).alias("m")).first()
    assert rows.n >= 28
    opened = protect.decrypt_columns(sealed, ["title", "url"], key)
    assert_same(spark_rows(opened), spark_rows(issues))
    with pytest.raises(Exception):
        protect.decrypt_columns(sealed, ["title", "url"], other).collect()


def test_roundtrip_reads_back_what_was_written(spark, small_dir, tmp_path):
    figures = jobs.write_model_roundtrip(spark, small_dir, str(tmp_path / "model"))
    assert {r.table_name for r in figures.collect()} == {"fact_pull_requests", "dim_issues", "dim_labels"}
    back = spark.read.parquet(str(tmp_path / "model" / "fact_pull_requests"))
    built = jobs.fact_pull_requests(spark, small_dir)
    assert back.schema.simpleString() == built.schema.simpleString()
    assert_same(spark_rows(back), spark_rows(built))


def test_partitioned_fact_month_slice(spark, small_dir, tmp_path):
    from devpulse.plans import warehouse

    counts = jobs.write_model_partitioned(spark, small_dir, str(tmp_path / "by_month")).collect()
    fact = jobs.fact_pull_requests(spark, small_dir)
    assert sum(r.n_rows for r in counts) == fact.count()
    month = next(r.created_month for r in counts if r.created_month is not None)
    got = warehouse.month_slice(spark, month).drop("created_month")
    want = warehouse.with_created_month(fact).where(F.col("created_month") == month).drop("created_month")
    assert_same(spark_rows(got), spark_rows(want))


def test_build_warehouse_model_replaces_on_rerun(spark, small_dir, tmp_path):
    first = sorted(jobs.build_warehouse_model(spark, small_dir, str(tmp_path)).collect())
    second = sorted(jobs.build_warehouse_model(spark, small_dir, str(tmp_path)).collect())
    assert first == second


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["activity_report", "fact_pull_requests", "label_cooccurrence",
                                  "read_pr_json_export", "open_pr_age_history", "issue_close_hours_by_reason",
                                  "late_arrivals", "type_conformance_pr_json"])
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_labels_plans_a_bounded_top_k(spark, small_dir):
    plan = jobs.top_labels(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scans_prune_columns(spark, small_dir):
    plan = jobs.avg_open_pr_age(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "labels" not in plan


def test_answers_ignore_order_partitioning_and_exact_repeats(spark, small_dir):
    from devpulse.sources import read_issues, read_pull_requests

    prs = read_pull_requests(spark, small_dir)
    issues = read_issues(spark, small_dir)

    def report(p, i):
        return spark_rows(metrics.activity_report(
            model.fact_pull_requests(p), model.dim_issues(i), model.dim_labels(p), "2025-03-01T00:00:00Z"))

    base = report(prs, issues)
    shuffled_prs = prs.unionByName(prs.limit(50)).repartition(7).orderBy(F.rand(3))
    shuffled_issues = issues.unionByName(issues.limit(50)).repartition(3)
    assert_same(report(shuffled_prs, shuffled_issues), base)


def test_metrics_on_the_stored_model(spark, small_dir, tmp_path):
    from devpulse.plans import warehouse

    jobs.build_warehouse_model(spark, small_dir, str(tmp_path))
    stored = warehouse.read_model(spark, jobs.warehouse_folder(spark, str(tmp_path)))
    got = metrics.avg_issue_to_merge(stored["fact_pull_requests"], stored["dim_issues"])
    assert_same(spark_rows(got), spark_rows(jobs.avg_issue_to_merge(spark, small_dir)))


@pytest.mark.parametrize("name", ["activity_report", "milestone_line_stats", "issue_close_hours_by_reason",
                                  "label_cooccurrence", "open_pr_age_history", "late_arrivals",
                                  "type_conformance_pr_json", "top_labels_per_milestone"])
def test_building_a_query_runs_no_job(spark, small_dir, name):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    getattr(jobs, name)(spark, small_dir)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_reopened_issues(spark):
    # Made-up histories: closed then open; closed with an unparsable time; marked as reopened.
    def version(i, updated, state, day, reason=None):
        return {"id": i, "updated_at": updated, "state": state, "state_reason": reason, "exported_at": dt.datetime(2025, 1, day)}

    rows = [version(1, "2024-01-01T00:00:00Z", "closed", 1), version(1, "2024-01-02T00:00:00Z", "open", 2),
            version(2, "2024-01-01T00:00:00Z", "open", 1), version(2, "unknown", "closed", 2),
            version(3, "2024-01-01T00:00:00Z", "open", 1, "reopened"), version(4, "2024-01-01T00:00:00Z", "open", 1)]
    raw = spark.createDataFrame([[r.get(c) for c in schemas.RAW_ISSUES.names] for r in rows], schemas.RAW_ISSUES)
    [total] = history.issue_reopen_rate(raw).collect()
    assert (total.issues, total.reopened_issues) == (4, 2)


def test_stored_model_is_compared_with_the_built_one(spark, small_dir, tmp_path):
    built = model.build_model(jobs.read_pull_requests(spark, small_dir), jobs.read_issues(spark, small_dir))
    paths = warehouse.store_model(spark, built, str(tmp_path))
    warehouse.check_stored(spark, built, paths)
    for name, table in built.items():
        altered = {**built, name: table.union(table.limit(1))}
        with pytest.raises(ValueError, match=name):
            warehouse.check_stored(spark, altered, paths)

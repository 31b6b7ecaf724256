"""Scheduled refreshes, tables in key ranges, type checks and the catalog."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Row

from devpulse import jobs, schemas
from devpulse.plans import (
    gated_load,
    merge_forecast,
    metrics,
    model,
    protect,
    running_report,
    scheduled,
    type_checks,
)
from devpulse.sources import read_issues, read_json_lines, read_pull_requests
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root


def folders(path):
    return sorted(str(p.relative_to(path)) for p in path.glob("tables/*/*/key_range=*"))


def record(schema, number, year, **values):
    """A made-up raw record, open since 2018, of an export in the given year."""
    times = dict.fromkeys(["created_at", "updated_at"], "2018-01-01T00:00:00Z")
    return Row(**dict.fromkeys(schema.names) | {"id": number, "number": number, "state": "open"} | times
               | {"exported_at": dt.datetime(year, 6, 1)} | values)


def test_a_report_before_the_first_totals_has_no_values(spark, tmp_path):
    issues = spark.createDataFrame([record(schemas.RAW_ISSUES, 1, 2018)], schemas.RAW_ISSUES)
    prs = spark.createDataFrame([], schemas.RAW_PULL_REQUESTS)
    scheduled.apply_yearly_exports(prs, issues, str(tmp_path))
    found = running_report.report(spark, str(tmp_path), jobs.REPORT_AS_OF)
    built = metrics.activity_report(*model.build_model(prs, issues).values(), jobs.REPORT_AS_OF)
    assert_same(spark_rows(found), spark_rows(built))


def test_the_first_year_may_hold_issues_alone(spark, tmp_path):
    issues = spark.createDataFrame([record(schemas.RAW_ISSUES, 1, 2018)], schemas.RAW_ISSUES)
    prs = spark.createDataFrame([record(schemas.RAW_PULL_REQUESTS, 1, 2019)], schemas.RAW_PULL_REQUESTS)
    report = scheduled.apply_yearly_exports(prs, issues, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == {
        (2018, "fact_pull_requests", 0, 0, 0), (2018, "dim_issues", 1, 0, 1), (2018, "dim_labels", 0, 0, 0),
        (2019, "fact_pull_requests", 1, 0, 1), (2019, "dim_issues", 0, 0, 1), (2019, "dim_labels", 0, 0, 0)}


@pytest.mark.parametrize("merge_after", [1, 100])
def test_a_batch_stores_only_the_rows_it_changes(spark, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(scheduled, "MERGE_AFTER", merge_after)
    # The second year brings a newer version of 1, a stale one of 2 and a new row; the third a version without a time.
    later, stale = ({"updated_at": f"{y}-05-01T00:00:00Z"} for y in (2019, 2017))
    prs = [record(schemas.RAW_PULL_REQUESTS, *r[:2], **r[2]) for r in [
        *[(i, 2018, {}) for i in range(20)], (None, 2018, {}), (1, 2019, later | {"state": "closed", "merged_at": "2019-05-01T00:00:00Z"}),
        (2, 2019, stale), (None, 2019, later), (50, 2019, {}), (1, 2020, {"updated_at": None})]]
    prs = spark.createDataFrame(prs, schemas.RAW_PULL_REQUESTS)
    issues = spark.createDataFrame([record(schemas.RAW_ISSUES, 1, 2018)], schemas.RAW_ISSUES)
    report = scheduled.apply_yearly_exports(prs, issues, str(tmp_path)).where("table_name = 'fact_pull_requests'")
    assert {tuple(r)[2:] for r in report.collect()} == {(21, 0, 21), (1, 2, 22), (0, 0, 22)}
    for name, built in model.build_model(prs, issues).items():
        assert_same(spark_rows(scheduled.stored_model(spark, str(tmp_path))[name]), spark_rows(built))
    assert_same(spark_rows(running_report.report(spark, str(tmp_path), jobs.REPORT_AS_OF)),
                spark_rows(metrics.activity_report(*model.build_model(prs, issues).values(), jobs.REPORT_AS_OF)))
    if merge_after == 100:
        files = tmp_path.glob("tables/fact_pull_requests/*/key_range=*/*.parquet")
        assert spark.read.parquet(*map(str, files)).count() == 24


def test_types_are_checked_at_any_depth(spark):
    rows = [("12", 3.0, 40000, "ab  ", {"n": 1 << 40, "tags": [{"k": "1"}, {"k": "x"}, None]}, dt.datetime(2024, 1, 1)),
            ("1.0", 3.5, -5, "abc", {"n": 7, "tags": None}, None), (None, 1e300, None, None, None, None),
            ("+99999999999", float("nan"), 32767, "é" * 4, {"n": None, "tags": []}, None)]
    df = spark.createDataFrame(
        rows, "whole string, part double, small int, `te.xt` string, s struct<n: bigint, tags: array<struct<k: string>>>, t timestamp")
    expected = {"whole": "int", "part": "bigint", "small": "smallint", "te.xt": "varchar(4)", "s.n": "int",
                "s.tags.k": "bigint", "t": "timestamp", "again": "double"}
    found = type_checks.check_types(df.withColumn("again", df.part), expected)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "whole": ("int", 3, 2), "part": ("bigint", 4, 3), "small": ("smallint", 3, 1), "te.xt": ("varchar(4)", 3, 0),
        "s.n": ("int", 2, 1), "s.tags.k": ("bigint", 2, 1), "t": ("timestamp", 1, 0), "again": ("double", 4, 0)}
    assert {tuple(r)[2:] for r in type_checks.check_types(df.limit(0), {"s.tags.k": "int", "s.n": "int"}).collect()} == {(0, 0)}
    for path in ("missing", "s.x", "small.x"):
        with pytest.raises(ValueError, match=path):
            type_checks.check_types(df, {path: "int"})


def test_reading_the_export_stores_its_bad_lines(spark, small_dir, tmp_path):
    good = [r.line_id for r in jobs.read_pr_json_export(spark, small_dir, root=str(tmp_path)).select("line_id").collect()]
    [folder] = (tmp_path / "devpulse" / "quarantine").iterdir()
    bad = [r.line_id for r in spark.read.parquet(str(folder)).collect()]
    assert bad and sorted(good + bad) == sorted(r.line_id for r in read_json_lines(spark, small_dir).select("line_id").collect())


def test_the_catalog_is_replaced_on_a_rerun(spark, small_dir, tmp_path):
    describe = lambda: spark_rows(jobs.catalog_warehouse_model(spark, small_dir, "upkeep_test", str(tmp_path)))
    first = describe()
    assert len(first) == 36 and {t.name for t in spark.catalog.listTables("upkeep_test")} == {r[0] for r in first}
    assert_same(describe(), first)


OLD_KEY, NEW_KEY = "k" * 32, "m" * 32  # made up for the tests


def test_keys_rotate_without_touching_the_rows(spark, small_dir, tmp_path):
    rotated = jobs.rotate_encryption_keys(spark, small_dir, OLD_KEY, NEW_KEY, str(tmp_path))
    issues = jobs.dim_issues(spark, small_dir).select("issue_id", "title", "url")
    keys = rotated.select("key_id", "data_key").distinct()
    assert 1 < keys.count() <= protect.DATA_KEYS
    sealed = rotated.drop("data_key")
    assert_same(spark_rows(protect.open_columns(sealed, keys, ["title", "url"], NEW_KEY)), spark_rows(issues))
    with pytest.raises(Exception, match="AES"):
        protect.open_columns(sealed, keys, ["title", "url"], OLD_KEY).collect()
    [rows] = (tmp_path / "devpulse" / "sealed_issues").iterdir()
    assert_same(spark_rows(spark.read.parquet(str(rows))), spark_rows(sealed.select("issue_id", "title", "url", "key_id")))


def test_no_plan_shows_a_key(spark, small_dir):
    issues = jobs.dim_issues(spark, small_dir).select("issue_id", "title")
    sealed, keys = protect.seal_columns(issues, ["title"], OLD_KEY, "issue_id")
    frames = [protect.encrypt_columns(issues, ["title"], OLD_KEY), sealed, keys, protect.rotate_master_key(keys, OLD_KEY, NEW_KEY)]
    frames[0].collect()
    for df in frames:
        plan = df._jdf.queryExecution().toString().lower()
        for key in (OLD_KEY, NEW_KEY):
            assert key not in plan and key.encode().hex() not in plan


def test_forecasts_beat_the_mean_and_use_only_what_is_known(spark):
    source = f"{data_root()}/sf0.1"
    found = jobs.predict_merge_hours(spark, source)
    rows = found.collect()
    assert all(r.predicted_hours > 0 and math.isfinite(r.predicted_hours) for r in rows)
    past = jobs.filter_merged_prs(spark, source).where("merged_at < '2024-01-01'").selectExpr(
        "(unix_seconds(merged_at) - unix_seconds(created_at)) / 3600 AS h").where("h > 0")
    mean = past.selectExpr("avg(ln(h))").first()[0]
    real = [(math.log(r.predicted_hours), math.log(r.actual_hours)) for r in rows if r.actual_hours and r.actual_hours > 0]
    error = sum((p - y) ** 2 for p, y in real) / len(real)
    assert len(real) > 1000 and error < 0.95 * sum((mean - y) ** 2 for _, y in real) / len(real)


def test_forecasts_without_past_merges(spark):
    # Made-up pull requests: nothing merged before the date, then one author with a single merge.
    schema = "pr_id long, state string, created_at timestamp, merged_at timestamp, user_id long, user_type string"
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "open", day(5), None, None, None), (2, "closed", day(6), day(7), 5, "User")]
    forecast = lambda rows: {r.pr_id: (round(r.predicted_hours, 6), r.actual_hours) for r in
                             merge_forecast.predict_merge_hours(spark.createDataFrame(rows, schema), "2024-01-04T00:00:00Z").collect()}
    assert forecast(rows) == {1: (24.0, None), 2: (24.0, 24.0)}
    assert forecast([*rows, (3, "closed", day(1), day(3), 5, "User")]) == {1: (48.0, None), 2: (48.0, 24.0)}


def test_history_holds_every_snapshot(spark, small_dir):
    states = jobs.fact_pull_requests_history(spark, small_dir).cache()
    facts = schemas.FACT_COLUMNS
    assert_same(spark_rows(states.where("valid_to IS NULL").select(*facts)), spark_rows(jobs.fact_pull_requests(spark, small_dir)))
    for t in ("2020-06-01T00:00:00Z", "2023-01-01T00:00:00Z", "2024-11-11T11:11:11Z"):
        then = states.where(f"valid_from <= '{t}' AND (valid_to IS NULL OR valid_to > '{t}')").select(*facts)
        assert_same(spark_rows(then), spark_rows(jobs.model_snapshot_as_of(spark, small_dir, t)))
    rows = sorted(spark_rows(states), key=lambda r: (r[0], r[-2]))
    for a, b in zip(rows, rows[1:]):
        assert a[0] != b[0] or (a[-1] == b[-2] and a[:-2] != b[:-2])


def test_rejected_records_name_all_broken_rules(spark, tmp_path):
    # Made-up records: a good one, one that breaks every rule, one with the text NULL as a time.
    record = lambda **values: Row(**dict.fromkeys(schemas.RAW_PULL_REQUESTS.names) | {"state": "open"} | values)
    prs = spark.createDataFrame([record(id=1, created_at="2024-01-01T00:00:00Z"), record(id=2, merged_at="NULL"),
                                 record(id=3, closed_at="soon", state=None, title="é" * 257)], schemas.RAW_PULL_REQUESTS)
    issues = spark.createDataFrame([], schemas.RAW_ISSUES)
    for _ in range(2):
        found = {r[0]: tuple(r)[1:] for r in gated_load.load(prs, issues, str(tmp_path)).collect()}
        assert found == {"fact_pull_requests": (3, 1, 2), "dim_issues": (0, 0, 0), "dim_labels": (3, 1, 0)}
        assert [r.broken_rules for r in spark.read.parquet(str(tmp_path / "quarantine" / "pull_requests")).collect()] == [
            ["type", "not_null", "length"]]

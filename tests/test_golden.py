"""A small made-up export, small enough to work out by hand, read from multi-line JSON array files."""

import json

import pytest
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.plans import metrics, model, warehouse
from devpulse.sources import read_json_records

AS_OF = "2024-04-01T00:00:00Z"

BUG = {"id": 1, "name": "bug"}
FEATURE = {"id": 2, "name": "feature"}
DOCS = {"id": 3, "name": "docs", "description": "Documentation", "color": "0000ff", "node_id": "L3",
        "url": "https://example.org/labels/3", "default": True}
MERGED_103 = {"id": 103, "number": 3, "state": "closed", "created_at": "2024-03-01T00:00:00Z",
              "closed_at": "2024-03-03T00:00:00Z", "merged_at": "2024-03-03T00:00:00Z", "additions": 100,
              "deletions": 50, "milestone": {"id": 2}, "labels": [FEATURE]}

# Made-up pull requests: an exact repeat (103), a repeated label (102), a real null and the text
# NULL as merge times (104, 105), a null counter and null or empty label arrays.
PULL_REQUESTS = [
    {"id": 101, "number": 1, "state": "open", "created_at": "2024-03-22T00:00:00Z", "additions": 10,
     "deletions": 5, "comments": 2, "commits": 1, "changed_files": 3, "milestone": {"id": 1}, "user": {"id": 11},
     "labels": [BUG, DOCS]},
    {"id": 102, "number": 2, "state": "open", "created_at": "2024-03-30T12:00:00Z", "additions": 20,
     "deletions": 5, "milestone": {"id": 1}, "labels": [BUG, BUG]},
    MERGED_103,
    MERGED_103,
    {"id": 104, "number": 4, "state": "closed", "created_at": "2024-03-05T00:00:00Z",
     "closed_at": "2024-03-06T00:00:00Z", "merged_at": None, "additions": 7, "deletions": 3, "milestone": None,
     "labels": []},
    {"id": 105, "number": 5, "state": "closed", "created_at": "2024-03-07T00:00:00Z",
     "closed_at": "2024-03-10T00:00:00Z", "merged_at": "NULL", "additions": None, "deletions": 4,
     "milestone": {"id": 3}, "labels": None},
    {"id": 106, "number": 6, "state": "closed", "created_at": "2024-03-10T00:00:00Z",
     "closed_at": "2024-03-10T12:00:00Z", "merged_at": "2024-03-10T12:00:00Z", "additions": 300,
     "deletions": 100, "milestone": {"id": 4}, "labels": [BUG, {"id": 4, "name": "ci"}]},
    {"id": 107, "number": 7, "state": "closed", "created_at": "2024-03-30T18:00:00Z",
     "closed_at": "2024-03-31T12:00:00Z", "merged_at": "2024-03-31T12:00:00Z", "additions": 40,
     "deletions": 10, "milestone": None, "labels": [FEATURE]},
]

# Made-up issues: 203 is repeated exactly; 207 carries every field.
ISSUES = [
    {"id": 201, "number": 1, "state": "open", "created_at": "2024-03-20T00:00:00Z"},
    {"id": 203, "number": 3, "state": "closed", "created_at": "2024-02-28T00:00:00Z"},
    {"id": 203, "number": 3, "state": "closed", "created_at": "2024-02-28T00:00:00Z"},
    {"id": 204, "number": 4, "state": "closed", "created_at": "2024-03-04T00:00:00Z"},
    {"id": 205, "number": 5, "state": "closed", "created_at": "2024-03-06T00:00:00Z"},
    {"id": 207, "number": 7, "state": "closed", "created_at": "2024-03-30T12:00:00Z",
     "closed_at": "2024-03-31T12:00:00Z", "updated_at": "2024-03-31T13:00:00Z", "title": "Add export",
     "comments": 4, "closed_by": {"id": 11, "login": "user11"}, "url": "https://example.org/issues/7",
     "locked": False, "state_reason": "completed", "milestone": {"id": 2}, "user": {"id": 12}},
    {"id": 209, "number": 9, "state": "open", "created_at": "2024-03-25T00:00:00Z"},
]


@pytest.fixture()
def golden(spark, tmp_path):
    (tmp_path / "prs.json").write_text(json.dumps(PULL_REQUESTS, indent=2))
    (tmp_path / "issues.json").write_text(json.dumps(ISSUES, indent=2))
    prs = read_json_records(spark, str(tmp_path / "prs.json"), schema=schemas.RAW_PULL_REQUESTS)
    issues = read_json_records(spark, str(tmp_path / "issues.json"), schema=schemas.RAW_ISSUES)
    return prs, issues


def test_model_sizes(golden):
    prs, issues = golden
    assert prs.count() == 8 and issues.count() == 7
    assert model.fact_pull_requests(prs).count() == 7
    assert model.dim_issues(issues).count() == 6
    assert model.explode_labels(prs).count() == 9
    assert model.dim_labels(prs).count() == 7


def test_filters_and_join(golden):
    prs, issues = golden
    fact = model.fact_pull_requests(prs)
    assert {r.pr_id for r in metrics.filter_merged_prs(fact).collect()} == {103, 106, 107}
    pairs = metrics.pr_issue_join(fact, model.dim_issues(issues))
    assert {r.pr_id for r in pairs.collect()} == {103, 107}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_the_four_answers(spark, golden, zone):
    prs, issues = golden
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        fact, dims, labels = model.fact_pull_requests(prs), model.dim_issues(issues), model.dim_labels(prs)
        assert metrics.avg_open_pr_age(fact, AS_OF).first()[0] == pytest.approx(5.75)
        assert metrics.avg_issue_to_merge(fact, dims).first()[0] == pytest.approx(60.0)
        top = [(r.label_name, r.percentage) for r in metrics.top_labels(labels, 3).collect()]
        assert top == [("bug", 42.86), ("feature", 28.57), ("docs", 14.29)]
        totals = {r.milestone_id: r.total_lines for r in metrics.milestone_line_totals(fact).collect()}
        assert totals == {1: 40, 2: 150, 3: None, 4: 400, None: 60}
        stats = metrics.milestone_line_stats(fact).first()
        assert (stats.avg_lines, stats.median_lines) == (pytest.approx(162.5), 60.0)
        assigned = metrics.milestone_line_stats(fact, include_unassigned=False).first()
        assert (assigned.avg_lines, assigned.median_lines) == (pytest.approx(196.666667), 150.0)
        report = {(r.metric, r.label): r.value for r in metrics.activity_report(fact, dims, labels, AS_OF).collect()}
        assert report == {("avg_open_days", None): 5.75, ("avg_resolution_hours", None): 60.0,
                          ("percentage", "bug"): 42.86, ("percentage", "feature"): 28.57,
                          ("percentage", "docs"): 14.29, ("avg_lines", None): 162.5, ("median_lines", None): 60.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_from_two_json_files(spark, tmp_path):
    (tmp_path / "prs.json").write_text(json.dumps(PULL_REQUESTS, indent=2))
    (tmp_path / "issues.json").write_text(json.dumps(ISSUES, indent=2))
    paths = [str(tmp_path / name) for name in ("prs.json", "issues.json", "model")]
    for _ in range(2):  # a rerun replaces the stored tables
        report = {(r.metric, r.label): r.value for r in warehouse.report_from_json_files(spark, *paths, AS_OF).collect()}
        assert report == {("avg_open_days", None): 5.75, ("avg_resolution_hours", None): 60.0,
                          ("percentage", "bug"): 42.86, ("percentage", "feature"): 28.57,
                          ("percentage", "docs"): 14.29, ("avg_lines", None): 162.5, ("median_lines", None): 60.0}
    text = (tmp_path / "prs.json").read_text()
    (tmp_path / "prs.json").write_text(text[: len(text) // 2])  # cut short on purpose
    with pytest.raises(Exception, match="(?i)malformed"):
        warehouse.report_from_json_files(spark, *paths, AS_OF)


def test_every_milestone_null_and_labels_empty(spark, tmp_path):
    # Made-up export where no record has a milestone or a label.
    rows = [dict(r, milestone=None, labels=[]) for r in PULL_REQUESTS]
    (tmp_path / "bare.json").write_text(json.dumps(rows, indent=2))
    prs = read_json_records(spark, str(tmp_path / "bare.json"), schema=schemas.RAW_PULL_REQUESTS)
    assert model.dim_labels(prs).count() == 0
    assert model.fact_pull_requests(prs).where(F.col("milestone_id").isNotNull()).count() == 0

"""Removing people from the exports, on made-up lines and on the test tables."""

import json
import os

from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.plans import erasure
from devpulse.sources import exports
from tests.conftest import duck

IDS = frozenset({10000, 10038})


def test_people_are_removed_from_json_text():
    # Made-up export lines.
    clean = lambda text: erasure.without_people(text, IDS)
    assert clean('{"id": 1, "user": {"id": 10000, "login": "a}"}, "n": 1.10}') == '{"id": 1, "user": null, "n": 1.10}'
    assert clean('\ufeff [{"login": "a", "id": 10038}, {"id": 7, "login": "b"}]') == '\ufeff [null, {"id": 7, "login": "b"}]'
    assert clean('{"a": {"login": 1, "id": 10000, "b": {"login": 2, "id": 10038}}}') == '{"a": null}'
    unchanged = ['{"id": 10000, "login": "the record itself"}', '{"user": {"id": 10000}}', '{"user": {"id": "10000", "login": "a"}}',
                 '{"text": "{\\"id\\": 10000, \\"login\\": 1}"}', "12", f'{{"n": {"9" * 5000}, "m": 1e999}}', '{"a": {"id": true, "login": 1}}']
    assert [clean(text) for text in unchanged] == unchanged
    assert [clean(text) for text in ("", "{", '{"a": 1} x', '{"a": NaN}', "\ufeff\ufeff1", "[" * 200_000)] == [None] * 6


def test_broken_lines_that_name_a_person_go(spark):
    # Made-up lines; the last two are cut short.
    texts = [None, "", '{"user": {"id": 10000, "login": "ann"}}', '{"login": "ann"}', '{"user": {"login": "ann"', '{"user": {"login": "anna"']
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    got = {r.line_id: (r.text, r.erased, r.fate) for r in erasure.erase_from_lines(lines, IDS, F.array(F.lit("ann"))).collect()}
    assert got == {i: (t, False, "kept") for i, t in enumerate(texts)} | {2: ('{"user": null}', True, "kept"), 4: (texts[4], True, "removed")}


def test_exports_and_warehouse_without_people(spark, small_dir, tmp_path):
    got = {r.table_name: (r.erased_rows, r.n_rows) for r in jobs.erase_people_from_exports(spark, small_dir, root=str(tmp_path)).collect()}
    con = duck(small_dir)
    ids = "(10000, 10038)"
    for name, held in (("pull_requests", f'"user".id IN {ids}'), ("pr_reviews", f'"user".id IN {ids}'),
                       ("issues", f'"user".id IN {ids} OR closed_by.id IN {ids}')):
        assert got[name] == con.sql(f"SELECT count(*) FILTER (WHERE {held}), count(*) FROM {name}").fetchall()[0]
    [folder] = (tmp_path / "devpulse" / "erased_exports").iterdir()
    stored = exports.read_json_lines(spark, str(folder)).collect()
    assert len(stored) == got["pr_json_lines"][1]
    before = dict(con.sql("SELECT line_id, text FROM pr_json_lines").fetchall())
    changed = [r for r in stored if r.text != before[r.line_id]]
    assert got["pr_json_lines"][0] == len(changed) + len(before) - len(stored) > 0
    for r in changed:
        was, now = (json.loads(t.removeprefix("\ufeff")) for t in (before[r.line_id], r.text))
        assert {k for k in was if was[k] != now[k]} == {"user"} and was["user"]["id"] in IDS and now["user"] is None
    for name in ("fact_pull_requests", "dim_issues"):
        assert spark.read.parquet(os.path.join(folder, "warehouse", name)).where(F.col("user_id").isin(*IDS)).isEmpty()

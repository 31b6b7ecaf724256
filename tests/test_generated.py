"""Generated histories checked against brute-force answers computed in Python."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from devpulse import schemas
from devpulse.plans import model

UPDATED = st.one_of(
    st.integers(0, 5).map(lambda h: f"2024-01-01T0{h}:00:00Z"),
    st.just("2024-01-01T00:00:00.5Z"),
    st.just(""),
)
VERSION = st.tuples(
    st.integers(1, 4),
    UPDATED,
    st.integers(0, 3),
    st.sampled_from(["open", "closed", "OPEN", None]),
    st.one_of(st.none(), st.integers(0, 9)),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _row(v):
    id_, updated, exported_day, state, additions = v
    return Row(
        id=id_, number=id_, node_id="n", state=state, title="t", body=None, created_at="2024-01-01T00:00:00Z",
        updated_at=updated, closed_at=None, merged_at=None, draft=False, comments=0, commits=1,
        additions=additions, deletions=1, changed_files=1, user=Row(id=1, login="u", type="User"), milestone=None,
        labels=None, exported_at=dt.datetime(2024, 2, 1 + exported_day),
    )


def _parsed(text):
    if len(text) == 20 and text.endswith("Z"):
        return dt.datetime.fromisoformat(text[:-1])
    return None


@SETTINGS
@given(st.lists(VERSION, min_size=1, max_size=25))
def test_version_rule_matches_brute_force(spark, versions):
    df = spark.createDataFrame([_row(v) for v in versions], schemas.RAW_PULL_REQUESTS)
    got = {r.pr_id: (r.state, r.additions) for r in model.fact_pull_requests(df).collect()}
    for id_ in {v[0] for v in versions}:
        rows = [v for v in versions if v[0] == id_]

        def rank(v):
            p = _parsed(v[1])
            return (p is not None, p or dt.datetime.min, v[2])

        best = max(rank(v) for v in rows)
        allowed = {(v[3], v[4]) for v in rows if rank(v) == best}
        assert got[id_] in allowed

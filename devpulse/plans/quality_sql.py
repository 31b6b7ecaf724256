"""SQL (DuckDB dialect) stating the expected answers for the data-quality checks, over the raw export views."""

from devpulse.plans.model_sql import DIM_ISSUES_CTE, ts, with_ctes


def _time_profile(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {ts(column)} IS NULL) AS unparsable,
       count(*) FILTER (WHERE {ts(column)} IS NOT NULL AND regexp_matches({column}, '[+-][0-9]{{2}}:[0-9]{{2}}$'))
         AS offset_form
FROM {table}"""


TIMESTAMP_CONFORMANCE_SQL = "\nUNION ALL\n".join(
    [_time_profile("pull_requests", c) for c in ("created_at", "updated_at", "closed_at", "merged_at")]
    + [_time_profile("issues", c) for c in ("created_at", "updated_at", "closed_at")]
)

CONSTRAINT_VIOLATIONS_ISSUES_SQL = with_ctes(DIM_ISSUES_CTE) + """
SELECT rule, violations, checked FROM (
  SELECT 'milestone_not_null' AS rule, count(*) FILTER (WHERE milestone_id IS NULL) AS violations,
         count(*) AS checked FROM dim_issues
  UNION ALL SELECT 'title_max_256', count(*) FILTER (WHERE length(title) > 256), count(*) FROM dim_issues
  UNION ALL SELECT 'comments_non_negative', count(*) FILTER (WHERE comments < 0), count(*) FROM dim_issues
  UNION ALL SELECT 'closed_after_created', count(*) FILTER (WHERE closed_at < created_at), count(*) FROM dim_issues
  UNION ALL SELECT 'closed_has_time', count(*) FILTER (WHERE state = 'closed' AND closed_at IS NULL), count(*)
            FROM dim_issues) r"""


def _key_profile(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r)
         AS repeated_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows,
       (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys"""


KEY_UNIQUENESS_REPORT_SQL = "\nUNION ALL\n".join(
    [_key_profile("pull_requests", "id"), _key_profile("issues", "id"), _key_profile("pr_json_lines", "line_id")]
)

_STRING_COLUMNS = ("node_id", "state", "title", "body", "created_at", "updated_at", "closed_at", "merged_at")


def _clean(c: str) -> str:
    return f"CASE WHEN {c} = 'NULL' OR regexp_full_match({c}, '\\s*') THEN NULL ELSE {c} END AS {c}"


MISSING_VALUES_CLEANUP_SQL = f"""
SELECT id, number, {', '.join(_clean(c) for c in _STRING_COLUMNS[:4])},
       {', '.join(_clean(c) for c in _STRING_COLUMNS[4:])},
       draft, comments, commits, coalesce(additions, 0) AS additions, coalesce(deletions, 0) AS deletions,
       changed_files, "user", milestone, labels, exported_at
FROM pull_requests WHERE milestone IS NOT NULL"""


def _late_stale(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE exported_at > upd + INTERVAL 72 HOUR) AS late_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM (SELECT id, exported_at, {ts('updated_at')} AS upd FROM {table}) o
                                      WHERE o.id = r.id AND o.exported_at < r.exported_at AND o.upd > r.upd))
         AS stale_rows
FROM (SELECT id, exported_at, {ts('updated_at')} AS upd FROM {table}) r"""


LATE_ARRIVALS_SQL = _late_stale("pull_requests") + "\nUNION ALL\n" + _late_stale("issues")

PR_VERSION_HISTORY_SQL = """
SELECT p.id, p.n_rows, d.n_distinct, p.first_exported_at, p.last_exported_at, p.states
FROM (SELECT id, count(*) AS n_rows, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
             list_sort(list_distinct(list(state))) AS states
      FROM pull_requests GROUP BY id HAVING count(*) >= 2) p
JOIN (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM pull_requests) x GROUP BY id) d ON p.id = d.id"""

DUPLICATE_ISSUE_NUMBERS_SQL = """
SELECT number, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM issues WHERE number IS NOT NULL GROUP BY number HAVING count(DISTINCT id) >= 2"""



def _range_check(path: str, kind: str, bits: int) -> str:
    low, high = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return f"SELECT '{path}' AS column_name, '{kind}' AS expected_type, count(v) AS checked, count(*) FILTER (WHERE v NOT BETWEEN {low} AND {high}) AS misfits FROM (SELECT {path} AS v FROM pull_requests)"


TYPE_CHECK_AGAINST_SCHEMA_SQL = "\nUNION ALL ".join([
    _range_check("id", "bigint", 64),
    *[_range_check(c, "int", 32) for c in ("number", "additions", "deletions", "milestone.id")],
    _range_check('"user".id', "int", 32).replace("""'"user".id'""", "'user.id'"),
    *[_range_check(c, "smallint", 16) for c in ("comments", "changed_files")],
    "SELECT 'title', 'varchar(256)', count(title), count(*) FILTER (WHERE length(title) > 256) FROM pull_requests",
    "SELECT 'draft', 'boolean', count(draft), 0 FROM pull_requests",
    *[f"SELECT '{c}', 'timestamp', count({c}), count(*) FILTER (WHERE {c} IS NOT NULL AND {ts(c)} IS NULL) FROM pull_requests"
      for c in ("created_at", "updated_at", "closed_at", "merged_at")],
])

"""SQL (DuckDB dialect) stating the expected answers for the development-activity metrics.

``as_of`` is fixed to 2025-03-01T00:00:00Z in these statements.
"""

from devpulse.plans.model_sql import (
    DIM_ISSUES_CTE,
    DIM_LABELS_CTE,
    FACT_CTE,
    HOURS_CTE,
    LINES_CTE,
    MERGED_CTE,
    PAIRS_CTE,
    rnd2,
    with_ctes,
)

AS_OF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

OPEN_AGE_CTE = f"""open_age AS (
  SELECT pr_id, created_at, (epoch({AS_OF}) - epoch(created_at)) / 86400.0 AS age_days, milestone_id
  FROM fact_pull_requests WHERE state = 'open')"""

LABEL_COUNTS_CTE = """label_counts AS (
  SELECT label_id, label_name, count(*) AS label_count FROM dim_labels GROUP BY label_id, label_name)"""

LABEL_SHARE_CTE = f"""label_share AS (
  SELECT label_id, label_name, label_count,
         {rnd2('label_count / (SELECT count(*) FROM dim_labels) * 100.0')} AS percentage
  FROM label_counts)"""

TOTALS_CTE = """totals AS (
  SELECT milestone_id, CAST(sum(line_changes) AS BIGINT) AS total_lines FROM line_changes GROUP BY milestone_id)"""


def lower_median(values_sql: str, col: str) -> str:
    """SQL for the value at position ceil(n/2) of the non-null ``col`` values."""
    return f"""(SELECT max(v) FROM (
      SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn, count(*) OVER () AS n
      FROM ({values_sql}) s WHERE {col} IS NOT NULL) r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))"""


FILTER_OPEN_PRS_SQL = with_ctes(FACT_CTE) + "SELECT * FROM fact_pull_requests WHERE state = 'open'"

FILTER_MERGED_PRS_SQL = with_ctes(FACT_CTE, MERGED_CTE) + "SELECT * FROM merged"

PR_ISSUE_JOIN_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE) + "SELECT * FROM pairs"

OPEN_PR_AGE_DAYS_SQL = with_ctes(FACT_CTE, OPEN_AGE_CTE) + "SELECT pr_id, created_at, age_days FROM open_age"

ISSUE_TO_MERGE_HOURS_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE, HOURS_CTE) + "SELECT * FROM hours"

PR_LINE_CHANGES_SQL = with_ctes(FACT_CTE, LINES_CTE) + "SELECT * FROM line_changes"

LABEL_COUNTS_SQL = with_ctes(DIM_LABELS_CTE, LABEL_COUNTS_CTE) + "SELECT * FROM label_counts"

LABEL_ASSIGNMENT_TOTAL_SQL = with_ctes(DIM_LABELS_CTE) + "SELECT count(*) AS total_assignments FROM dim_labels"

LABEL_SHARE_SQL = with_ctes(DIM_LABELS_CTE, LABEL_COUNTS_CTE, LABEL_SHARE_CTE) + "SELECT * FROM label_share"

MILESTONE_LINE_TOTALS_SQL = with_ctes(FACT_CTE, LINES_CTE, TOTALS_CTE) + "SELECT * FROM totals"

AVG_OPEN_PR_AGE_SQL = with_ctes(FACT_CTE, OPEN_AGE_CTE) + "SELECT avg(age_days) AS avg_open_days FROM open_age"

AVG_ISSUE_TO_MERGE_SQL = (
    with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE, HOURS_CTE)
    + "SELECT avg(hours) AS avg_resolution_hours FROM hours"
)

TOP_LABELS_SQL = with_ctes(DIM_LABELS_CTE, LABEL_COUNTS_CTE, LABEL_SHARE_CTE) + """
SELECT label_name, percentage FROM label_share
ORDER BY label_count DESC, label_id ASC NULLS LAST, label_name ASC NULLS LAST LIMIT 3"""

MILESTONE_LINE_STATS_SQL = with_ctes(FACT_CTE, LINES_CTE, TOTALS_CTE) + f"""
SELECT (SELECT avg(total_lines) FROM totals) AS avg_lines,
       CAST({lower_median('SELECT total_lines FROM totals', 'total_lines')} AS DOUBLE) AS median_lines"""

MILESTONE_LINE_STATS_ASSIGNED_SQL = with_ctes(FACT_CTE, LINES_CTE, TOTALS_CTE) + f"""
SELECT (SELECT avg(total_lines) FROM totals WHERE milestone_id IS NOT NULL) AS avg_lines,
       CAST({lower_median('SELECT total_lines FROM totals WHERE milestone_id IS NOT NULL', 'total_lines')}
            AS DOUBLE) AS median_lines"""

MEDIAN_ISSUE_TO_MERGE_HOURS_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE, HOURS_CTE) + f"""
SELECT (SELECT count(hours) FROM hours) AS pairs,
       CAST({lower_median('SELECT hours FROM hours', 'hours')} AS DOUBLE) AS median_hours"""

ACTIVITY_REPORT_SQL = with_ctes(
    FACT_CTE, DIM_ISSUES_CTE, DIM_LABELS_CTE, MERGED_CTE, PAIRS_CTE, HOURS_CTE, OPEN_AGE_CTE,
    LABEL_COUNTS_CTE, LABEL_SHARE_CTE, LINES_CTE, TOTALS_CTE,
) + f"""
SELECT metric, label, {rnd2('value')} AS value FROM (
  SELECT 0 AS o, 'avg_open_days' AS metric, CAST(NULL AS VARCHAR) AS label,
         (SELECT avg(age_days) FROM open_age) AS value
  UNION ALL
  SELECT 1, 'avg_resolution_hours', NULL, (SELECT avg(hours) FROM hours)
  UNION ALL
  SELECT * FROM (SELECT 2, 'percentage', label_name, percentage FROM label_share
                 ORDER BY label_count DESC, label_id ASC NULLS LAST, label_name ASC NULLS LAST LIMIT 3) t
  UNION ALL
  SELECT 3, 'avg_lines', NULL, (SELECT avg(total_lines) FROM totals)
  UNION ALL
  SELECT 4, 'median_lines', NULL,
         CAST({lower_median('SELECT total_lines FROM totals', 'total_lines')} AS DOUBLE)
) r"""

ISSUE_STATE_REASON_COUNTS_SQL = with_ctes(DIM_ISSUES_CTE) + """
SELECT state, state_reason, count(*) AS issues FROM dim_issues GROUP BY state, state_reason"""

ISSUE_CLOSE_HOURS_BY_REASON_SQL = with_ctes(DIM_ISSUES_CTE) + """
, closed AS (SELECT state_reason, (epoch(closed_at) - epoch(created_at)) / 3600.0 AS hours
             FROM dim_issues WHERE state = 'closed'),
ranked AS (SELECT state_reason, hours, row_number() OVER (PARTITION BY state_reason ORDER BY hours) AS rn,
                  count(*) OVER (PARTITION BY state_reason) AS n
           FROM closed WHERE hours IS NOT NULL)
SELECT c.state_reason, count(*) AS issues, avg(c.hours) AS avg_hours,
       CAST((SELECT max(r.hours) FROM ranked r
             WHERE r.state_reason IS NOT DISTINCT FROM c.state_reason AND r.rn = CAST(ceil(r.n / 2.0) AS BIGINT))
            AS DOUBLE) AS median_hours
FROM closed c GROUP BY c.state_reason"""

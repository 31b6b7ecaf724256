"""SQL (DuckDB dialect) stating the expected answers for the breakdowns, over the raw export views.

``as_of`` is fixed to 2025-03-01T00:00:00Z in these statements.
"""

from devpulse.plans.metrics_sql import OPEN_AGE_CTE
from devpulse.plans.model_sql import (
    DIM_ISSUES_CTE,
    FACT_CTE,
    HOURS_CTE,
    MERGED_CTE,
    PAIRS_CTE,
    rnd2,
    with_ctes,
)


def utc_month(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%Y-%m')"


OPEN_PR_AGE_BY_MILESTONE_SQL = with_ctes(FACT_CTE, OPEN_AGE_CTE) + """
SELECT milestone_id, count(*) AS open_prs, avg(age_days) AS avg_open_days FROM open_age GROUP BY milestone_id"""

ISSUE_TO_MERGE_BY_MILESTONE_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE, HOURS_CTE) + """
SELECT f.milestone_id, count(*) AS pairs, avg(h.hours) AS avg_hours
FROM hours h JOIN fact_pull_requests f ON h.pr_id = f.pr_id GROUP BY f.milestone_id"""

ISSUE_TO_MERGE_BY_MONTH_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE, PAIRS_CTE) + f"""
SELECT {utc_month('pr_merged_at')} AS merge_month, count(*) AS pairs,
       avg((epoch(pr_merged_at) - epoch(issue_created_at)) / 3600.0) AS avg_hours
FROM pairs GROUP BY 1"""

MILESTONE_PR_SUMMARY_SQL = with_ctes(FACT_CTE) + """
SELECT milestone_id, count(*) AS prs, count(*) FILTER (WHERE state = 'open') AS open_prs,
       count(*) FILTER (WHERE state = 'closed' AND merged_at IS NOT NULL) AS merged_prs,
       CAST(sum(additions + deletions) AS BIGINT) AS total_lines, avg(additions + deletions) AS avg_lines_per_pr
FROM fact_pull_requests GROUP BY milestone_id"""

AUTHOR_PR_SUMMARY_SQL = with_ctes(FACT_CTE) + """
SELECT user_id, count(*) AS prs, count(*) FILTER (WHERE state = 'closed' AND merged_at IS NOT NULL) AS merged_prs,
       CAST(sum(additions) AS BIGINT) AS total_additions, CAST(sum(deletions) AS BIGINT) AS total_deletions,
       avg(comments) AS avg_comments
FROM fact_pull_requests GROUP BY user_id"""

TOP_AUTHORS_BY_LINES_SQL = with_ctes(FACT_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY total_lines DESC, user_id) AS INTEGER) AS rank, user_id, total_lines, prs
FROM (SELECT user_id, CAST(sum(additions + deletions) AS BIGINT) AS total_lines, count(*) AS prs
      FROM fact_pull_requests WHERE user_id IS NOT NULL GROUP BY user_id) t
WHERE total_lines IS NOT NULL
ORDER BY rank LIMIT 10"""

OPEN_PR_AGE_BUCKETS_SQL = with_ctes(FACT_CTE, OPEN_AGE_CTE) + """
SELECT b.band, count(a.band) AS open_prs
FROM (VALUES ('lt_1d'), ('1_7d'), ('7_30d'), ('30_90d'), ('90_365d'), ('ge_365d'), ('unknown')) b(band)
LEFT JOIN (
  SELECT CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days < 1 THEN 'lt_1d' WHEN age_days < 7 THEN '1_7d'
              WHEN age_days < 30 THEN '7_30d' WHEN age_days < 90 THEN '30_90d' WHEN age_days < 365 THEN '90_365d'
              ELSE 'ge_365d' END AS band
  FROM open_age) a ON a.band = b.band
GROUP BY b.band"""

MERGED_PRS_PER_DAY_SQL = with_ctes(FACT_CTE, MERGED_CTE) + """
SELECT CAST(timezone('UTC', merged_at) AS DATE) AS merge_date, count(*) AS merged_prs FROM merged GROUP BY 1"""

PR_MONTHLY_ACTIVITY_SQL = with_ctes(FACT_CTE) + f"""
SELECT month, count(*) FILTER (WHERE kind = 'c') AS created, count(*) FILTER (WHERE kind = 'cl') AS closed,
       count(*) FILTER (WHERE kind = 'm') AS merged
FROM (
  SELECT {utc_month('created_at')} AS month, 'c' AS kind FROM fact_pull_requests WHERE created_at IS NOT NULL
  UNION ALL
  SELECT {utc_month('closed_at')}, 'cl' FROM fact_pull_requests WHERE closed_at IS NOT NULL
  UNION ALL
  SELECT {utc_month('merged_at')}, 'm' FROM fact_pull_requests WHERE state = 'closed' AND merged_at IS NOT NULL
) e GROUP BY month"""

MERGED_PRS_WITHOUT_ISSUE_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, MERGED_CTE) + """
SELECT pr_id, issue_no, merged_at FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM dim_issues i WHERE i.issue_no = m.issue_no)"""

ISSUES_WITHOUT_PR_SQL = with_ctes(FACT_CTE, DIM_ISSUES_CTE) + """
SELECT issue_id, issue_no, state, created_at FROM dim_issues i
WHERE NOT EXISTS (SELECT 1 FROM fact_pull_requests f WHERE f.issue_no = i.issue_no)"""

CLOSED_UNMERGED_SHARE_BY_MILESTONE_SQL = with_ctes(FACT_CTE) + f"""
SELECT milestone_id, closed_prs, unmerged_prs, {rnd2('unmerged_prs / closed_prs * 100.0')} AS unmerged_pct
FROM (SELECT milestone_id, count(*) AS closed_prs, count(*) FILTER (WHERE merged_at IS NULL) AS unmerged_prs
      FROM fact_pull_requests WHERE state = 'closed' GROUP BY milestone_id) t"""

PR_CLOSE_HOURS_BY_AUTHOR_SQL = with_ctes(FACT_CTE) + """
, closed AS (SELECT user_id, (epoch(closed_at) - epoch(created_at)) / 3600.0 AS hours
             FROM fact_pull_requests WHERE state = 'closed'),
ranked AS (SELECT user_id, hours, row_number() OVER (PARTITION BY user_id ORDER BY hours) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n
           FROM closed WHERE hours IS NOT NULL)
SELECT c.user_id, count(*) AS closed_prs, avg(c.hours) AS avg_hours,
       CAST((SELECT max(r.hours) FROM ranked r
             WHERE r.user_id IS NOT DISTINCT FROM c.user_id AND r.rn = CAST(ceil(r.n / 2.0) AS BIGINT))
            AS DOUBLE) AS median_hours
FROM closed c GROUP BY c.user_id"""

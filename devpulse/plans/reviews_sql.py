"""SQL (DuckDB dialect) stating the expected answers of the review queries."""

from devpulse.plans.model_sql import FACT_CTE, ts

_COUNTED_CTE = f"""counted AS (
  SELECT r.pull_request_id, r.reviewer_id, r.state, r.reviewed_at, f.pr_id, f.additions + f.deletions AS lines
  FROM (SELECT pull_request_id, "user".id AS reviewer_id, state, {ts('submitted_at')} AS reviewed_at
        FROM pr_reviews
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1) r
  LEFT JOIN fact_pull_requests f ON f.pr_id = r.pull_request_id
  WHERE r.reviewed_at IS NOT NULL AND (r.reviewer_id IS NULL OR f.user_id IS NULL OR r.reviewer_id <> f.user_id))"""

PR_REVIEW_LATENCY_SQL = f"""WITH {FACT_CTE}, {_COUNTED_CTE}
SELECT f.pr_id, count(c.reviewed_at) AS reviews, count(DISTINCT c.reviewer_id) AS reviewers, min(c.reviewed_at) AS first_review_at,
       (epoch(min(c.reviewed_at)) - epoch(any_value(f.created_at))) / 3600.0 AS first_review_hours,
       (epoch(min(c.reviewed_at) FILTER (c.state = 'APPROVED')) - epoch(any_value(f.created_at))) / 3600.0 AS first_approval_hours
FROM fact_pull_requests f LEFT JOIN counted c ON c.pr_id = f.pr_id
GROUP BY f.pr_id"""

REVIEWER_LOAD_SQL = f"""WITH {FACT_CTE}, {_COUNTED_CTE},
own AS (
  SELECT strftime(reviewed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, reviewer_id, pull_request_id,
         count(*) AS n, any_value(lines) AS lines
  FROM counted GROUP BY ALL)
SELECT month, reviewer_id, CAST(sum(n) AS BIGINT) AS reviews, count(*) AS pull_requests,
       CAST(sum(lines) AS BIGINT) AS line_changes, sum(n) / sum(sum(n)) OVER (PARTITION BY month) AS share
FROM own GROUP BY month, reviewer_id"""


MERGE_LEAD_TIME_STAGES_SQL = f"""WITH {FACT_CTE}, {_COUNTED_CTE},
firsts AS (
  SELECT f.pr_id, any_value(epoch(f.created_at)) AS t0, min(epoch(c.reviewed_at)) AS t1,
         min(epoch(c.reviewed_at)) FILTER (c.state = 'APPROVED') AS t2, any_value(epoch(f.merged_at)) AS t3,
         any_value(strftime(f.merged_at AT TIME ZONE 'UTC', '%Y-%m')) AS merge_month
  FROM fact_pull_requests f LEFT JOIN counted c ON c.pr_id = f.pr_id
  WHERE f.state = 'closed' AND f.merged_at IS NOT NULL GROUP BY f.pr_id),
staged AS (SELECT *, coalesce(t0 <= t1 AND t1 <= t2 AND t2 <= t3, false) AS ok FROM firsts)
SELECT merge_month, count(*) AS merged_prs, count(*) FILTER (ok) AS staged_prs, avg(t1 - t0) FILTER (ok) / 3600 AS wait_hours,
       avg(t2 - t1) FILTER (ok) / 3600 AS review_hours, avg(t3 - t2) FILTER (ok) / 3600 AS merge_hours
FROM staged GROUP BY merge_month"""

"""SQL (DuckDB dialect) stating the expected answers of the queries on developments over months."""

from devpulse.plans.model_sql import DIM_ISSUES_CTE, FACT_CTE, ts

CONTRIBUTOR_RETENTION_SQL = f"""WITH {FACT_CTE},
active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month
  FROM fact_pull_requests WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       count(*) AS active_authors, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month"""

MILESTONE_BURNDOWN_SQL = f"""WITH {DIM_ISSUES_CTE},
starts AS (
  SELECT m AT TIME ZONE 'UTC' AS month_start
  FROM (SELECT unnest(generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS m) s),
counts AS (
  SELECT milestone_id, month_start, count(*) AS opened,
         count(*) FILTER (state = 'closed' AND closed_at < month_start) AS closed
  FROM dim_issues JOIN starts ON created_at < month_start
  WHERE state IS DISTINCT FROM 'closed' OR closed_at IS NOT NULL
  GROUP BY ALL)
SELECT milestone_id, month_start, opened, closed, opened - closed AS remaining FROM counts"""

LABEL_CHURN_BY_VERSION_SQL = f"""WITH
versions AS (
  SELECT DISTINCT id AS pr_id, {ts('updated_at')} AS updated_at, exported_at
  FROM pull_requests WHERE {ts('updated_at')} IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY updated_at, exported_at) AS n FROM versions),
held AS (
  SELECT DISTINCT v.*, l.id AS label_id, l.name AS label_name
  FROM (SELECT id, {ts('updated_at')} AS at, exported_at, unnest(labels) AS l FROM pull_requests) e
  JOIN numbered v ON v.pr_id = e.id AND v.updated_at = e.at AND v.exported_at = e.exported_at)
SELECT v.pr_id, v.updated_at, v.exported_at, h.label_id, h.label_name, 'added' AS change
FROM held h JOIN numbered v ON v.pr_id = h.pr_id AND v.n = h.n AND v.n > 1
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.pr_id = h.pr_id AND o.n = h.n - 1
                  AND o.label_id IS NOT DISTINCT FROM h.label_id AND o.label_name IS NOT DISTINCT FROM h.label_name)
UNION ALL
SELECT v.pr_id, v.updated_at, v.exported_at, h.label_id, h.label_name, 'removed'
FROM held h JOIN numbered v ON v.pr_id = h.pr_id AND v.n = h.n + 1
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.pr_id = h.pr_id AND o.n = h.n + 1
                  AND o.label_id IS NOT DISTINCT FROM h.label_id AND o.label_name IS NOT DISTINCT FROM h.label_name)"""

"""SQL (DuckDB dialect) stating the expected answers for the history queries, over the raw export views.

The snapshot instant is 2023-01-01T00:00:00Z; the month starts run from
2019-02-01 to 2025-01-01.  Both are brute force: one version choice per
instant.
"""

from devpulse.plans.model_sql import rnd2, ts

SNAPSHOT_AT = "TIMESTAMPTZ '2023-01-01 00:00:00+00'"

MODEL_SNAPSHOT_AS_OF_SQL = f"""
SELECT pr_id, issue_no, created_at, closed_at, merged_at, state, comments, additions, commits, deletions,
       changed_files, milestone_id, user_id
FROM (
  SELECT id AS pr_id, number AS issue_no, {ts('created_at')} AS created_at, {ts('closed_at')} AS closed_at,
         {ts('merged_at')} AS merged_at, state, comments, additions, commits, deletions, changed_files,
         milestone.id AS milestone_id, "user".id AS user_id,
         row_number() OVER (PARTITION BY id ORDER BY {ts('updated_at')} DESC NULLS LAST, exported_at DESC) AS rn
  FROM pull_requests WHERE exported_at <= {SNAPSHOT_AT}) v
WHERE rn = 1"""

OPEN_PR_AGE_HISTORY_SQL = f"""
WITH months AS (
  SELECT CAST(m AS TIMESTAMPTZ) AS t
  FROM generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) g(m)),
snap AS (
  SELECT t, state, created FROM (
    SELECT m.t, p.state, {ts('p.created_at')} AS created,
           row_number() OVER (PARTITION BY m.t, p.id
                              ORDER BY {ts('p.updated_at')} DESC NULLS LAST, p.exported_at DESC) AS rn
    FROM months m JOIN pull_requests p ON p.exported_at <= m.t) v
  WHERE rn = 1 AND state = 'open')
SELECT m.t AS month_start, count(s.t) AS open_prs, avg((epoch(m.t) - epoch(s.created)) / 86400.0) AS avg_open_days
FROM months m LEFT JOIN snap s ON s.t = m.t
GROUP BY m.t"""

ISSUE_REOPEN_RATE_SQL = f"""
WITH v AS (SELECT DISTINCT id, {ts('updated_at')} AS upd, exported_at, state,
                  coalesce(state_reason = 'reopened', false) AS marked, milestone.id AS milestone_id
           FROM issues),
f AS (SELECT *,
             max(CASE WHEN state = 'closed' AND upd IS NOT NULL THEN 1 ELSE 0 END) OVER (
               PARTITION BY id ORDER BY upd ASC NULLS FIRST, exported_at, state ASC NULLS FIRST,
                                        milestone_id ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_before,
             row_number() OVER (
               PARTITION BY id ORDER BY upd DESC NULLS LAST, exported_at DESC, state DESC NULLS LAST,
                                        milestone_id DESC NULLS LAST) AS rn
      FROM v),
per AS (SELECT id, max(CASE WHEN marked OR (state = 'open' AND closed_before = 1) THEN 1 ELSE 0 END) AS reopened,
               max(CASE WHEN rn = 1 THEN milestone_id END) AS milestone_id
        FROM f GROUP BY id)
SELECT milestone_id, count(*) AS issues, CAST(sum(reopened) AS BIGINT) AS reopened_issues,
       {rnd2('sum(reopened) / count(*) * 100.0')} AS reopened_pct
FROM per GROUP BY milestone_id"""

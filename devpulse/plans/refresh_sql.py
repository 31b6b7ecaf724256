"""SQL (DuckDB dialect) stating the expected answers for the refreshes, over the raw export views."""

from devpulse.plans.model_sql import DIM_ISSUES_CTE, DIM_LABELS_CTE, FACT_CTE, ts, with_ctes
from devpulse.sources.json_lines_sql import CLASSIFIED_CTE, GOOD_CTE

WINNERS_CTE = f"""winners AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (PARTITION BY g.r.id
                                   ORDER BY {ts('g.r.updated_at')} DESC NULLS LAST, g.exported_at DESC,
                                            g.line_id DESC) AS rn
    FROM good g) w
  WHERE rn = 1)"""

NEW_ROWS_CTE = f"""new_rows AS (
  SELECT r.id AS pr_id, r.number AS issue_no, {ts('r.created_at')} AS created_at, {ts('r.closed_at')} AS closed_at,
         {ts('r.merged_at')} AS merged_at, r.state, r.comments, r.additions, r.commits, r.deletions,
         r.changed_files, r.milestone.id AS milestone_id, r."user".id AS user_id,
         json_extract_string(s, '$.auto_merge.merge_method') AS auto_merge_method
  FROM winners)"""

REFRESH_MODEL_SQL = with_ctes(FACT_CTE, CLASSIFIED_CTE, GOOD_CTE, WINNERS_CTE, NEW_ROWS_CTE) + """
SELECT * FROM new_rows
UNION ALL
SELECT *, CAST(NULL AS VARCHAR) FROM fact_pull_requests WHERE pr_id NOT IN (SELECT pr_id FROM new_rows)"""

REFRESH_DIM_LABELS_SQL = with_ctes(DIM_LABELS_CTE, CLASSIFIED_CTE, GOOD_CTE, WINNERS_CTE) + """
SELECT DISTINCT r.id AS pr_id, r.number AS issue_no, l.id AS label_id, l.description AS label_desc,
       l.name AS label_name, l.color AS label_color, l.node_id AS label_node_id, l.url AS label_url,
       l."default" AS label_default
FROM (SELECT r, unnest(r.labels) AS l FROM winners) e
UNION ALL
SELECT * FROM dim_labels WHERE pr_id NOT IN (SELECT r.id FROM winners)"""

REFRESH_BY_DAILY_FILE_SQL = with_ctes(CLASSIFIED_CTE, GOOD_CTE) + """
, per_file AS (SELECT DISTINCT file_name, r.id AS id FROM good),
base AS (SELECT DISTINCT id FROM pull_requests),
first_seen AS (SELECT id, min(file_name) AS first_file FROM per_file GROUP BY id),
fresh AS (SELECT * FROM first_seen WHERE id NOT IN (SELECT id FROM base))
SELECT f.file_name,
       count(*) FILTER (WHERE fr.id IS NOT NULL AND fr.first_file = f.file_name) AS inserted,
       count(*) FILTER (WHERE NOT (fr.id IS NOT NULL AND fr.first_file = f.file_name)) AS replaced,
       (SELECT count(*) FROM base) + (SELECT count(*) FROM fresh x WHERE x.first_file <= f.file_name) AS rows_after
FROM per_file f LEFT JOIN fresh fr ON fr.id = f.id
GROUP BY f.file_name"""


REFRESH_DIM_ISSUES_SQL = with_ctes(DIM_ISSUES_CTE) + f"""
, seen AS (
  SELECT id, min(exported_at) AS first_export, arg_max(exported_at, (coalesce({ts('updated_at')}, TIMESTAMPTZ '0001-01-01 00:00:00+00'), exported_at)) AS winner
  FROM issues GROUP BY id)
SELECT d.*, CASE WHEN first_export >= TIMESTAMP '2024-07-01' THEN 'inserted'
                 WHEN winner >= TIMESTAMP '2024-07-01' THEN 'replaced' ELSE 'kept' END AS change
FROM dim_issues d JOIN seen ON issue_id = id"""

# Per key and year, whether a version of that year beats all earlier ones; label rows are never replaced.
SCHEDULED_WAREHOUSE_REFRESH_SQL = f"""
WITH versions AS (
  SELECT 'fact_pull_requests' AS table_name, id, {ts('updated_at')} AS updated_at, exported_at FROM pull_requests
  UNION ALL SELECT 'dim_issues', id, {ts('updated_at')}, exported_at FROM issues),
best AS (
  SELECT table_name, id, year(exported_at) AS y,
         max((coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), exported_at)) AS version
  FROM versions GROUP BY ALL),
steps AS (
  SELECT table_name, y, version, max(version) OVER (PARTITION BY table_name, id ORDER BY y
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM best
  UNION ALL
  SELECT 'dim_labels', min(year(exported_at)), NULL, NULL
  FROM (SELECT id, number, exported_at, unnest(labels) AS label FROM pull_requests) GROUP BY id, number, label),
years AS (SELECT DISTINCT y FROM best),
changes AS (
  SELECT years.y, t.table_name, count(steps.y) FILTER (WHERE earlier IS NULL) AS inserted,
         count(*) FILTER (WHERE version > earlier) AS replaced
  FROM years CROSS JOIN (VALUES ('fact_pull_requests'), ('dim_issues'), ('dim_labels')) t(table_name)
  LEFT JOIN steps ON steps.y = years.y AND steps.table_name = t.table_name GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS batch_year, table_name, inserted, replaced,
       CAST(sum(inserted) OVER (PARTITION BY table_name ORDER BY y) AS BIGINT) AS n_rows
FROM changes"""

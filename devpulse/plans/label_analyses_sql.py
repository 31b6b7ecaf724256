"""SQL (DuckDB dialect) stating the expected answers for the label analyses, over the raw export views."""

from devpulse.plans.model_sql import DIM_LABELS_CTE, FACT_CTE, rnd2, with_ctes

SHARE_BY_MILESTONE_CTE = f"""share_by_milestone AS (
  SELECT milestone_id, label_id, label_name, label_count,
         {rnd2('label_count / sum(label_count) OVER (PARTITION BY milestone_id) * 100.0')} AS percentage
  FROM (SELECT f.milestone_id, l.label_id, l.label_name, count(*) AS label_count
        FROM dim_labels l LEFT JOIN fact_pull_requests f ON l.pr_id = f.pr_id
        GROUP BY f.milestone_id, l.label_id, l.label_name) c)"""

LABEL_SHARE_BY_MILESTONE_SQL = with_ctes(FACT_CTE, DIM_LABELS_CTE, SHARE_BY_MILESTONE_CTE) + """
SELECT * FROM share_by_milestone"""

TOP_LABELS_PER_MILESTONE_SQL = with_ctes(FACT_CTE, DIM_LABELS_CTE, SHARE_BY_MILESTONE_CTE) + """
SELECT milestone_id, rank, label_id, label_name, label_count, percentage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY milestone_id
                                    ORDER BY label_count DESC, label_id ASC NULLS LAST, label_name ASC NULLS LAST)
                 AS INTEGER) AS rank
  FROM share_by_milestone) r
WHERE rank <= 3"""

LABEL_COOCCURRENCE_SQL = with_ctes(DIM_LABELS_CTE) + """
, pairs AS (SELECT DISTINCT pr_id, label_id FROM dim_labels WHERE label_id IS NOT NULL)
SELECT a.label_id AS label_a, b.label_id AS label_b, count(DISTINCT a.pr_id) AS prs
FROM pairs a JOIN pairs b ON a.pr_id = b.pr_id AND a.label_id < b.label_id
GROUP BY 1, 2"""

LINES_PER_LABEL_SQL = with_ctes(FACT_CTE, DIM_LABELS_CTE) + """
SELECT c.label_id, c.label_name, count(DISTINCT c.pr_id) AS prs,
       CAST(sum(f.additions + f.deletions) AS BIGINT) AS total_lines, avg(f.additions + f.deletions) AS avg_lines
FROM (SELECT DISTINCT pr_id, label_id, label_name FROM dim_labels) c
LEFT JOIN fact_pull_requests f ON c.pr_id = f.pr_id
GROUP BY c.label_id, c.label_name"""

LABEL_COLOR_CONFLICTS_SQL = """
WITH e AS (SELECT unnest(labels) AS l FROM pull_requests),
     g AS (SELECT l.id AS label_id, list_sort(list_distinct(list(l.color))) AS colors,
                  list_sort(list_distinct(list(l.name))) AS names, count(*) AS n_rows
           FROM e WHERE l.id IS NOT NULL GROUP BY 1)
SELECT label_id, colors, names, n_rows FROM g WHERE len(colors) > 1 OR len(names) > 1"""

"""SQL (DuckDB dialect) stating the expected answers for the warehouse model.

Each constant states what one query returns, over views named after the raw
export tables (``pull_requests``, ``issues``, ``pr_json_lines``).  The tests
run these statements in DuckDB and compare them with the Spark plans.  The
``*_CTE`` fragments are shared by the other ``*_sql`` modules.
"""

# Accepted export time text: date, 'T', time, then Z or +HH:MM / -HH:MM.
TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"


def ts(c: str) -> str:
    """SQL for the UTC instant of time text ``c``, null when malformed."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TIME_REGEX}') "
        f"THEN try_strptime(replace({c}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END)"
    )


def rnd2(x: str) -> str:
    """Round half up to 2 decimals on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


FACT_CTE = f"""fact_pull_requests AS (
  SELECT pr_id, issue_no, created_at, closed_at, merged_at, state, comments, additions,
         commits, deletions, changed_files, milestone_id, user_id
  FROM (
    SELECT id AS pr_id, number AS issue_no,
           {ts('created_at')} AS created_at, {ts('closed_at')} AS closed_at,
           {ts('merged_at')} AS merged_at, state, comments, additions, commits, deletions,
           changed_files, milestone.id AS milestone_id, "user".id AS user_id,
           row_number() OVER (PARTITION BY id
                              ORDER BY {ts('updated_at')} DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn
    FROM pull_requests) v
  WHERE rn = 1)"""

DIM_ISSUES_CTE = f"""dim_issues AS (
  SELECT issue_id, issue_no, title, created_at, closed_at, updated_at, state, comments, closed_by,
         url, locked, state_reason, milestone_id, user_id
  FROM (
    SELECT id AS issue_id, number AS issue_no, title,
           {ts('created_at')} AS created_at, {ts('closed_at')} AS closed_at,
           {ts('updated_at')} AS updated_at, state, comments, closed_by, url, locked, state_reason,
           milestone.id AS milestone_id, "user".id AS user_id,
           row_number() OVER (PARTITION BY id
                              ORDER BY {ts('updated_at')} DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn
    FROM issues) v
  WHERE rn = 1)"""

DIM_LABELS_CTE = """dim_labels AS (
  SELECT DISTINCT id AS pr_id, number AS issue_no, l.id AS label_id, l.description AS label_desc,
         l.name AS label_name, l.color AS label_color, l.node_id AS label_node_id,
         l.url AS label_url, l."default" AS label_default
  FROM (SELECT id, number, unnest(labels) AS l FROM pull_requests) e)"""

MERGED_CTE = """merged AS (
  SELECT * FROM fact_pull_requests WHERE state = 'closed' AND merged_at IS NOT NULL)"""

PAIRS_CTE = """pairs AS (
  SELECT m.pr_id, m.issue_no, i.issue_id, m.created_at AS pr_created_at, m.merged_at AS pr_merged_at,
         m.state AS pr_state, i.created_at AS issue_created_at
  FROM merged m JOIN dim_issues i ON m.issue_no = i.issue_no)"""

HOURS_CTE = """hours AS (
  SELECT pr_id, issue_id, (epoch(pr_merged_at) - epoch(issue_created_at)) / 3600.0 AS hours FROM pairs)"""

LINES_CTE = """line_changes AS (
  SELECT pr_id, milestone_id, additions + deletions AS line_changes FROM fact_pull_requests)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FACT_PULL_REQUESTS_SQL = with_ctes(FACT_CTE) + "SELECT * FROM fact_pull_requests"

DIM_ISSUES_SQL = with_ctes(DIM_ISSUES_CTE) + "SELECT * FROM dim_issues"

DIM_LABELS_SQL = with_ctes(DIM_LABELS_CTE) + "SELECT * FROM dim_labels"

DEDUP_PULL_REQUESTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY {ts('updated_at')} DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn
  FROM pull_requests) v
WHERE rn = 1"""

DEDUP_ISSUES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY {ts('updated_at')} DESC NULLS LAST, exported_at DESC NULLS LAST) AS rn
  FROM issues) v
WHERE rn = 1"""

DISTINCT_RAW_PULL_REQUESTS_SQL = "SELECT DISTINCT * FROM pull_requests"

EXPLODE_LABELS_SQL = """
SELECT id AS pr_id, number AS issue_no, CAST(pos - 1 AS INTEGER) AS position, exported_at,
       labels[pos].id AS label_id, labels[pos].description AS label_desc, labels[pos].name AS label_name,
       labels[pos].color AS label_color, labels[pos].node_id AS label_node_id, labels[pos].url AS label_url,
       labels[pos]."default" AS label_default
FROM (SELECT *, unnest(range(1, len(labels) + 1)) AS pos FROM pull_requests WHERE len(labels) > 0) e"""

NESTED_FIELD_EXTRACT_SQL = """
SELECT id, exported_at, "user".id AS user_id, "user".login AS user_login, "user"."type" AS user_type,
       milestone.id AS milestone_id, milestone.number AS milestone_number, milestone.title AS milestone_title,
       CAST(len(labels) AS INTEGER) AS label_count
FROM pull_requests"""

PARSE_PR_TIMESTAMPS_SQL = f"""
SELECT id, exported_at, {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
       {ts('closed_at')} AS closed_at, {ts('merged_at')} AS merged_at
FROM pull_requests"""

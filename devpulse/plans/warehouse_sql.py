"""SQL (DuckDB dialect) stating the expected answers for the stored model, over the raw export views."""

from devpulse import schemas
from devpulse.plans.breakdowns_sql import utc_month
from devpulse.plans.model_sql import DIM_ISSUES_CTE, DIM_LABELS_CTE, FACT_CTE, ts, with_ctes

_MODEL = with_ctes(FACT_CTE, DIM_ISSUES_CTE, DIM_LABELS_CTE)

BUILD_WAREHOUSE_MODEL_SQL = _MODEL + """
SELECT 'fact_pull_requests' AS table_name, count(*) AS n_rows FROM fact_pull_requests
UNION ALL SELECT 'dim_issues', count(*) FROM dim_issues
UNION ALL SELECT 'dim_labels', count(*) FROM dim_labels"""

WRITE_MODEL_ROUNDTRIP_SQL = _MODEL + """
SELECT 'fact_pull_requests' AS table_name, count(*) AS n_rows, count(DISTINCT pr_id) AS n_keys,
       min(pr_id) AS min_key, max(pr_id) AS max_key FROM fact_pull_requests
UNION ALL SELECT 'dim_issues', count(*), count(DISTINCT issue_id), min(issue_id), max(issue_id) FROM dim_issues
UNION ALL SELECT 'dim_labels', count(*), count(DISTINCT pr_id), min(pr_id), max(pr_id) FROM dim_labels"""

WRITE_MODEL_PARTITIONED_SQL = with_ctes(FACT_CTE) + f"""
SELECT {utc_month('created_at')} AS created_month, count(*) AS n_rows FROM fact_pull_requests GROUP BY 1"""


def _described(table: str, schema) -> str:
    """The columns of a table, one SELECT each."""
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i} AS position, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, count(*) - count({f.name}) AS nulls, "
        f"count(DISTINCT {f.name}) AS distinct_values, "
        f"{f'max(length({f.name}))' if f.dataType.simpleString() == 'string' else 'CAST(NULL AS BIGINT)'} AS max_length FROM {table}"
        for i, f in enumerate(schema.fields, 1))


CATALOG_WAREHOUSE_MODEL_SQL = _MODEL + "\nUNION ALL ".join([
    _described("fact_pull_requests", schemas.FACT_PULL_REQUESTS),
    _described("dim_issues", schemas.DIM_ISSUES),
    _described("dim_labels", schemas.DIM_LABELS),
])


def _accepted(table: str, times: tuple) -> str:
    bad = " OR ".join(f"({c} IS NOT NULL AND {c} <> 'NULL' AND {ts(c)} IS NULL)" for c in times)
    return f"{table} AS (SELECT * FROM main.{table} WHERE NOT (({bad}) OR state IS NULL OR coalesce(length(title) > 256, false)))"


QUALITY_GATED_WAREHOUSE_LOAD_SQL = with_ctes(
    _accepted("pull_requests", ("created_at", "updated_at", "closed_at", "merged_at")),
    _accepted("issues", ("created_at", "updated_at", "closed_at")), FACT_CTE, DIM_ISSUES_CTE, DIM_LABELS_CTE,
    "raw AS (SELECT (SELECT count(*) FROM main.pull_requests) AS p, (SELECT count(*) FROM main.issues) AS i, "
    "(SELECT count(*) FROM pull_requests) AS gp, (SELECT count(*) FROM issues) AS gi)",
) + """
SELECT 'fact_pull_requests' AS table_name, p AS read_rows, p - gp AS rejected_rows, (SELECT count(*) FROM fact_pull_requests) AS n_rows FROM raw
UNION ALL SELECT 'dim_issues', i, i - gi, (SELECT count(*) FROM dim_issues) FROM raw
UNION ALL SELECT 'dim_labels', p, p - gp, (SELECT count(*) FROM dim_labels) FROM raw"""

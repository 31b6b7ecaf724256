"""SQL (DuckDB dialect) stating the expected answers for the dimensions, over the raw export views."""

from devpulse.plans.model_sql import ts

DIM_USERS_SQL = """
WITH seen AS (
  SELECT exported_at, "user".id AS id, "user".login AS login, "user".type AS type FROM pull_requests
  UNION ALL SELECT exported_at, "user".id, "user".login, "user".type FROM issues
  UNION ALL SELECT exported_at, "user".id, "user".login, "user".type FROM pr_reviews
  UNION ALL SELECT exported_at, closed_by.id, closed_by.login, NULL FROM issues)
SELECT id AS user_id, arg_max(login, exported_at) FILTER (login IS NOT NULL) AS login,
       arg_max(type, exported_at) FILTER (type IS NOT NULL) AS type
FROM seen WHERE id IS NOT NULL GROUP BY id"""

DIM_MILESTONES_SQL = f"""
WITH seen AS (
  SELECT exported_at, milestone AS m FROM pull_requests UNION ALL SELECT exported_at, milestone FROM issues),
newest AS (SELECT arg_max(m, exported_at) AS m FROM seen WHERE m.id IS NOT NULL GROUP BY m.id)
SELECT m.id AS milestone_id, m.number, m.title, m.state, {ts('m.due_on')} AS due_on FROM newest"""

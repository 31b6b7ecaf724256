"""Declared schemas for the raw exports and the warehouse tables.

Reading with declared schemas avoids an inference pass over the input and
keeps the model stable when a batch happens to lack a nested field.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("type", T.StringType()),
])

MILESTONE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("due_on", T.StringType()),
])

LABEL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("default", T.BooleanType()),
])

CLOSED_BY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
])

# Fields of one pull-request record as the export system writes it.  The
# JSON Lines export carries the same fields minus body and exported_at.
PULL_REQUEST_RECORD_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("merged_at", T.StringType()),
    T.StructField("draft", T.BooleanType()),
    T.StructField("comments", T.LongType()),
    T.StructField("commits", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("user", USER),
    T.StructField("milestone", MILESTONE),
    T.StructField("labels", T.ArrayType(LABEL)),
]

PULL_REQUEST_RECORD = T.StructType(PULL_REQUEST_RECORD_FIELDS)

RAW_PULL_REQUESTS = T.StructType(
    PULL_REQUEST_RECORD_FIELDS[:5]
    + [T.StructField("body", T.StringType())]
    + PULL_REQUEST_RECORD_FIELDS[5:]
    + [T.StructField("exported_at", T.TimestampType())]
)

RAW_ISSUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("comments", T.LongType()),
    T.StructField("closed_by", CLOSED_BY),
    T.StructField("url", T.StringType()),
    T.StructField("locked", T.BooleanType()),
    T.StructField("state_reason", T.StringType()),
    T.StructField("milestone", MILESTONE),
    T.StructField("user", USER),
    T.StructField("node_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("pull_request", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("exported_at", T.TimestampType()),
])

RAW_PR_REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pull_request_id", T.LongType()),
    T.StructField("user", USER),
    T.StructField("state", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

RAW_JSON_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

FACT_PULL_REQUESTS = T.StructType([
    T.StructField("pr_id", T.LongType()),
    T.StructField("issue_no", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("comments", T.LongType()),
    T.StructField("additions", T.LongType()),
    T.StructField("commits", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("changed_files", T.LongType()),
    T.StructField("milestone_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

FACT_COLUMNS = FACT_PULL_REQUESTS.fieldNames()

DIM_ISSUES = T.StructType([
    T.StructField("issue_id", T.LongType()),
    T.StructField("issue_no", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("comments", T.LongType()),
    T.StructField("closed_by", CLOSED_BY),
    T.StructField("url", T.StringType()),
    T.StructField("locked", T.BooleanType()),
    T.StructField("state_reason", T.StringType()),
    T.StructField("milestone_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

DIM_ISSUE_COLUMNS = DIM_ISSUES.fieldNames()

DIM_LABELS = T.StructType([
    T.StructField("pr_id", T.LongType()),
    T.StructField("issue_no", T.LongType()),
    T.StructField("label_id", T.LongType()),
    T.StructField("label_desc", T.StringType()),
    T.StructField("label_name", T.StringType()),
    T.StructField("label_color", T.StringType()),
    T.StructField("label_node_id", T.StringType()),
    T.StructField("label_url", T.StringType()),
    T.StructField("label_default", T.BooleanType()),
])

DIM_LABEL_COLUMNS = DIM_LABELS.fieldNames()

"""Data-quality checks on the raw exports and the model.

Every check is one aggregation pass (``count_if`` per rule or column) whose
single result row is unpivoted into one row per rule, so a check costs one
scan however many rules it has, and zero counts are reported too.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.time import is_offset_form, parse_time

# Time text columns checked in each raw export.
PULL_REQUEST_TIME_COLUMNS = ["created_at", "updated_at", "closed_at", "merged_at"]
ISSUE_TIME_COLUMNS = ["created_at", "updated_at", "closed_at"]

# Hours after its update beyond which an exported row counts as late.
LATE_AFTER_HOURS = 72

# Sentinel text treated as a missing value by the cleanup.
MISSING_TEXT = "NULL"


def _unpivot(one_row: DataFrame, names: list, value_groups: list, out_names: list, label: str) -> DataFrame:
    """Turn a one-row aggregate into one row per name.

    ``value_groups[j][i]`` is the column holding output ``out_names[j]`` for
    ``names[i]``.
    """
    parts = []
    for i, n in enumerate(names):
        parts.append("'" + n.replace("'", "''") + "'")
        parts.extend(group[i] for group in value_groups)
    cols = ", ".join([label] + out_names)
    return one_row.select(F.expr(f"stack({len(names)}, {', '.join(parts)}) AS ({cols})"))


def time_text_profile(df: DataFrame, table_name: str, columns: list) -> DataFrame:
    """Per time column: present values, unparsable ones and offset-form ones."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_if(F.col(c).isNotNull() & parse_time(c).isNull()).alias(f"bad{i}"),
            F.count_if(is_offset_form(c)).alias(f"off{i}"),
        ]
    one = df.agg(*aggs)
    out = _unpivot(
        one,
        columns,
        [[f"nn{i}" for i in range(len(columns))], [f"bad{i}" for i in range(len(columns))],
         [f"off{i}" for i in range(len(columns))]],
        ["non_null", "unparsable", "offset_form"],
        "column_name",
    )
    return out.select(F.lit(table_name).alias("table_name"), "*")


def timestamp_conformance(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Presence, parse failures and offset use of the time text in both exports."""
    return time_text_profile(raw_prs, "pull_requests", PULL_REQUEST_TIME_COLUMNS).unionByName(
        time_text_profile(raw_issues, "issues", ISSUE_TIME_COLUMNS)
    )


# Consistency rules for the issue dimension: name and the condition a row violates.
def issue_rules() -> list:
    return [
        ("milestone_not_null", F.col("milestone_id").isNull()),
        ("title_max_256", F.char_length("title") > F.lit(256)),
        ("comments_non_negative", F.col("comments") < F.lit(0)),
        ("closed_after_created", F.col("closed_at") < F.col("created_at")),
        ("closed_has_time", (F.col("state") == F.lit("closed")) & F.col("closed_at").isNull()),
    ]


def check_constraints(df: DataFrame, rules: list) -> DataFrame:
    """Rows violating each ``(name, condition)`` rule, and rows checked.

    A rule whose condition is null on a row (a null operand) is not violated.
    """
    one = df.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, cond) in enumerate(rules)],
    )
    names = [n for n, _ in rules]
    return _unpivot(
        one, names, [[f"v{i}" for i in range(len(rules))], ["checked"] * len(rules)], ["violations", "checked"], "rule"
    )


def constraint_violations_issues(issues: DataFrame) -> DataFrame:
    """The issue dimension checked against :func:`issue_rules`."""
    return check_constraints(issues, issue_rules())


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct and repeated keys, distinct rows and null keys of one table.

    Exact repeats collapse first (grouping by every column), then per key,
    then globally: three partial aggregations and no join.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    is_key = F.col(key).isNotNull()
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(is_key & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~is_key, F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
    )


def key_uniqueness_report(raw_prs: DataFrame, raw_issues: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Key and repeat profile of the three raw exports."""
    return (
        key_profile(raw_prs, "pull_requests", "id")
        .unionByName(key_profile(raw_issues, "issues", "id"))
        .unionByName(key_profile(json_lines, "pr_json_lines", "line_id"))
    )


def missing_values_cleanup(raw_prs: DataFrame, fill_zero=("additions", "deletions"),
                           required=("milestone",)) -> DataFrame:
    """Sentinel and blank text to null, counters filled with 0, rows lacking ``required`` dropped.

    Only top-level string columns are cleaned; nested fields are untouched.
    Repeated rows stay repeated.
    """
    string_cols = {f.name for f in raw_prs.schema.fields if f.dataType.typeName() == "string"}
    cleaned = []
    for c in raw_prs.columns:
        col = F.col(c)
        if c in string_cols:
            col = F.when((col == F.lit(MISSING_TEXT)) | col.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(col)
        if c in fill_zero:
            col = F.coalesce(col, F.lit(0).cast(raw_prs.schema[c].dataType))
        cleaned.append(col.alias(c))
    out = raw_prs.select(*cleaned)
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def late_and_stale(df: DataFrame, table_name: str) -> DataFrame:
    """Late rows (exported over 72 hours after their update) and stale rows.

    A row is stale when a row of the same id exported strictly earlier has a
    strictly later update time.  Rows are first collapsed to distinct
    (id, export time, update time) with counts, then a per-id window keeps
    the greatest update time of strictly earlier exports.
    """
    shaped = df.select("id", "exported_at", parse_time("updated_at").alias("upd"))
    counted = shaped.groupBy("id", "exported_at", "upd").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("id").orderBy(F.unix_micros("exported_at")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = counted.withColumn("_prev", F.max("upd").over(w))
    # Lateness depends only on the grouped columns, so one pass over the
    # collapsed rows gives every count.
    is_late = F.col("exported_at") > F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), F.col("upd"))
    return flagged.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_late, F.col("_n"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_prev") > F.col("upd"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("stale_rows"),
    )


def late_arrivals(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Late and stale row counts of both exports."""
    return late_and_stale(raw_prs, "pull_requests").unionByName(late_and_stale(raw_issues, "issues"))


def pr_version_history(raw_prs: DataFrame) -> DataFrame:
    """For ids exported more than once: rows, distinct rows, export span and states.

    Exact repeats collapse first, then the per-id summary sums their counts;
    both steps aggregate partially before shuffling.
    """
    rows = raw_prs.groupBy(*raw_prs.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = rows.groupBy("id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.array_sort(F.collect_set("state")).alias("states"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def duplicate_issue_numbers(raw_issues: DataFrame) -> DataFrame:
    """Issue numbers carried by two or more distinct issue ids, with those ids."""
    pairs = raw_issues.where(F.col("number").isNotNull()).select("number", "id").distinct()
    per_number = pairs.groupBy("number").agg(
        F.count("id").alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return per_number.where(F.col("n_ids") >= 2)

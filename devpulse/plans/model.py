"""The warehouse model: fact table, issue dimension and label bridge.

``fact_pull_requests`` and ``dim_issues`` hold the current version of each id
(see :mod:`devpulse.operators.versions`) with times parsed to UTC instants.
``dim_labels`` is a bridge of pull requests to every label they carried in
any exported version, so labels removed in a later version still count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.time import parse_time
from devpulse.operators.versions import latest_per_key, version_order

def current_pull_requests(raw_prs: DataFrame, columns=None) -> DataFrame:
    """The current version of each pull-request id, raw columns as exported."""
    return latest_per_key(raw_prs, "id", version_order(), columns)


def current_issues(raw_issues: DataFrame, columns=None) -> DataFrame:
    """The current version of each issue id, raw columns as exported."""
    return latest_per_key(raw_issues, "id", version_order(), columns)


def fact_projection() -> list:
    """The 13 fact columns of a pull-request record, times parsed."""
    return [
        F.col("id").alias("pr_id"),
        F.col("number").alias("issue_no"),
        parse_time("created_at").alias("created_at"),
        parse_time("closed_at").alias("closed_at"),
        parse_time("merged_at").alias("merged_at"),
        F.col("state"),
        F.col("comments"),
        F.col("additions"),
        F.col("commits"),
        F.col("deletions"),
        F.col("changed_files"),
        F.col("milestone.id").alias("milestone_id"),
        F.col("user.id").alias("user_id"),
    ]


def shape_fact(records: DataFrame) -> DataFrame:
    """Fact columns of pull-request records (times parsed), one row per record."""
    return records.select(*fact_projection())


def _narrow(projection: list, names: list, columns) -> tuple:
    """The projections and names of ``columns`` (all when None), in table order."""
    if columns is None:
        return projection, names
    wanted = set(columns)
    unknown = wanted - set(names)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    keep = [i for i, n in enumerate(names) if n in wanted or i == 0]
    return [projection[i] for i in keep], [names[i] for i in keep]


def fact_pull_requests(raw_prs: DataFrame, columns=None) -> DataFrame:
    """One row per pull-request id from its current version.

    Records are shaped to the fact columns before the version choice, so
    the shuffle carries parsed timestamps and ids rather than raw text and
    whole structs, and the scan reads only the nested fields it needs.
    ``columns`` narrows the table to the columns a query uses (``pr_id`` is
    always kept); the winner is still one whole version, so the values of
    a row always come from the same record.
    """
    projection, names = _narrow(fact_projection(), schemas.FACT_COLUMNS, columns)
    shaped = raw_prs.select(*projection, *[o.alias(f"_v{i}") for i, o in enumerate(version_order())])
    return latest_per_key(shaped, "pr_id", [F.col("_v0"), F.col("_v1")], names)


def issue_projection() -> list:
    """The 14 issue-dimension columns of an issue record, times parsed."""
    return [
        F.col("id").alias("issue_id"),
        F.col("number").alias("issue_no"),
        F.col("title"),
        parse_time("created_at").alias("created_at"),
        parse_time("closed_at").alias("closed_at"),
        parse_time("updated_at").alias("updated_at"),
        F.col("state"),
        F.col("comments"),
        F.col("closed_by"),
        F.col("url"),
        F.col("locked"),
        F.col("state_reason"),
        F.col("milestone.id").alias("milestone_id"),
        F.col("user.id").alias("user_id"),
    ]


def dim_issues(raw_issues: DataFrame, columns=None) -> DataFrame:
    """One row per issue id from its current version; ``columns`` narrows it as in the fact."""
    projection, names = _narrow(issue_projection(), schemas.DIM_ISSUE_COLUMNS, columns)
    shaped = raw_issues.select(
        *projection, parse_time("updated_at").alias("_upd"), F.col("exported_at").alias("_exported_at")
    )
    return latest_per_key(shaped, "issue_id", [F.col("_upd"), F.col("_exported_at")], names)


# Bridge columns taken from one label element: output name and element field.
LABEL_FIELDS = [
    ("label_id", "id"),
    ("label_desc", "description"),
    ("label_name", "name"),
    ("label_color", "color"),
    ("label_node_id", "node_id"),
    ("label_url", "url"),
    ("label_default", "default"),
]


def _label_fields(element: str = "label") -> list:
    """SQL projections of the label element's fields, in bridge order."""
    return [f"{element}.`{field}` AS {name}" for name, field in LABEL_FIELDS]


def explode_labels(raw_prs: DataFrame) -> DataFrame:
    """One row per label element of every exported record, repeats kept.

    A null or empty array gives no row; a null element gives a row of null
    label fields.  ``position`` is the 0-based index within the array.
    """
    exploded = raw_prs.select(
        F.col("id").alias("pr_id"),
        F.col("number").alias("issue_no"),
        "exported_at",
        F.posexplode("labels").alias("position", "label"),
    )
    return exploded.selectExpr("pr_id", "issue_no", "position", "exported_at", *_label_fields())


def label_rows(records: DataFrame) -> DataFrame:
    """Bridge-shaped rows (repeats kept) from records with id, number and labels."""
    exploded = records.select(
        F.col("id").alias("pr_id"),
        F.col("number").alias("issue_no"),
        F.explode("labels").alias("label"),
    )
    return exploded.selectExpr("pr_id", "issue_no", *_label_fields())


def dim_labels(raw_prs: DataFrame) -> DataFrame:
    """Each distinct (pull request, label attributes) row over all versions."""
    return label_rows(raw_prs).distinct()


def nested_field_extract(raw_prs: DataFrame) -> DataFrame:
    """Author and milestone struct fields as plain columns, with the label count."""
    return raw_prs.select(
        "id",
        "exported_at",
        F.col("user.id").alias("user_id"),
        F.col("user.login").alias("user_login"),
        F.col("user.type").alias("user_type"),
        F.col("milestone.id").alias("milestone_id"),
        F.col("milestone.number").alias("milestone_number"),
        F.col("milestone.title").alias("milestone_title"),
        F.when(F.col("labels").isNotNull(), F.size("labels")).cast("int").alias("label_count"),
    )


def parse_pr_timestamps(raw_prs: DataFrame) -> DataFrame:
    """The four time texts of each exported record as UTC timestamps."""
    return raw_prs.select(
        "id",
        "exported_at",
        *[parse_time(c).alias(c) for c in ("created_at", "updated_at", "closed_at", "merged_at")],
    )


def dedup_pull_requests(raw_prs: DataFrame) -> DataFrame:
    """The current raw record of each pull-request id, all fields as exported."""
    return current_pull_requests(raw_prs, schemas.RAW_PULL_REQUESTS.fieldNames())


def dedup_issues(raw_issues: DataFrame) -> DataFrame:
    """The current raw record of each issue id, all fields as exported."""
    return current_issues(raw_issues, schemas.RAW_ISSUES.fieldNames())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once; nulls compare equal, nested values field by field."""
    return df.distinct()


def build_model(raw_prs: DataFrame, raw_issues: DataFrame) -> dict:
    """The three warehouse tables as lazy DataFrames keyed by table name."""
    return {
        "fact_pull_requests": fact_pull_requests(raw_prs),
        "dim_issues": dim_issues(raw_issues),
        "dim_labels": dim_labels(raw_prs),
    }

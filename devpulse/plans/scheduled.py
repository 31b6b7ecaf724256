"""The scheduled refresh of the whole warehouse model: one batch of both exports after the other.

Each batch is folded into the stored fact table, issue dimension and label bridge and into the running
totals of the activity report, and one commit switches them all (see :mod:`devpulse.plans.key_ranges`).  A run takes the batches that no earlier run
has committed, so a stopped run resumes at its first unfinished batch and none is applied twice.

A batch stores only the rows that it adds or replaces, in pieces of one key range each; of a key's stored rows
the last applied one is current.  What is written thus grows with the batch, not with the table.
"""

import posixpath
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse import schemas
from devpulse.functions.time import parse_time, utc_date
from devpulse.operators.versions import latest_per_key
from devpulse.plans import key_ranges, model, running_report

#: Stored rows keep the times by which later versions are judged.
VERSION = ["updated_at", "exported_at"]


def _with_version(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(c, T.TimestampType()) for c in VERSION if c not in schema.names]])


STORED_SCHEMAS = {"fact_pull_requests": _with_version(schemas.FACT_PULL_REQUESTS),
                  "dim_issues": _with_version(schemas.DIM_ISSUES), "dim_labels": schemas.DIM_LABELS}
TABLE_KEYS = {"fact_pull_requests": "pr_id", "dim_issues": "issue_id", "dim_labels": "pr_id"}
#: What the report's totals need to know of a row, also to take it back once it is replaced.
TERMS = {"fact_pull_requests": ["issue_no", "created_at", "merged_at", "state", "additions", "deletions", "milestone_id"],
         "dim_issues": ["issue_no", "created_at"], "dim_labels": ["label_id", "label_name"]}
#: Pieces of a key range beyond which its current rows are gathered into one.
MERGE_AFTER = 100


def fold_versions(stored: DataFrame, new: DataFrame, key: str, order: list) -> DataFrame:
    """Stored and new rows merged to the current version of each key, and its ``change``.

    Both have the same columns and one row per key.  The row with the later times in ``order`` wins, where
    a missing time comes before all others; on a tie the new row wins.
    ``change`` is ``inserted`` for new keys, ``replaced`` where a new row won over a stored one, else
    ``kept``.
    """
    def ranked(df, is_new):
        row = F.struct(*[F.col(c) for c in stored.columns])
        return df.select(F.col(key).alias("_key"), F.struct(*order, F.lit(is_new).alias("new"), row.alias("row")).alias("_v"))

    best = ranked(stored, False).union(ranked(new, True)).groupBy("_key").agg(
        F.max("_v").alias("_v"), F.every(F.col("_v.new")).alias("_absent"))
    change = F.when(F.col("_absent"), "inserted").when(F.col("_v.new"), "replaced").otherwise("kept")
    return best.select("_v.row.*", change.alias("change"))


def fold_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of both tables; ``change`` is ``inserted`` for those not stored before, else ``kept``."""
    both = stored.withColumn("_new", F.lit(False)).union(new.withColumn("_new", F.lit(True)))
    change = F.when(F.every("_new"), "inserted").otherwise("kept")
    return both.groupBy(*stored.columns).agg(change.alias("change"))


def _stored_schema(name: str) -> T.StructType:
    """Columns of a stored piece, with the commit that applied each row and what the row replaced."""
    schema, applied = STORED_SCHEMAS[name], T.StructField("applied", T.LongType())
    replaced = T.StructType([applied, *[schema[c] for c in [*VERSION, *TERMS[name]] if c in schema.names]])
    return T.StructType([*schema.fields, applied, T.StructField("replaced", replaced)])


def _range_of(piece: str) -> int:
    return int(piece.rpartition("=")[2])


def read_pieces(spark: SparkSession, pieces: dict, name: str, ranges=None) -> DataFrame:
    """All stored rows of a table, or of some of its ranges, replaced ones included."""
    paths, schema = [p for p in pieces.values() if ranges is None or _range_of(p) in ranges], _stored_schema(name)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_rows(spark: SparkSession, pieces: dict, name: str, columns: list, ranges=None) -> DataFrame:
    """The rows that make up a table; label rows are never replaced."""
    rows = read_pieces(spark, pieces, name, ranges)
    return rows.select(*columns) if name == "dim_labels" else latest_per_key(rows, TABLE_KEYS[name], [F.col("applied")], columns)


def newer_versions(stored: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """The rows of ``new`` that become current, each with the stored row that it replaces (null for a new key).

    ``new`` has one row per key.  The later version wins, where a missing time comes before all others; on a
    tie the new row does.
    """
    key = F.col(TABLE_KEYS[name]).alias("_key")
    held = stored.select(key, F.struct("applied", *VERSION, *TERMS[name]).alias("replaced"))
    both = held.unionByName(new.select(key, F.struct(*new.columns).alias("row")), allowMissingColumns=True)
    best = both.groupBy("_key").agg(F.max("replaced").alias("replaced"), F.max("row").alias("row"))
    new_time, old_time = (F.struct(*[F.col(f"{side}.{c}") for c in VERSION]) for side in ("row", "replaced"))
    return best.where(F.col("row").isNotNull() & (F.col("replaced").isNull() | (new_time >= old_time))).select("row.*", "replaced")


def changed_terms(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The terms of rows that a batch stored in ``folder``, with ``sign`` 1, and of those they replaced, with ``sign`` -1."""
    rows = spark.read.schema(_stored_schema(name)).parquet(folder)
    added = rows.select(*TERMS[name], F.lit(1).cast("long").alias("sign"))
    if name == "dim_labels":
        return added
    replaced = rows.where("replaced IS NOT NULL").select(*[f"replaced.{c}" for c in TERMS[name]], F.lit(-1).cast("long").alias("sign"))
    return added.union(replaced)


def merge_pieces(spark: SparkSession, pieces: list, name: str, state_dir: str, ids: int) -> dict:
    """The numbered pieces of a table, after ranges in more than ``MERGE_AFTER`` of them were gathered into one each."""
    many = [r for r, n in Counter(map(_range_of, pieces)).items() if n > MERGE_AFTER]
    if many:
        rows = current_rows(spark, dict(enumerate(pieces)), name, [*STORED_SCHEMAS[name].names, "applied"], many)
        folder = key_ranges.write_ranges(rows, TABLE_KEYS[name], ids, state_dir, name)
        pieces = [p for p in pieces if _range_of(p) not in many] + [posixpath.join(folder, f"key_range={r}") for r in many]
    return dict(enumerate(pieces))


def winning_versions(raw: DataFrame, projection: list, name: str) -> DataFrame:
    """The winning version of each key of an export, shaped like the stored table ``name``."""
    shaped = raw.select(*projection, *([] if name == "dim_issues" else [parse_time("updated_at").alias("updated_at")]), "exported_at")
    return latest_per_key(shaped, TABLE_KEYS[name], [F.col(c) for c in VERSION], STORED_SCHEMAS[name].names)


def apply_batch(spark: SparkSession, prs: DataFrame, issues: DataFrame, state_dir: str, current: dict,
                batch: str | None, ids: int) -> dict:
    """Fold one batch of both exports into the stored model and commit all tables together.

    ``current`` is the last commit.  Batches may come in any order, also later ones with older exports.
    """
    number = max((r.commit for r in current.values()), default=0) + 1
    ranges = {"id": key_ranges.touched_ranges(prs, "id", ids), "issue": key_ranges.touched_ranges(issues, "id", ids)}
    new = {"fact_pull_requests": winning_versions(prs, model.fact_projection(), "fact_pull_requests"),
           "dim_issues": winning_versions(issues, model.issue_projection(), "dim_issues"), "dim_labels": model.dim_labels(prs)}
    written, held = {}, {}
    for name, rows in new.items():
        held[name] = current[name].folders if current else {}
        stored = read_pieces(spark, held[name], name, ranges["issue" if name == "dim_issues" else "id"])
        if name == "dim_labels":
            newer = fold_rows(stored.select(*rows.columns), rows).where("change = 'inserted'").drop("change")
        else:
            newer = newer_versions(stored, rows, name)
        written[name] = key_ranges.write_ranges(newer.withColumn("applied", F.lit(number).cast("long")), TABLE_KEYS[name], ids, state_dir, name)

    changes = [spark.read.schema("replaced struct<applied: long>, key_range long").parquet(path).select(F.lit(name).alias("name"), "replaced", "key_range")
               for name, path in written.items()]
    counts = changes[0].union(changes[1]).union(changes[2]).groupBy("name", "key_range").agg(
        F.count("*").alias("n"), F.count("replaced.applied").alias("replaced")).collect()
    states = {}
    for name, path in written.items():
        found = [r for r in counts if r.name == name]
        replaced = sum(r.replaced for r in found)
        inserted = sum(r.n for r in found) - replaced
        before = current[name].n_rows if current else 0
        pieces = [*held[name].values(), *[posixpath.join(path, f"key_range={r.key_range}") for r in found]]
        states[name] = (inserted, replaced, before + inserted, merge_pieces(spark, pieces, name, state_dir, ids))

    changed = {name: changed_terms(spark, path, name) for name, path in written.items()}
    states |= running_report.update(spark, state_dir, current, changed, ids)
    return key_ranges.commit(spark, state_dir, number, batch, states)


def apply_yearly_exports(raw_prs: DataFrame, raw_issues: DataFrame, state_dir: str, ids: int = key_ranges.RANGE_IDS) -> DataFrame:
    """Apply every year of both exports that was not applied yet, and report all that ever were.

    A batch holds the rows exported in one UTC calendar year (rows without an export time come first).
    Returns ``batch_year``, ``table_name``, ``inserted``, ``replaced`` and ``n_rows`` after the batch.
    """
    spark = raw_prs.sparkSession
    year = F.year(utc_date("exported_at"))
    years = {y for y, in raw_prs.select(year).union(raw_issues.select(year)).distinct().collect()}
    done = {r.batch for r in key_ranges.read_commits(spark, state_dir).select("batch").distinct().collect()}
    current = key_ranges.last_commit(spark, state_dir)
    for batch in sorted(years, key=lambda y: y or 0):
        name = None if batch is None else str(batch)
        if name not in done:
            rows = [df.where(F.equal_null(year, F.lit(batch))) for df in (raw_prs, raw_issues)]
            current = apply_batch(spark, *rows, state_dir, current, name, ids)
    return key_ranges.read_commits(spark, state_dir).where(F.col("table_name").isin(*TABLE_KEYS)).select(
        F.col("batch").cast("int").alias("batch_year"), "table_name", "inserted", "replaced", "n_rows")


def stored_model(spark: SparkSession, state_dir: str) -> dict:
    """The three tables as of the last commit, with the columns of the model."""
    columns = {"fact_pull_requests": schemas.FACT_COLUMNS, "dim_issues": schemas.DIM_ISSUE_COLUMNS, "dim_labels": schemas.DIM_LABEL_COLUMNS}
    return {name: current_rows(spark, row.folders, name, columns[name])
            for name, row in key_ranges.last_commit(spark, state_dir).items() if name in TABLE_KEYS}

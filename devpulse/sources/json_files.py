"""Pull-request exports stored as JSON files (arrays spread over many lines, or JSON Lines)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from devpulse import schemas


def read_json_records(spark: SparkSession, path: str, schema=schemas.PULL_REQUEST_RECORD,
                      multiline: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Read JSON records with a declared schema.

    ``multiline=True`` reads files holding one JSON array (one row per
    element) or one object spread over several lines; such a file is read by
    one task.  ``multiline=False`` reads JSON Lines, which Spark splits across
    tasks.  ``FAILFAST`` makes a truncated or malformed file fail the read
    instead of producing partial or all-null rows.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multiline)
        .option("mode", mode)
        .json(path)
    )


def read_array_files(spark: SparkSession, folder: str, schema=schemas.PULL_REQUEST_RECORD) -> DataFrame:
    """Read JSON array export files laid out as ``folder/file_name=<name>/...``.

    One row per array element, with the declared fields and the file's
    name.  A truncated or malformed file fails the read.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("file_name", T.StringType())])
    rows = read_json_records(spark, folder, schema=full, multiline=True, mode="FAILFAST")
    return rows.select("file_name", *schema.fieldNames())

"""Registering the warehouse tables in the data catalog, with exact statistics of every column."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_tables(spark: SparkSession, tables: dict, database: str, folder: str) -> None:
    """Store each table under ``folder`` and register it in ``database``, replacing earlier ones."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", posixpath.join(folder, name)).saveAsTable(f"`{database}`.`{name}`")


def describe_columns(spark: SparkSession, database: str, names: list) -> DataFrame:
    """One row per column of the registered tables, read through the catalog.

    ``nulls``, ``distinct_values`` and ``max_length`` (in characters; only for text) are exact.  Each
    value is first reduced to one row with its count, so a column costs one shuffle of its distinct
    values however often they repeat.
    """
    parts = [_describe(spark.table(f"`{database}`.`{name}`"), name) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _describe(table: DataFrame, name: str) -> DataFrame:
    columns = []
    for position, field in enumerate(table.schema.fields, 1):
        value = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        columns.append(F.struct(
            F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.count_if(value.isNull()).alias("nulls"),
            F.count_distinct(value).alias("distinct_values"),
            (F.max(F.char_length(value)) if text else F.lit(None)).cast("long").alias("max_length"),
        ))
    return table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))

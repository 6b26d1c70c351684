"""The session catalog: register DataFrames as named views and describe what is there."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str, is_global: bool = False) -> None:
    """Register (or replace) ``df`` as a view queried by SQL under ``name``."""
    if is_global:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def describe_tables(spark: SparkSession, pattern: str = "*",
                    names: Iterable[str] | None = None) -> DataFrame:
    """Columns of the session's tables and views whose names match ``pattern`` ('*' is a
    wildcard, case-insensitive), restricted to ``names`` when given: table_name (lower
    case), 1-based position, column_name and Spark's simple type string. Only catalog
    metadata is read, never table data."""
    wanted = {n.lower() for n in names} if names is not None else None
    rows = []
    for t in spark.catalog.listTables(pattern=pattern):
        name = t.name.lower()
        if wanted is not None and name not in wanted:
            continue
        for pos, field in enumerate(spark.table(t.name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table or view registered in the session catalog."""
    return spark.table(name)

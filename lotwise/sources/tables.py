"""Typed scans of the operational tables.

Each table is one Parquet dataset ``<path>/<name>.parquet``. Loading checks
the physical columns against the declared schema and fails the whole job on a
missing or mistyped column instead of producing wrong rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table, verify its columns and return them in declared order.

    Every read checks the table's Parquet footer, since a table may have been
    rewritten since the last one.
    """
    declared = schema or schemas.SCHEMAS[name]
    location = table_path(path, name)
    check_schema(name, spark.read.parquet(location).schema, declared)
    return spark.read.schema(declared).parquet(location)


def load_tables(spark: SparkSession, path: str,
                names: list[str] | None = None) -> dict[str, DataFrame]:
    """Typed scan of the operational tables (all eight unless ``names`` is given)."""
    return {n: read_table(spark, path, n) for n in (names or schemas.TABLES)}


def read_command_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "command_log", schemas.COMMAND_LOG)


def read_api_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "api_requests", schemas.API_REQUESTS)


def missing_required(name: str) -> Column:
    """True when a row lacks one of the table's required values."""
    cols = schemas.REQUIRED[name]
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows read and rows missing a required value.

    One global aggregate per table (a single pass each), unioned; the result
    has one row per table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_read"),
               F.count_if(missing_required(name)).alias("rows_missing_required"))
          .select(F.lit(name).alias("table_name"), "rows_read", "rows_missing_required")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def split_required(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with every required value, and the quarantined rest."""
    bad = missing_required(name)
    return df.where(~bad), df.where(bad)


def write_snapshot(tables: dict[str, DataFrame], folder: str, quarantine: bool = True) -> None:
    """Write each table as ``folder/<name>.parquet``.

    With ``quarantine``, rows missing a required value go to
    ``folder/_quarantine/<name>.parquet`` instead of the table.
    """
    folder = folder.rstrip("/")
    for name, df in tables.items():
        if quarantine and name in schemas.REQUIRED:
            good, bad = split_required(name, df)
            bad.write.parquet(f"{folder}/_quarantine/{name}.parquet")
        else:
            good = df
        good.write.parquet(f"{folder}/{name}.parquet")


def load_report_sql() -> str:
    """SQL for the load report, for checking it on another engine."""
    parts = []
    for name in schemas.TABLES:
        missing = " OR ".join(f"{c} IS NULL" for c in schemas.REQUIRED[name])
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
                     f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS rows_missing_required "
                     f"FROM {name}")
    return "\nUNION ALL\n".join(parts)

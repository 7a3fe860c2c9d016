"""Repair of imported tables: misspelt values, absent values and rows beyond repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.billing import ntz
from lotwise.functions.text import blank
from lotwise.sources.schemas import DEFAULTS, ENUMS

# Outer white space of any kind, tabs and line breaks included.
_OUTER_SPACE = r"^\s+|\s+\z"


def _change(table: str, field: T.StructField, as_of: Column) -> Column | None:
    """What repair does to one column of a row: (column_name, action, old_value, new_value), or null."""
    name, column = field.name, F.col(field.name)
    default = DEFAULTS[table].get(name)
    filled = as_of if name == "updated_at" else F.lit(default)
    allowed = ENUMS.get((table, name))
    if default is None and allowed is None and name != "updated_at":
        return None
    absent = blank(name) if isinstance(field.dataType, T.StringType) else column.isNull()
    action = F.when(absent, F.lit("refused" if allowed and default is None else "filled"))
    value = F.when(absent, filled.cast(field.dataType).cast("string"))
    if allowed:
        spelled = F.lower(F.regexp_replace(name, _OUTER_SPACE, ""))
        action = (action.when(column.isin(allowed), None)
                  .when(spelled.isin(allowed), F.lit("respelled")).otherwise("refused"))
        value = value.when(spelled.isin(allowed), spelled)
    return F.when(action.isNotNull(), F.struct(
        F.lit(name).alias("column_name"), action.alias("action"),
        column.cast("string").alias("old_value"), value.alias("new_value")))


def repair_table(name: str, table: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(repaired rows, refused rows as stored, changes) of one table.

    A value outside the schema's list is respelled if trimming and lower-casing
    make it fit, else the row is refused. Null and blank values take the
    schema's default, ``updated_at`` takes ``as_of``; without a default the row
    is refused. All three results come from the same expressions on a row, so
    nothing is shuffled.
    """
    changes = {f.name: c for f in table.schema.fields
               if (c := _change(name, f, ntz(as_of))) is not None}
    judged = table.withColumn("_changes", F.array_compact(F.array(*changes.values())))
    refused = F.exists("_changes", lambda c: c["action"] == "refused")

    def mended(field: T.StructField) -> Column:
        if field.name not in changes:
            return F.col(field.name)
        own = F.filter("_changes", lambda c: c["column_name"] == field.name)
        return F.when(F.size(own) > 0, F.get(own, F.lit(0))["new_value"].cast(field.dataType)) \
                .otherwise(F.col(field.name)).alias(field.name)

    found = judged.select(F.lit(name).alias("table_name"), "id", F.explode("_changes").alias("c"))
    return (judged.where(~refused).select(*map(mended, table.schema.fields)),
            judged.where(refused).select(table.columns),
            found.select("table_name", "id", "c.*"))


def repair_tables(t: dict[str, DataFrame], as_of, folder: str) -> DataFrame:
    """Repair slots, tickets, payments and shifts; one row per value changed or refused.

    Writes ``folder/<name>.parquet`` without the refused rows, which go to
    ``folder/_quarantine/<name>.parquet`` as they were stored. Repairing the
    repaired tables finds nothing.
    """
    folder, found = folder.rstrip("/"), []
    for name in DEFAULTS:
        repaired, refused, changes = repair_table(name, t[name], as_of)
        repaired.write.parquet(f"{folder}/{name}.parquet")
        refused.write.parquet(f"{folder}/_quarantine/{name}.parquet")
        found.append(changes)
    return reduce(DataFrame.unionByName, found)

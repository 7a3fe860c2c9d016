"""Running totals over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.common import saved


def with_total_before(rows: DataFrame, group: list[str], order: list[Column], value: str,
                      name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` must tell all rows of a group apart. The rows are range-sorted
    into parts and written with their part's number, so that a retry can't
    deal them anew; sums of parts then give each part its offset, and only the
    rows of a part are summed one by one. A group may hold all rows.
    """
    parts = saved(rows.repartitionByRange(*[F.col(c) for c in group], *order)
                  .withColumn("_part", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .drop("_sum"))
    above = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (parts.withColumn("_above", F.coalesce(F.sum(value).over(above), F.lit(0)))
            .join(offsets, [*group, "_part"])
            .withColumn(name, F.col("_offset") + F.col("_above"))
            .drop("_part", "_offset", "_above"))

"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import new_run_dir

# Rows of a narrow table (a few longs each) that are broadcast at most; 16 MB or so.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    Cuts the lineage: later steps reread the files, so neither they nor a retry
    after a lost executor repeat the work above. Unlike ``checkpoint()`` it
    computes the rows once and keeps columns prunable.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_small_side(table: DataFrame, size: Column | None = None) -> DataFrame:
    """Mark a saved narrow table for broadcast if its size allows it.

    ``size`` is an aggregate that counts what its rows hold, if not one value
    each. Above ``BROADCAST_ROWS`` the table is returned as it is and Spark
    shuffles it.
    """
    held = table.agg(F.count("*") if size is None else size).first()[0] or 0
    return F.broadcast(table) if held <= BROADCAST_ROWS else table


def at_most(table: DataFrame, count: str, rows: int) -> Column:
    """Condition that picks the rows of highest ``count``, ``rows`` of them or somewhat fewer.

    Rows of nearly the same count (within a tenth) are picked together or not at all.
    """
    level = F.floor(F.log2(count) * 8)
    sizes = dict(table.groupBy(level).count().collect())
    held, least = 0, None
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > rows:
            break
        least = at
    return F.lit(False) if least is None else level >= least


def chunk_pairs(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Cells in which the members of a group meet, (bucket, low, high, members).

    ``rows`` has ``bucket``, ``chunk`` and ``chunks``: its group, the member's
    chunk and the number of chunks. Each pair of chunks is a cell of its own, so
    a huge group spreads over many tasks and no cell outgrows a task.
    ``members`` holds ``columns`` and ``chunk``. Cells of one member are left out.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    return (rows.select("*", other)
            .groupBy("bucket", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high"))
            .agg(F.collect_list(F.struct(*columns, "chunk")).alias("members"))
            .where(F.size("members") > 1))

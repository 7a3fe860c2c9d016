"""Quality jobs, sketches and models against brute-force versions and held-out data."""

import bisect
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from lotwise.sources.tables import SchemaMismatch, load_report, load_tables
from tests.fixtures import build


def test_load_fails_on_a_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-bad-")
    spark.createDataFrame([(1, "x")], "id string, username string").write.parquet(
        f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, ["users"])


def test_load_report_counts_rows_missing_required_values(spark):
    t = build(spark)
    t["drivers"] = t["drivers"].unionByName(t["drivers"].limit(1).withColumn(
        "full_name", F.lit(None).cast("string")))
    got = {r.table_name: (r.rows_read, r.rows_missing_required) for r in load_report(t).collect()}
    assert got["drivers"] == (4, 1) and got["users"] == (4, 0)

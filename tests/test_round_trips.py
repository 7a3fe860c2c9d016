"""Exports and loads that must not lose anything. All rows are made up for the tests."""

import datetime

import pytest
from lotwise.sources.tables import SchemaMismatch, read_table


def test_rewritten_table_without_a_column_fails_to_load(spark, sf001, tmp_path):
    path = str(tmp_path)
    users = read_table(spark, sf001, "users")
    users.write.parquet(f"{path}/users.parquet")
    read_table(spark, path, "users")
    users.drop("email").write.mode("overwrite").parquet(f"{path}/users.parquet")
    with pytest.raises(SchemaMismatch, match="email"):
        read_table(spark, path, "users")

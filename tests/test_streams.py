"""Streams against their batch forms, including duplicates, late rows and restarts."""

import datetime as dt

from pyspark.sql import functions as F
from lotwise.sources.commands import ingest
from lotwise.sources.tables import load_tables
from lotwise.streaming import counts
from tests.commands import log


def test_audit_count_stream_equals_batch(spark, sf001):
    audit = load_tables(spark, sf001, ["audit_logs"])["audit_logs"]
    streamed = counts.stream_audit_counts(spark, audit, pieces=3)
    batch = (audit.groupBy(F.to_date("created_at").alias("date"), "action")
             .agg(F.count(F.lit(1)).alias("actions")))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_late_requests_are_those_behind_the_largest_time_before_them(spark, monkeypatch):
    """Made-up times, in the log's order; every third request or so is late."""
    import random

    monkeypatch.setattr(counts, "BLOCK_ROWS", 7)
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=i + rng.choice([0, 0, -14, -15, -16, -40, 9]))
             for i in range(60)]
    rows = spark.createDataFrame(list(zip(times, range(60))), "ts timestamp_ntz, position long")
    for largest in (None, start + dt.timedelta(minutes=30)):
        read, kept = largest, []
        for i, ts in enumerate(times):
            if read is None or ts >= read - dt.timedelta(minutes=15):
                kept.append(i)
            read = max(read or ts, ts)
        assert sorted(r.position for r in counts.on_time(rows.repartition(5), largest).collect()) == kept


def test_file_order_is_the_order_of_rows_in_files(spark, tmp_path):
    spark.range(0, 50, 1, 4).write.parquet(str(tmp_path / "rows"))
    placed = counts.in_file_order(spark.read.parquet(str(tmp_path / "rows")))
    assert sorted((r.position, r.id) for r in placed.collect()) == [(i, i) for i in range(50)]


def test_file_order_never_shuffles_the_log(spark, tmp_path):
    """Also when the log is too large to be broadcast."""
    spark.range(0, 50, 1, 4).write.parquet(str(tmp_path / "rows"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = counts.in_file_order(spark.read.parquet(str(tmp_path / "rows")))
        plan = placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_screened_requests_count_once_across_micro_batches(spark, tmp_path):
    """Made-up requests: copies within and across batches, a late one, and a repeated batch."""
    def batch(*minutes):
        day = dt.datetime(2024, 1, 1, 8)
        rows = [(day + dt.timedelta(minutes=m), "10.0.0.1", "GET", path, 200, None, None, 1.0, i)
                for i, (m, path) in enumerate(minutes)]
        return spark.createDataFrame(
            rows, "ts timestamp_ntz, ip_address string, method string, path string, "
                  "status_code int, user_id long, user_agent string, duration_ms double, "
                  "position long")

    screen = counts.RequestScreen(spark, str(tmp_path))
    screen.process(batch((1, "/api/a"), (20, "/api/a"), (20, "/api/a"), (21, "/home")), 0)
    second = batch((20, "/api/a"), (20, "/api/b"), (2, "/api/late"), (40, "/api/a"))
    screen.process(second, 1)
    screen.process(second, 1)
    got = spark.read.parquet(screen.counted).where("requests > 0")
    assert sorted((r.batch_id, r.event_time.minute, r.requests) for r in got.collect()) == [
        (0, 0, 1), (0, 15, 1), (1, 15, 1), (1, 30, 1)]

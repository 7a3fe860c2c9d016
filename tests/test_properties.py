"""Properties that must hold for any data: fees, report roll-ups, recovery, partitioning."""

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lotwise.functions.billing import billed_hours, duration_hours, fee, ntz
from lotwise.operators import reports
from lotwise.sources.commands import take_in_lines
from lotwise.sources.tables import load_tables

START = dt.datetime(2024, 1, 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10 * 86_400_000), min_size=2, max_size=40),
       st.sampled_from(["3.00", "5.00", "8.00", "0.00", "12.50"]))
def test_fees_never_fall_as_time_grows(spark, offsets, rate):
    rows = [(START, START + dt.timedelta(milliseconds=ms)) for ms in sorted(offsets)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    priced = df.select(fee(billed_hours(duration_hours("a", "b")),
                           F.lit(rate).cast("decimal(10,2)")).alias("f")).collect()
    fees = [r.f for r in priced]
    assert fees == sorted(fees)
    for (a, b), f in zip(rows, fees):
        ms = int((b - a).total_seconds() * 1000)
        assert f == D(-(-ms // 3_600_000)) * D(rate)


def test_daily_report_rolls_up_to_the_monthly_report(spark, sf01):
    t = load_tables(spark, sf01, ["parking_tickets", "payments"])
    daily = reports.daily_report(t, "2024-01-01", "2024-03-31")
    rolled = {r.m: tuple(r)[1:] for r in daily.groupBy(F.date_format("date", "yyyy-MM").alias("m"))
              .agg(F.sum("total_tickets"), F.sum("paid_tickets"), F.sum("pending_tickets"),
                   F.sum("total_revenue")).collect()}
    monthly = {r.month: tuple(r)[1:] for r in
               reports.monthly_report(t, "2024-01-01", "2024-03-31").collect()}
    assert rolled == monthly


def test_results_do_not_depend_on_partitioning(spark, sf01):
    t = load_tables(spark, sf01, ["parking_tickets", "payments", "users"])
    base = sorted(map(tuple, reports.cashier_report(t, "2024-01-01", "2024-03-31").collect()))
    shuffled = {k: v.repartition(13) for k, v in t.items()}
    again = sorted(map(tuple, reports.cashier_report(shuffled, "2024-01-01",
                                                     "2024-03-31").collect()))
    assert base == again


def test_command_lines_keep_broken_lines_as_rejects(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-lines-")
    # Made-up command lines; the second one is deliberately truncated.
    good = {"command_id": 1, "ts": 1711958400000000, "actor_id": 2, "kind": "set_slot_status",
            "body": {"slot_id": 3, "status": "vacant"}}
    broken = '{"command_id": 2, "ts": 1711958400000000, "body": {"slot'
    with open(f"{folder}/log.json", "w") as out:
        out.write(json.dumps(good) + "\n" + broken + "\n" + broken + "\n")
    taken = take_in_lines(spark, f"{folder}/log.json", f"{folder}/taken")
    got = taken.where("ok").collect()
    assert len(got) == 1 and got[0].command_id == 1
    assert got[0].ts == dt.datetime(2024, 4, 1, 8)
    assert got[0].fields == {"slot_id": "3", "status": "vacant"}
    rejects = spark.read.parquet(f"{folder}/taken/rejects").collect()
    assert [tuple(r) for r in rejects] == [(broken, 2)]


def test_ingest_matches_a_plain_python_reading(spark, sf001):
    import datetime as dt_
    import os

    import pandas as pd

    from lotwise.sources.commands import ingest
    from lotwise.sources.tables import read_command_log

    raw = pd.read_parquet(os.path.join(sf001, "command_log.parquet"))

    def is_object(text):
        try:
            value = json.loads(text, object_pairs_hook=lambda pairs: (
                dict(pairs) if len({k for k, _ in pairs}) == len(pairs) else None))
        except (ValueError, TypeError):
            return False
        return isinstance(value, dict)

    want = {}
    for cid, rows in raw.groupby("command_id"):
        first = rows["received_at"].min()
        ts = rows["ts"].iloc[0]
        want[cid] = (len(rows), first - ts > dt_.timedelta(minutes=10),
                     is_object(rows["body"].iloc[0]))
    got = {r.command_id: (r.deliveries, r.late, r.body_ok)
           for r in ingest(read_command_log(spark, sf001)).collect()}
    assert got == want

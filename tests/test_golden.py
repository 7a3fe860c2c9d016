"""Hand-checked results on the small made-up car park of fixtures.py."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lotwise.operators import reports, shifts, views
from tests.fixtures import AS_OF, build


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_report_counts_a_ticket_once_per_payment(t):
    got = rows(reports.daily_report(t, "2024-01-01", "2024-02-29"))
    assert got == [(dt.date(2024, 2, 1), 4, 2, 1, D("25.00")),
                   (dt.date(2024, 1, 31), 2, 2, 0, D("21.00")),
                   (dt.date(2024, 1, 30), 1, 1, 0, D("0.00"))]


def test_monthly_report(t):
    got = rows(reports.monthly_report(t, "2024-01-01", "2024-02-29"))
    assert got == [("2024-02", 4, 2, 1, D("25.00")), ("2024-01", 3, 3, 0, D("21.00"))]


def test_cashier_report_leaves_idle_cashiers_out(t):
    got = rows(reports.cashier_report(t, "2024-01-01", "2024-02-29"))
    assert got == [(3, "Doe, Jo", 3, D("25.00"), 2), (2, "Cam One", 4, D("21.00"), 2)]


def test_daily_summary_of_an_empty_day_has_null_status_counts(t):
    assert rows(reports.daily_summary(t, "2024-01-15")) == [(0, None, None, D("0.00"), 0)]


def test_dashboard_books_revenue_on_payment_day(t):
    got = rows(reports.dashboard_stats(t, "2024-02-01"))
    assert got == [(2, 1, 1, 1, 3, 1, 1, D("41.00"))]


def test_shift_summary_for_the_open_shift(t):
    got = rows(shifts.shift_summary(t, AS_OF))
    assert got == [(2, 1, 2, 0, 1, D("0.00"))]


def test_cashier_collections_go_to_the_check_in_cashier(t):
    got = {(r.payment_date, r.cashier_id): r.total_collected
           for r in reports.cashier_collections(t).collect()}
    assert got[(dt.date(2024, 2, 1), 2)] == D("16.00")
    assert got[(dt.date(2024, 2, 1), 3)] == D("25.00")


def test_receipts_take_the_first_payment(t):
    got = {r.id: r.amount for r in views.receipt_rows(t).collect()}
    assert got == {1: D("5.00"), 2: D("16.00"), 4: D("10.00")}


def test_reconcile_keeps_both_variances(t):
    closed = (t["shifts"].withColumn("status", F.lit("closed"))
              .withColumn("closing_amount", F.lit("116.00").cast("decimal(10,2)")))
    r = shifts.reconcile_shifts(dict(t, shifts=closed)).first()
    assert r.total_collected == D("16.00") and r.variance == D("100.00")
    assert r.expected_closing == D("100.00") and r.preview_variance == D("16.00")
    assert r.outcome == "over"

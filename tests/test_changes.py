"""Bulk change jobs on small made-up command logs, including broken and repeated commands."""

import datetime as dt
from decimal import Decimal as D

import pytest

from lotwise.changes import shifts as shift_changes
from lotwise.changes import stays
from tests.commands import log
from tests.fixtures import build


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


def by_id(df):
    return {r.command_id: r for r in df.collect()}


def test_check_out_prices_at_exit_and_refuses_repeats(spark, t):
    cmds = log(spark, [
        (70, 60, 2, "check_out", {"ticket_id": 5, "payment_method": "card"}),
        (71, 61, 2, "check_out", {"ticket_id": 5, "payment_method": "cash"}),
        (72, 62, 2, "check_out", {"ticket_id": 1, "payment_method": "cash"}),
        (73, 63, 2, "check_out", {"ticket_id": 99, "payment_method": "cash"}),
        (74, 64, 2, "check_out", {"ticket_id": 5, "payment_method": "cheque"}),
    ])
    got = by_id(stays.check_out(t, cmds).result)
    # Ticket 5 entered 02-01 09:45 on a 5.00 slot; exit at 04-01 09:00 is 1439.25 hours.
    assert got[70].accepted and got[70].total_amount == D("7200.00")
    assert got[71].reason == "not pending"
    assert got[72].reason == "not pending"
    assert got[73].reason == "unknown ticket"
    assert got[74].reason == "invalid payment method"


def test_close_shifts_take_the_latest_open_shift(spark, t):
    cmds = log(spark, [
        (90, -100, 2, "open_shift", {"opening_amount": "50"}),
        (91, 10, 2, "close_shift", {"closing_amount": "60.00"}),
        (92, 20, 2, "close_shift", {"closing_amount": ""}),
        (93, 30, 2, "close_shift", {"closing_amount": "5"}),
        (94, 40, 3, "close_shift", {"closing_amount": "lots"}),
    ])
    change = shift_changes.close_shifts(t, cmds)
    got = by_id(change.result)
    assert got[91].shift_id == 90 and got[91].accepted
    assert got[92].reason == "no open shift"
    assert got[93].reason == "no open shift"
    assert got[94].reason == "invalid amount"


def test_takings_count_payments_up_to_the_very_moment(spark, t):
    start = dt.datetime(2024, 2, 1)
    moments = spark.createDataFrame(
        [(1, 3, start.replace(hour=8, minute=9)), (2, 3, start.replace(hour=8, minute=10)),
         (3, 3, start.replace(hour=12)), (4, 2, start.replace(hour=12)),
         (5, 3, start.replace(day=2))], "command_id long, cashier_id long, ts timestamp_ntz")
    got = {r.command_id: r._collected for r in shift_changes.takings_at(t, moments).collect()}
    # Cashier 3 checked in ticket 4, paid with 10.00 at 8:10 and 15.00 at 9:30; cashier 2 ticket 2.
    assert got == {1: None, 2: D("10.00"), 3: D("25.00"), 4: D("16.00"), 5: None}

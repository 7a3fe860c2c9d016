"""The whole-day command batch: consistent snapshot, and no double application on rerun."""

import tempfile

from pyspark.sql import functions as F
from lotwise.plans import batch


def test_slot_edits_and_check_ins_apply_in_time_order(spark):
    from tests.commands import log
    from tests.fixtures import build

    t = build(spark)
    edit = {"slot_id": 4, "slot_number": "V01", "slot_name": "VIP Slot 1", "slot_type": "vip",
            "hourly_rate": "8.00", "daily_rate": "80.00", "status": "reserved"}
    inn = {"slot_id": 4, "license_plate": "NEW-9", "driver_name": "Dee"}
    cmds = log(spark, [
        (100, 5, 2, "check_in", inn),
        (101, 10, 1, "update_slot", edit),
        (103, 20, 2, "check_in", dict(inn, license_plate="NEW-10")),
        (104, 25, 1, "add_slot", {"slot_number": "C01", "slot_name": "Slot C01"}),
        (105, 2, 2, "check_in", {"slot_id": 104, "license_plate": "NEW-11", "driver_name": "E"}),
        (106, 30, 2, "check_in", {"slot_id": 104, "license_plate": "NEW-11", "driver_name": "E"}),
    ])
    folder = tempfile.mkdtemp(prefix="lotwise-order-") + "/day"
    batch.apply_command_batch(spark, t, cmds, "2024-04-01", folder)
    snap = batch.read_snapshot(spark, folder)
    tickets = {r.id: r for r in snap["parking_tickets"].collect()}
    # The check-in at minute 5 found the slot vacant; the edit at minute 10 reserved it.
    assert 100 in tickets and tickets[100].payment_status == "pending"
    assert 103 not in tickets
    assert 105 not in tickets and 106 in tickets
    slots = {r.id: r.status for r in snap["parking_slots"].collect()}
    assert slots[4] == "reserved" and slots[104] == "occupied"


def test_an_uncommitted_snapshot_is_not_read(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="lotwise-uncommitted-")
    with pytest.raises(FileNotFoundError):
        batch.read_snapshot(spark, folder)
    assert batch.committed_attempt(spark, folder) is None


def test_exits_pay_the_rate_in_force_and_need_one(spark):
    from decimal import Decimal

    from tests.commands import log
    from tests.fixtures import build

    t = build(spark)
    t["parking_slots"] = t["parking_slots"].withColumn(
        "hourly_rate", F.when(F.col("id") != 2, F.col("hourly_rate")))
    edit = {"slot_id": 4, "slot_number": "V01", "slot_name": "VIP Slot 1", "slot_type": "vip",
            "hourly_rate": "99.00", "daily_rate": "80.00", "status": "vacant"}
    cmds = log(spark, [
        (100, 0, 2, "check_in", {"slot_id": 4, "license_plate": "NEW-1", "driver_name": "Dee"}),
        (101, 30, 2, "check_out", {"ticket_id": 100, "payment_method": "cash"}),
        (102, 40, 1, "update_slot", edit),
        (103, 50, 2, "check_in", {"slot_id": 4, "license_plate": "NEW-1", "driver_name": "Dee"}),
        (104, 60, 2, "check_out", {"ticket_id": 103, "payment_method": "cash"}),
        (105, 5, 2, "check_in", {"slot_id": 2, "license_plate": "NEW-2", "driver_name": "Eve"}),
        (106, 60, 2, "check_out", {"ticket_id": 105, "payment_method": "cash"}),
    ])
    folder = tempfile.mkdtemp(prefix="lotwise-rates-") + "/day"
    batch.apply_command_batch(spark, t, cmds, "2024-04-01", folder)
    snap = batch.read_snapshot(spark, folder)
    paid = {r.ticket_id: r.amount for r in snap["payments"].where("id > 100").collect()}
    assert paid == {100: Decimal("8.00"), 103: Decimal("99.00")}
    assert snap["parking_tickets"].where("id = 105").first().payment_status == "pending"


def test_a_forced_delete_removes_what_the_account_recorded_that_day(spark):
    from tests.commands import log
    from tests.fixtures import build

    t = build(spark)
    cmds = log(spark, [
        (100, 0, 3, "check_in", {"slot_id": 4, "license_plate": "NEW-1", "driver_name": "Dee"}),
        (101, 30, 1, "delete_user", {"user_id": 3, "force_delete": True}),
        (102, 40, 1, "delete_user", {"user_id": 2, "force_delete": True}),
    ])
    folder = tempfile.mkdtemp(prefix="lotwise-deleted-") + "/day"
    batch.apply_command_batch(spark, t, cmds, "2024-04-01", folder)
    snap = batch.read_snapshot(spark, folder)
    assert snap["parking_tickets"].count() == snap["payments"].count() == 0
    assert sorted(r.user_id for r in snap["audit_logs"].collect()) == [1, 1]

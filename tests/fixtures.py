"""A small hand-checkable car park built for the tests (all names and numbers made up)."""

import datetime as dt
from decimal import Decimal as D

from lotwise.sources.schemas import SCHEMAS

AS_OF = "2024-02-01 12:00:00"


def ts(s):
    return dt.datetime.fromisoformat("2024-" + s)


def build(spark):
    users = [(1, "ada", "Ada Admin", "admin", None, None, True, ts("01-01 00:00:00"), None),
             (2, "cam", "Cam One", "cashier", None, None, True, ts("01-02 00:00:00"), None),
             (3, "doe", "Doe, Jo", "cashier", None, None, True, ts("01-03 00:00:00"), None),
             (4, "idle", "Idle Four", "cashier", None, None, True, ts("01-04 00:00:00"), None)]
    slots = [(1, "A01", "Slot A01", "occupied", "standard", D("5.00"), D("50.00"), ts("01-01 00:00:00"), None),
             (2, "A02", "Slot A02", "vacant", "standard", D("5.00"), D("50.00"), ts("01-01 00:00:00"), None),
             (3, "D01", "Disabled Slot 1", "reserved", "disabled", D("3.00"), D("30.00"), ts("01-01 00:00:00"), None),
             (4, "V01", "VIP Slot 1", "vacant", "vip", D("8.00"), D("80.00"), ts("01-01 00:00:00"), None),
             (5, "B01", "Slot B01", "out_of_service", "standard", D("5.00"), D("50.00"), ts("01-01 00:00:00"), None)]
    vehicles = [(1, "ABC-123", "Make", "M1", "Red", 2010, "Owner One", "+15550000001", None, ts("01-01 00:00:00"), None),
                (2, "abc_999", "Make", "M2", "Blue", 2012, "Owner Two", "+15550000002", None, ts("01-02 00:00:00"), None),
                (3, "XYZ 777", "Make", "M3", "Grey", 2015, "Owner Three", "+15550000003", None, ts("01-03 00:00:00"), None)]
    drivers = [(i, f"Driver {i}", f"+1555000000{i}", None, None, None, None, ts("01-01 00:00:00"), None)
               for i in (1, 2, 3)]
    tickets = [
        (1, "T1", 1, 1, 1, 2, ts("01-31 08:00:00"), ts("01-31 09:00:00"), 1.0, D("5.00"), "paid", "cash", None, ts("01-31 08:00:00"), None),
        (2, "T2", 4, 2, 2, 2, ts("01-31 23:30:00"), ts("02-01 00:30:01"), 1.0003, D("16.00"), "paid", "cash", None, ts("01-31 23:30:00"), None),
        (3, "T3", 3, 3, 3, 3, ts("01-30 06:00:00"), ts("01-31 08:00:00"), 26.0, None, "paid", "cash", None, ts("01-30 06:00:00"), None),
        (4, "T4", 2, 1, 1, 3, ts("02-01 07:00:00"), ts("02-01 09:30:00"), 2.5, D("15.00"), "paid", "cash", None, ts("02-01 07:00:00"), None),
        (5, "T5", 1, 3, 3, 2, ts("02-01 09:45:00"), None, None, None, "pending", "cash", None, ts("02-01 09:45:00"), None),
        (6, "T6", 2, 2, 2, 2, ts("02-01 10:00:00"), None, None, None, "cancelled", "cash", None, ts("02-01 10:00:00"), None),
    ]
    payments = [(1, 1, D("5.00"), "cash", None, 2, ts("01-31 09:00:00"), "R1", None, ts("01-31 09:00:00")),
                (2, 2, D("16.00"), "card", None, 3, ts("02-01 00:30:01"), "R2", None, ts("02-01 00:30:01")),
                (3, 4, D("10.00"), "mfs", None, 3, ts("02-01 08:10:00"), "R3", None, ts("02-01 08:10:00")),
                (4, 4, D("15.00"), "cash", None, 3, ts("02-01 09:30:00"), "R4", None, ts("02-01 09:30:00"))]
    shifts = [(1, 2, dt.date(2024, 2, 1), ts("02-01 06:00:00"), None, D("100.00"), None, None, None, "open", None, ts("02-01 06:00:00"), None)]
    audit = [(1, 2, "LOGIN", None, None, None, None, None, None, ts("02-01 06:00:00"))]
    rows = {"users": users, "parking_slots": slots, "vehicles": vehicles, "drivers": drivers,
            "parking_tickets": tickets, "payments": payments, "shifts": shifts,
            "audit_logs": audit}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}

"""Slot board, tariff comparison and back-dated payments on a small built car park."""

from pyspark.sql import functions as F

from lotwise.operators import  views
from tests.fixtures import AS_OF, build


def test_slot_board(spark):
    t = build(spark)
    t["parking_slots"] = t["parking_slots"].withColumn(
        "status", F.when(F.col("id") == 2, "occupied").when(F.col("id") != 5, F.col("status")))
    board = {r.slot_id: tuple(r)[2:] for r in views.slot_board(t, AS_OF).collect()}
    assert board == {1: ("occupied", 1, 5, "XYZ 777", "2h 15m", True),
                     2: ("occupied", 0, None, None, None, False),
                     3: ("reserved", 0, None, None, None, True),
                     4: ("vacant", 0, None, None, None, True),
                     5: (None, 0, None, None, None, True)}
    soon = views.slot_board(t, "2024-02-01 09:50:59").where("slot_id = 1").first()
    assert soon.parked == "5m"

"""Taking in command lines and mending imported tables, against results worked out by hand.

All rows are made up; misspelt values, broken JSON and passwords are deliberate.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pytest

from lotwise.changes.vehicles import merge_duplicate_vehicles
from lotwise.functions.secrets import scrubbed
from lotwise.operators.audit import scrub_audit
from lotwise.operators.repair import repair_tables
from lotwise.sources.commands import intake_lines
from lotwise.sources.schemas import DEFAULTS, SCHEMAS
from lotwise.sources.tables import load_tables

AS_OF = "2024-04-01 00:00:00"
OLD, NEW, LAST = (dt.datetime(2024, 1, day) for day in (1, 2, 3))


def rows(spark, name, *values):
    """A table whose columns are null unless given."""
    fields = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(v.get(f) for f in fields) for v in values], SCHEMAS[name])


def envelope(body, command_id="7"):
    return f'{{"command_id":{command_id},"ts":1711958400000001,"actor_id":2,"kind":"add_slot","body":{body}}}'


READABLE = {
    '{"a":5.00,"A":"5.00","b":null,"c":true,"d":-0.50,"e":1E5}':
        {"a": "5.00", "A": "5.00", "b": None, "c": "true", "d": "-0.50", "e": "1E5"},
    '{"n":{"x":1.50,"y":["2.0",2.0,{}]},"t":"say \\"5.00\\" \\n \\u00e9 é"}':
        {"n": '{"x":1.50,"y":["2.0",2.0,{}]}', "t": 'say "5.00" \n é é'},
    "{}": {},
    '{"k":123456789012345678901234567890.10}': {"k": "123456789012345678901234567890.10"},
}


def test_readable_lines_keep_values_as_written(spark):
    lines = spark.createDataFrame([(envelope(body),) for body in READABLE], "value string")
    found = {r.line: r for r in intake_lines(lines.union(lines)).collect()}
    for body, fields in READABLE.items():
        row = found[envelope(body)]
        assert (row.copies, row.ok, row.command_id, row.actor_id, row.kind) == (2, True, 7, 2, "add_slot")
        assert row.ts == dt.datetime(2024, 4, 1, 8, 0, 0, 1)
        assert row.fields == fields


@pytest.mark.parametrize("line", [
    "", "7", "[]", "{}", envelope('{"a":1'), envelope('{"a":007}'), envelope('{"a":1.}'),
    envelope("{'a':1}"), envelope('{"a":NaN}'), envelope('{"a":1}') + " x", envelope('{"a":1}') * 2,
    envelope('{"a":1}') + "," + envelope("{}"), envelope("[1]"), envelope('"text"'), envelope("null"),
    "[" + envelope("{}") + "]", envelope('{"a" 1}')])
def test_malformed_lines_are_set_aside(spark, line):
    row = intake_lines(spark.createDataFrame([(line,)], "value string")).first()
    assert tuple(row) == (line, 1, False, None, None, None, None, None)


def test_too_large_ids_are_null(spark):
    line = envelope("{}", "100000000000000000000")
    assert intake_lines(spark.createDataFrame([(line,)], "value string")).first().command_id is None


def test_repair(spark):
    stamped = {"created_at": OLD, "updated_at": OLD}
    tables = {
        "parking_slots": rows(
            spark, "parking_slots",
            {"id": 1, "slot_number": "A1", "status": " Vacant\t", "slot_type": "vip",
             "hourly_rate": D("0.00"), "daily_rate": None, **stamped},
            {"id": 2, "slot_number": "A2", "status": "maintenance", "slot_type": None,
             "hourly_rate": D("5.00"), "daily_rate": D("1.00"), "created_at": OLD}),
        "parking_tickets": rows(
            spark, "parking_tickets",
            {"id": 3, "payment_status": "PAID", "payment_method": "  ", **stamped},
            {"id": 4, "payment_status": "paid", "payment_method": "cash", **stamped}),
        "payments": rows(
            spark, "payments", {"id": 5, "payment_method": "\n"}, {"id": 6, "payment_method": "Card"}),
        "shifts": rows(
            spark, "shifts",
            {"id": 7, "status": None, "opening_amount": D("1.00"), "closing_amount": D("2.00"),
             "total_collected": None, "variance": D("0.00"), **stamped})}
    folder = tempfile.mkdtemp(prefix="lotwise-repair-")
    assert {tuple(r) for r in repair_tables(tables, AS_OF, f"{folder}/first").collect()} == {
        ("parking_slots", 1, "status", "respelled", " Vacant\t", "vacant"),
        ("parking_slots", 1, "daily_rate", "filled", None, "50.00"),
        ("parking_slots", 2, "status", "refused", "maintenance", None),
        ("parking_slots", 2, "slot_type", "filled", None, "standard"),
        ("parking_slots", 2, "updated_at", "filled", None, AS_OF),
        ("parking_tickets", 3, "payment_status", "respelled", "PAID", "paid"),
        ("parking_tickets", 3, "payment_method", "filled", "  ", "cash"),
        ("payments", 5, "payment_method", "refused", "\n", None),
        ("payments", 6, "payment_method", "respelled", "Card", "card"),
        ("shifts", 7, "status", "filled", None, "open"),
        ("shifts", 7, "total_collected", "filled", None, "0.00")}
    repaired = load_tables(spark, f"{folder}/first", list(DEFAULTS))
    assert [(r.id, r.status, r.hourly_rate, r.daily_rate) for r in repaired["parking_slots"].collect()] \
        == [(1, "vacant", D("0.00"), D("50.00"))]
    assert [r.id for r in repaired["payments"].collect()] == [6]
    quarantined = load_tables(spark, f"{folder}/first/_quarantine", list(DEFAULTS))
    assert quarantined["parking_slots"].collect() == tables["parking_slots"].where("id = 2").collect()
    assert repair_tables(repaired, AS_OF, f"{folder}/second").count() == 0


def test_vehicles_of_one_plate_are_merged(spark):
    vehicles = rows(
        spark, "vehicles",
        {"id": 9, "license_plate": "ab-12 c", "make": "Old", "color": "Red", "year": 2001,
         "created_at": NEW, "updated_at": NEW},
        {"id": 4, "license_plate": "AB\u00a012C", "make": "New", "color": " \t", "year": None,
         "created_at": LAST, "updated_at": LAST},
        {"id": 7, "license_plate": "ab12c", "model": "M", "make": None, "created_at": OLD},
        {"id": 1, "license_plate": " - ", "created_at": OLD},
        {"id": 2, "license_plate": "-", "created_at": OLD},
        {"id": 3, "license_plate": "AB12", "make": "Other", "created_at": OLD})
    tickets = rows(spark, "parking_tickets", *[{"id": i, "vehicle_id": v}
                                               for i, v in enumerate([9, 9, 4, 7, 3, 77])])
    folder = tempfile.mkdtemp(prefix="lotwise-vehicles-")
    merged = {r.id: r for r in merge_duplicate_vehicles(vehicles, tickets, folder).collect()}
    assert {i: (r.merged_ids, r.tickets) for i, r in merged.items()} == {
        4: ([4, 7, 9], 4), 1: ([1], 0), 2: ([2], 0), 3: ([3], 1)}
    kept = merged[4]
    assert (kept.license_plate, kept.make, kept.model, kept.color, kept.year, kept.owner_name) == (
        "AB\u00a012C", "New", "M", "Red", 2001, None)
    assert (kept.created_at, kept.updated_at) == (OLD, LAST)
    written = load_tables(spark, folder, ["vehicles", "parking_tickets"])
    assert written["vehicles"].count() == 4
    assert sorted((r.id, r.vehicle_id) for r in written["parking_tickets"].collect()) == [
        (0, 4), (1, 4), (2, 4), (3, 4), (4, 3), (5, 77)]


IMAGES = {
    '{"a": 1.50, "Password": "x", "n": null}': '{"a":1.50,"n":null}',
    '{"old_PASSWORD_hash":{"a":[1,2]}}': "{}",
    '[{"u":[{"password":1},{"b":"}, \\"password\\":1"}]}, 2]': '[{"u":[{},{"b":"}, \\"password\\":1"}]},2]',
    '{"pass\\u0077ord":1,"z":5.0}': '{"z":5.0}',
    '{"note":  "my password is"}': '{"note":  "my password is"}',
    '{"password": "trunc': None,
    '{"password":NaN}': None,
    '{"slot": tru': '{"slot": tru',
    '{"slot": "\\u00': '{"slot": "\\u00',
    "": "",
}


def test_secrets_leave_and_nothing_else(spark):
    logs = rows(spark, "audit_logs", {"id": 0, "action": "LOGIN"},
                *[{"id": i, "new_values": image} for i, image in enumerate(IMAGES, 1)])
    found = scrub_audit(logs)
    by_id = {r.id: r for r in found.collect()}
    assert (by_id[0].new_values, by_id[0].changed) == (None, False)
    for i, (image, left) in enumerate(IMAGES.items(), 1):
        assert (by_id[i].new_values, by_id[i].changed) == (left, left != image)
    assert scrub_audit(found.drop("changed")).where("changed").count() == 0


def test_scrubbing_equals_a_reading_of_the_whole_json(spark, sf001):
    def without(value):
        if isinstance(value, dict):
            return {k: without(v) for k, v in value.items() if "password" not in k.lower()}
        return [without(v) for v in value] if isinstance(value, list) else value

    images = [r.new_values for r in load_tables(spark, sf001, ["audit_logs"])["audit_logs"]
              .where("new_values is not null").collect()]
    for image in images:
        try:
            whole = json.loads(image)
        except ValueError:
            assert scrubbed(image) is None
            continue
        assert json.loads(scrubbed(image)) == without(whole)

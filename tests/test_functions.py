"""Column expressions on small made-up values, including awkward ones."""

import datetime as dt
from lotwise.functions.billing import billed_hours, duration_hours, epoch_millis


def test_durations_use_whole_milliseconds(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start, start), (start, start + dt.timedelta(hours=1)),
            (start, start + dt.timedelta(hours=1, milliseconds=1)),
            (start, start + dt.timedelta(hours=1, microseconds=500)),
            (start, start - dt.timedelta(minutes=30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.h for r in df.select(billed_hours(duration_hours("a", "b")).alias("h")).collect()]
    assert got == [0, 1, 2, 1, 0]
    ms = df.select(epoch_millis("b").alias("m")).first().m
    assert ms == int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_json_objects_keep_number_text_and_refuse_what_follows_them(spark):
    from lotwise.functions.json import number_texts, parse_object, with_number_texts

    cases = {'{"a":5.00,"b":1e3,"c":"x 1.50 \\" 2","d":{"e":[1,2.5]},"f":null,"g":true,"h":"7"}':
             {"a": "5.00", "b": "1e3", "c": 'x 1.50 " 2', "d": '{"e":[1,2.5]}', "f": None,
              "g": "true", "h": "7"},
             '{"a":1}\n': {"a": "1"}, "{}": {}, '{"a":1} {"b":2}': None, '{"a":1},{"b":2}': None,
             '{"a":1': None, "[1]": None, "": None}
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    got = {r.body: r.m for r in df.select("body", with_number_texts(
        parse_object("body"), number_texts("body")).alias("m")).collect()}
    assert got == cases


def test_field_changes_compare_number_text(spark):
    from lotwise.operators.audit import audit_field_changes

    rows = spark.createDataFrame(
        [(1, "UPDATE_SLOT", '{"r":5.0,"s":"5","t":7}', '{"r":5,"s":5,"t":7}')],
        "id long, action string, old_values string, new_values string")
    got = {(r.field, r.old_value, r.new_value)
           for r in audit_field_changes({"audit_logs": rows}).collect()}
    assert got == {("r", "5.0", "5"), ("s", "5", "5")}

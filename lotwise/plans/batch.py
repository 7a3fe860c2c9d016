"""Apply one day's command log of every kind to the tables and write the next snapshot.

Families of commands are applied in a fixed order, each on the tables the
previous family produced: staff additions and edits, slot administration, the
slot replay, cash-drawer shifts and, last, staff deletions, so a forced delete
also removes what the account recorded earlier that day. Slot additions and
edits are decided first and then ride through the per-slot fold as timed events beside the
check-ins, check-outs and status overrides, so a slot's status and the rate
an exit pays follow the day's commands in time order.

Restart safety: every run writes into a fresh attempt folder of the
snapshot, and the snapshot is committed only after every table is written,
by a marker naming the attempt. Running the job again for a committed
snapshot returns its summary without applying anything twice; an attempt
left by a failed run is ignored, never overwritten or deleted.
Between families the changed tables are checkpointed in the shared
checkpoint folder, which bounds the plan's lineage and lets a lost executor
recompute from the last family instead of from the start.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.changes import shifts as shift_changes
from lotwise.changes import slots as slot_changes
from lotwise.changes import users as user_changes
from lotwise.changes.common import audit_rows, decided
from lotwise.changes.replay import (SLOT_KINDS, SlotState, initial_state,
                                    parse_slot_commands, priced_exits, replay, ticket_routes)
from lotwise.changes.stays import (close_tickets, drivers_from, new_ticket_rows, payment_rows,
                                   upsert_from, with_vehicle_ids)
from lotwise.functions.dates import on_day
from lotwise.session import shared_dir
from lotwise.sources.commands import commands
from lotwise.sources.schemas import SCHEMAS, TABLES

Tables = dict[str, DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _summary(result: DataFrame, kind: str) -> DataFrame:
    return result.agg(F.lit(kind).alias("name"), F.count(F.lit(1)).alias("rows"),
                      F.count_if("accepted").alias("accepted"),
                      F.count_if(~F.col("accepted")).alias("rejected"))


def _cut(t: Tables, names) -> Tables:
    out = dict(t)
    for n in names:
        out[n] = t[n].checkpoint()
    return out


def slot_events(added: DataFrame, updated: DataFrame) -> DataFrame:
    """Accepted slot additions and edits as timed events for the slot fold."""
    def events(result, kind, status):
        return (result.where("accepted").select(
            F.col("slot_id"), "command_id", F.lit(kind).alias("kind"), "ts",
            F.lit(None).cast("long").alias("ticket_id"), status.alias("new_status"),
            F.lit(None).cast("string").alias("static_reason"), "hourly_rate"))
    return (events(added, "add_slot", F.lit("vacant"))
            .unionByName(events(updated, "update_slot", F.col("status"))))


def apply_slot_replay(t: Tables, log: DataFrame, slots_before: DataFrame | None = None,
                      events: DataFrame | None = None,
                      needs_rate: bool = False) -> tuple[Tables, DataFrame, DataFrame]:
    """Tables after the slot replay, its per-command result and its audit rows.

    ``slots_before`` (slot id, status and rate before the day's slot edits) and
    ``events`` (accepted slot additions and edits, from :func:`slot_events`)
    let edits, check-ins and exits of one day apply in their time order.
    With ``needs_rate``, exits from slots without a rate are refused;
    otherwise they close the ticket without an amount and add no payment.
    """
    cmds = decided(commands(log, SLOT_KINDS))
    parsed = parse_slot_commands(cmds)
    if events is not None:
        parsed = parsed.unionByName(events.withColumnRenamed("slot_id", "body_slot"),
                                    allowMissingColumns=True)
    routes = ticket_routes(t["parking_tickets"], cmds)
    start = initial_state(t["parking_slots"], t["parking_tickets"])
    if slots_before is not None:
        start = SlotState(slots_before, start.open_tickets)
    outcome = replay(parsed, start, routes, needs_rate=needs_rate)
    result = outcome.result.where(F.col("kind").isin(SLOT_KINDS))
    accepted = result.where("accepted").select("command_id", "slot_id", "ticket_id",
                                              "check_in_time")
    acc_cmds = decided(cmds.join(accepted, "command_id"))
    check_ins = acc_cmds.where(F.col("kind") == "check_in")
    vehicles = upsert_from(t["vehicles"], check_ins)
    check_ins = with_vehicle_ids(check_ins.withColumn(
        "license_plate", F.col("fields").getItem("license_plate")), t["vehicles"])
    exits = priced_exits(result).join(
        cmds.select("command_id", "actor_id", "fields"), "command_id")
    tickets = close_tickets(t["parking_tickets"].unionByName(new_ticket_rows(check_ins)), exits)
    statuses = outcome.state.slots.select(F.col("slot_id").alias("id"),
                                          F.col("status").alias("_status"))
    touched = (result.where("accepted").groupBy(F.col("slot_id").alias("id"))
               .agg(F.max("ts").alias("_ts")))
    slots = (t["parking_slots"].join(statuses, "id", "left").join(touched, "id", "left")
             .withColumn("status", F.when(F.col("_ts").isNotNull(), F.col("_status"))
                         .otherwise(F.col("status")))
             .withColumn("updated_at", F.greatest("_ts", "updated_at"))
             .drop("_status", "_ts"))
    new_tables = dict(t)
    new_tables.update({
        "parking_tickets": tickets,
        "payments": t["payments"].unionByName(
            payment_rows(exits.where(F.col("total_amount").isNotNull()))),
        "vehicles": vehicles,
        "drivers": t["drivers"].unionByName(drivers_from(check_ins)),
        "parking_slots": slots,
    })
    record = F.when(F.col("kind") == "set_slot_status", F.col("slot_id")) \
        .otherwise(F.col("ticket_id"))
    audit = audit_rows(acc_cmds, record_id=record)
    return new_tables, result, audit


def committed_attempt(spark: SparkSession, snapshot: str) -> str | None:
    """The folder of the snapshot's committed attempt, or None while uncommitted."""
    marker, fs = _fs(spark, f"{snapshot.rstrip('/')}/_COMMITTED")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{snapshot.rstrip('/')}/{name.strip()}"


def read_snapshot(spark: SparkSession, snapshot: str) -> Tables:
    """The tables of a committed snapshot."""
    from lotwise.sources.tables import load_tables
    folder = committed_attempt(spark, snapshot)
    if folder is None:
        raise FileNotFoundError(f"{snapshot} has no committed snapshot")
    return load_tables(spark, folder)


def apply_command_batch(spark: SparkSession, t: Tables, log: DataFrame, day,
                        snapshot: str) -> DataFrame:
    """Apply ``day``'s commands to ``t`` and write the next snapshot to ``snapshot``.

    Each run writes into a fresh attempt folder inside ``snapshot`` and
    commits it by writing the attempt's name to ``_COMMITTED`` last, so a
    failed run leaves only an uncommitted attempt behind and nothing is ever
    overwritten or deleted. Returns a summary: per command kind the commands
    seen, accepted and rejected, and per table the rows of the new snapshot.
    """
    snapshot = snapshot.rstrip("/")
    done = committed_attempt(spark, snapshot)
    if done is not None:
        return spark.read.parquet(f"{done}/_summary")
    shared_dir(spark)
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    folder = f"{snapshot}/{attempt}"
    day_log = log.where(on_day("ts", day))
    tables = dict(t)
    audits, summaries = [], []

    slots_before = t["parking_slots"].select(F.col("id").alias("slot_id"), "status",
                                             "hourly_rate")
    results = {}
    for op, kind in ((user_changes.add_users, "add_user"),
                     (user_changes.update_users, "update_user"),
                     (slot_changes.add_slots, "add_slot"),
                     (slot_changes.update_slots, "update_slot")):
        change = op(tables, day_log)
        tables.update(change.tables)
        tables = _cut(tables, change.tables)
        audits.append(change.audit)
        results[kind] = change.result
        summaries.append(_summary(change.result, kind))

    added = results["add_slot"].join(commands(day_log, "add_slot").select("command_id", "ts"),
                                     "command_id")
    events = slot_events(added, results["update_slot"].join(
        commands(day_log, "update_slot").select("command_id", "ts"), "command_id"))
    tables, result, audit = apply_slot_replay(tables, day_log, slots_before, events,
                                              needs_rate=True)
    tables = _cut(tables, ["parking_tickets", "payments", "vehicles", "drivers", "parking_slots"])
    audits.append(audit)
    for kind in SLOT_KINDS:
        summaries.append(_summary(result.where(F.col("kind") == kind), kind))

    shifts_change = shift_changes.close_shifts(tables, day_log)
    opened = shift_changes.open_shifts(tables, day_log)
    tables.update(shifts_change.tables)
    audits.append(shifts_change.audit)
    summaries.append(_summary(opened.result, "open_shift"))
    summaries.append(_summary(shifts_change.result, "close_shift"))

    audit_cols = [f.name for f in SCHEMAS["audit_logs"].fields]
    new_audit = reduce(DataFrame.unionByName, [a.select(*audit_cols) for a in audits])
    tables["audit_logs"] = tables["audit_logs"].unionByName(new_audit)
    tables = _cut(tables, ["shifts", "audit_logs"])

    deleted = user_changes.delete_users(tables, day_log)
    tables.update(deleted.tables)
    tables["audit_logs"] = tables["audit_logs"].unionByName(deleted.audit.select(*audit_cols))
    summaries.append(_summary(deleted.result, "delete_user"))

    for name in TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        tables[name].select(*cols).write.parquet(f"{folder}/{name}.parquet")
    written = [spark.read.parquet(f"{folder}/{name}.parquet")
               .agg(F.lit(f"table:{name}").alias("name"), F.count(F.lit(1)).alias("rows"),
                    F.lit(None).cast("bigint").alias("accepted"),
                    F.lit(None).cast("bigint").alias("rejected"))
               for name in TABLES]
    summary = reduce(DataFrame.unionByName, [s.withColumn("name", F.concat(F.lit("commands:"),
                                                                           F.col("name")))
                                             for s in summaries] + written)
    summary.write.parquet(f"{folder}/_summary")
    marker, fs = _fs(spark, f"{snapshot}/_COMMITTED")
    out = fs.create(marker, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()
    return spark.read.parquet(f"{folder}/_summary")

"""Check-ins and check-outs in bulk, with the vehicle and driver records they write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.changes.common import (ChangeSet, after_winner, audit_rows, decided,
                                    first_passing, is_winner, rejects_of)
from lotwise.functions.billing import billed_hours, duration_hours, epoch_millis, fee
from lotwise.sources.commands import commands, ident, number, present, rejected_first, text
from lotwise.sources.schemas import MONEY, PAYMENT_METHODS

Tables = dict[str, DataFrame]

VEHICLE_FIELDS = ["make", "model", "color", "owner_name", "owner_phone", "owner_email"]


def _vehicle_values(c: DataFrame) -> DataFrame:
    return c.select("command_id", "ts", text("license_plate").alias("license_plate"),
                    *[text(x).alias(x) for x in VEHICLE_FIELDS],
                    number("year", "int").alias("year"))


def upsert_from(vehicles: DataFrame, cmds: DataFrame) -> DataFrame:
    """The vehicles table after applying each plate's latest command.

    Per exact plate, the latest command (by ts, command_id) sets the
    descriptive columns, nulls included; known plates keep id and created_at,
    new plates take them from their earliest command. One grouped max and
    min per plate, then a full outer join with the table on the plate.
    """
    vals = _vehicle_values(cmds).where(F.col("license_plate").isNotNull())
    per_plate = (vals.groupBy("license_plate")
                 .agg(F.max(F.struct("ts", "command_id", *VEHICLE_FIELDS, "year")).alias("last"),
                      F.min(F.struct("ts", "command_id")).alias("first")))
    j = vehicles.join(per_plate, "license_plate", "full")
    hit = F.col("last").isNotNull()

    def pick(x):
        return F.when(hit, F.col(f"last.{x}")).otherwise(F.col(x))

    return j.select(
        F.coalesce("id", F.col("first.command_id")).alias("id"), "license_plate",
        *[pick(x).alias(x) for x in ["make", "model", "color"]],
        pick("year").cast("int").alias("year"),
        *[pick(x).alias(x) for x in ["owner_name", "owner_phone", "owner_email"]],
        F.coalesce("created_at", F.col("first.ts")).alias("created_at"),
        F.when(hit, F.col("last.ts")).otherwise(F.col("updated_at")).alias("updated_at"))


def upsert_vehicles(t: Tables, log: DataFrame) -> DataFrame:
    """Whole new vehicles table from every check-in body that parses and names a plate."""
    c = commands(log, "check_in").where(F.col("body_ok"))
    return upsert_from(t["vehicles"], c)


def drivers_from(cmds: DataFrame) -> DataFrame:
    """One new driver row per check-in command with a driver name; values as given."""
    return (cmds.where(present("driver_name"))
            .select(F.col("command_id").alias("id"), text("driver_name").alias("full_name"),
                    text("driver_phone").alias("phone"), text("driver_email").alias("email"),
                    text("id_number").alias("id_number"),
                    text("license_number").alias("license_number"),
                    text("address").alias("address"), F.col("ts").alias("created_at"),
                    F.col("ts").alias("updated_at")))


def append_drivers(t: Tables, log: DataFrame) -> DataFrame:
    return drivers_from(commands(log, "check_in").where(F.col("body_ok")))


def new_ticket_rows(acc: DataFrame) -> DataFrame:
    """Pending tickets of accepted check-ins: id = command id, checked in at ts by the actor."""
    return acc.select(
        F.col("command_id").alias("id"),
        F.concat(F.lit("TKT"), epoch_millis("ts").cast("string"), F.lit("-"),
                 F.col("command_id").cast("string")).alias("ticket_number"),
        "slot_id", "vehicle_id", F.col("command_id").alias("driver_id"),
        F.col("actor_id").alias("cashier_id"), F.col("ts").alias("check_in_time"),
        F.lit(None).cast("timestamp_ntz").alias("check_out_time"),
        F.lit(None).cast("double").alias("duration_hours"),
        F.lit(None).cast(MONEY).alias("total_amount"), F.lit("pending").alias("payment_status"),
        F.lit("cash").alias("payment_method"), F.lit(None).cast("string").alias("notes"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def with_vehicle_ids(check_ins: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``vehicle_id``: the known vehicle of the plate, else the plate's earliest command.

    These are the ids that :func:`upsert_from` gives. Only the plates at hand
    are looked up, not the whole new vehicles table.
    """
    new = check_ins.groupBy("license_plate").agg(
        F.min(F.struct("ts", "command_id"))["command_id"].alias("_new"))
    known = (vehicles.join(new, "license_plate", "left_semi")
             .groupBy("license_plate").agg(F.min("id").alias("_known_id")))
    ids = new.join(known, "license_plate", "left").select(
        "license_plate", F.coalesce("_known_id", "_new").alias("vehicle_id"))
    return check_ins.join(ids, "license_plate", "left")


def close_tickets(tickets: DataFrame, exits: DataFrame) -> DataFrame:
    """Tickets with accepted exits applied: exit time, duration, amount and 'paid'.

    ``exits`` has ticket_id, check_out_time, duration_hours, total_amount.
    """
    closed = exits.select(F.col("ticket_id").alias("id"), F.col("check_out_time").alias("_out"),
                          F.col("duration_hours").alias("_dur"),
                          F.col("total_amount").alias("_amt"))
    hit = F.col("_out").isNotNull()
    return (tickets.join(closed, "id", "left")
            .withColumn("check_out_time", F.coalesce("_out", "check_out_time"))
            .withColumn("duration_hours", F.when(hit, F.col("_dur"))
                        .otherwise(F.col("duration_hours")))
            .withColumn("total_amount", F.when(hit, F.col("_amt").cast(MONEY))
                        .otherwise(F.col("total_amount")))
            .withColumn("payment_status", F.when(hit, F.lit("paid"))
                        .otherwise(F.col("payment_status")))
            .drop("_out", "_dur", "_amt"))


def payment_rows(exits: DataFrame) -> DataFrame:
    """One payment per accepted exit; ``exits`` carries the command's fields and actor."""
    return exits.select(
        F.col("command_id").alias("id"), "ticket_id",
        F.col("total_amount").cast(MONEY).alias("amount"),
        text("payment_method").alias("payment_method"),
        text("reference_number").alias("reference_number"),
        F.col("actor_id").alias("cashier_id"), F.col("check_out_time").alias("payment_date"),
        F.concat(F.lit("RCP"), epoch_millis("check_out_time").cast("string"), F.lit("-"),
                 F.col("command_id").cast("string")).alias("receipt_number"),
        text("notes").alias("notes"), F.col("check_out_time").alias("created_at"))


def check_in(t: Tables, log: DataFrame) -> ChangeSet:
    """Open stays: the earliest valid command per vacant slot takes it.

    Accepted commands add a pending ticket (id = command id) checked in at
    the command time by its actor, upsert the vehicle, add a driver row,
    occupy the slot and write a CHECK_IN audit row.
    """
    c = commands(log, "check_in").withColumn("slot_id", ident("slot_id")) \
        .withColumn("license_plate", text("license_plate"))
    slots = t["parking_slots"].select(F.col("id").alias("slot_id"),
                                      F.col("status").alias("_status"),
                                      F.lit(True).alias("_known"))
    c = c.join(slots, "slot_id", "left")
    static = rejected_first(
        (~F.col("body_ok"), "invalid body"),
        (~(F.col("slot_id").isNotNull() & present("license_plate") & present("driver_name")),
         "missing field"),
        (F.col("_known").isNull(), "unknown slot"))
    vacant = F.coalesce(F.col("_status") == "vacant", F.lit(False))
    c = c.withColumn("_static", static)
    c = first_passing(c, "slot_id", F.col("_static").isNull() & vacant)
    reason = F.coalesce(F.col("_static"),
                        F.when(~vacant | ~is_winner(), F.lit("slot not vacant")))
    result = decided(c.withColumn("reason", reason).withColumn("accepted", reason.isNull()))
    acc = result.where("accepted")
    vehicles = upsert_from(t["vehicles"], acc)
    acc = with_vehicle_ids(acc, t["vehicles"])
    tickets = new_ticket_rows(acc)
    taken = acc.select(F.col("slot_id").alias("id"), F.col("ts").alias("_ts"))
    slots_next = (t["parking_slots"].join(taken, "id", "left")
                  .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("occupied"))
                              .otherwise(F.col("status")))
                  .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    out = result.join(acc.select("command_id", "vehicle_id"), "command_id", "left").select(
        "command_id", "accepted", "reason", "slot_id",
        F.when(F.col("accepted"), F.col("command_id")).alias("ticket_id"), "vehicle_id")
    tables = {"parking_tickets": t["parking_tickets"].unionByName(tickets),
              "vehicles": vehicles,
              "drivers": t["drivers"].unionByName(drivers_from(acc)),
              "parking_slots": slots_next}
    return ChangeSet(out, tables, audit_rows(acc, record_id=F.col("command_id")),
                     rejects_of(result, c))


def check_out(t: Tables, log: DataFrame, allow_repeat: bool = False) -> ChangeSet:
    """Close stays: price at the command time, mark paid, add a payment, free the slot.

    Per ticket, the earliest command passing every check is accepted and
    later ones find it no longer pending. ``allow_repeat`` also accepts
    tickets that are already paid, as the desk's form does.
    """
    c = commands(log, "check_out").withColumn("ticket_id", ident("ticket_id")) \
        .withColumn("payment_method", text("payment_method"))
    tk = t["parking_tickets"].select(F.col("id").alias("ticket_id"), "slot_id",
                                     "check_in_time", F.col("payment_status").alias("_status"),
                                     F.lit(True).alias("_known"))
    rates = t["parking_slots"].select(F.col("id").alias("slot_id"), "hourly_rate")
    c = c.join(tk, "ticket_id", "left").join(rates, "slot_id", "left")
    open_ok = F.lit(True) if allow_repeat else F.coalesce(F.col("_status") == "pending",
                                                          F.lit(False))
    early = rejected_first(
        (~F.col("body_ok"), "invalid body"),
        (~(F.col("ticket_id").isNotNull() & present("payment_method")), "missing field"),
        (~F.col("payment_method").isin(PAYMENT_METHODS), "invalid payment method"),
        (F.col("_known").isNull(), "unknown ticket"),
        (~open_ok, "not pending"))
    late = rejected_first(
        (F.col("ts") < F.col("check_in_time"), "exit before entry"),
        (F.col("hourly_rate").isNull(), "no rate"))
    c = c.withColumn("_early", early).withColumn("_late", late)
    c = first_passing(c, "ticket_id", F.col("_early").isNull() & F.col("_late").isNull())
    reason = F.coalesce(F.col("_early"), F.when(after_winner(), F.lit("not pending")),
                        F.col("_late"))
    result = c.withColumn("reason", reason).withColumn("accepted", reason.isNull())
    hours = duration_hours("check_in_time", "ts")
    result = decided(result.withColumn("_hours", F.when(F.col("accepted"), hours))
                     .withColumn("_amount", F.when(F.col("accepted"),
                                                   fee(billed_hours(F.col("_hours")),
                                                       "hourly_rate"))))
    a = F.col("accepted")
    out = result.select("command_id", "accepted", "reason", "ticket_id",
                        F.when(a, F.col("ts")).alias("check_out_time"),
                        F.col("_hours").alias("duration_hours"),
                        F.col("_amount").alias("total_amount"),
                        F.when(a, F.col("command_id")).alias("payment_id"))
    acc = result.where("accepted")
    exits = acc.select("command_id", "ticket_id", "actor_id", "fields",
                       F.col("ts").alias("check_out_time"), F.col("_hours").alias("duration_hours"),
                       F.col("_amount").alias("total_amount"))
    tickets_next = close_tickets(t["parking_tickets"], exits)
    payments = payment_rows(exits)
    freed = acc.groupBy(F.col("slot_id").alias("id")).agg(F.max("ts").alias("_ts"))
    slots_next = (t["parking_slots"].join(freed, "id", "left")
                  .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("vacant"))
                              .otherwise(F.col("status")))
                  .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    tables = {"parking_tickets": tickets_next,
              "payments": t["payments"].unionByName(payments),
              "parking_slots": slots_next}
    return ChangeSet(out, tables, audit_rows(acc, record_id=F.col("ticket_id")),
                     rejects_of(result, c))

"""Opening and closing cash-drawer shifts in bulk.

A close takes the actor's latest-opened shift that is still open on the
command's own date and was opened at or before it. Closes and opens of one
cashier and day depend on each other in time order (a second close takes the
next shift still open), so they are matched by a small fold per
(cashier, day) group in a grouped Arrow task; a group is bounded by one cashier's shifts and
commands of one day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Tuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.changes.common import ChangeSet, audit_rows, decided, rejects_of
from lotwise.sources.commands import commands, not_a_number, number, rejected_first, text
from lotwise.sources.schemas import MONEY, TOTAL

Tables = dict[str, DataFrame]

# The grouped Arrow functions below travel to Python workers by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open_rows(log: DataFrame) -> DataFrame:
    c = commands(log, "open_shift")
    reason = rejected_first((~F.col("body_ok"), "invalid body"),
                            (not_a_number("opening_amount"), "invalid amount"))
    return c.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def open_shifts(t: Tables, log: DataFrame) -> ChangeSet:
    """One open shift per valid command, dated by the command time; amount 0.00 when missing."""
    result = _open_rows(log)
    a = F.col("accepted")
    amount = F.coalesce(number("opening_amount"), F.lit(0)).cast(MONEY)
    out = result.select("command_id", "accepted", "reason",
                        F.when(a, F.col("command_id")).alias("shift_id"),
                        F.when(a, F.col("actor_id")).alias("cashier_id"),
                        F.when(a, F.to_date("ts")).alias("shift_date"),
                        F.when(a, F.col("ts")).alias("open_time"),
                        F.when(a, amount).alias("opening_amount"),
                        F.when(a, F.lit("open")).alias("status"))
    acc = result.where("accepted")
    new_shifts = acc.select(
        F.col("command_id").alias("id"), F.col("actor_id").alias("cashier_id"),
        F.to_date("ts").alias("shift_date"), F.col("ts").alias("open_time"),
        F.lit(None).cast("timestamp_ntz").alias("close_time"), amount.alias("opening_amount"),
        F.lit(None).cast(MONEY).alias("closing_amount"),
        F.lit(None).cast(MONEY).alias("total_collected"), F.lit(None).cast(MONEY).alias("variance"),
        F.lit("open").alias("status"), text("notes").alias("notes"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return ChangeSet(out, {"shifts": t["shifts"].unionByName(new_shifts)}, audit_rows(acc),
                     rejects_of(result, result))


_MATCH_SCHEMA = "command_id long, shift_id long"
_MATCH_ARROW = pa.schema([("command_id", pa.int64()), ("shift_id", pa.int64())])


def _match_closes(key: Tuple[pa.Scalar, ...],
                  batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold one cashier-day in time order: opens push a shift, closes take the latest open one.

    Rows arrive sorted by time (opens before closes at the same instant), so
    only the shifts still open are held in memory. The latest open time
    wins, then the higher shift id.
    """
    open_now: list[tuple] = []
    last = None
    for batch in batches:
        commands, shifts = [], []
        for row in batch.to_pylist():
            order = (row["ts"], row["order"], row["command_id"] or 0)
            if last is not None and order < last:
                raise RuntimeError("shift events reached the fold out of time order")
            last = order
            if row["event"] == "shift":
                open_now.append((row["open_time"], row["shift_id"]))
                continue
            best = max(open_now) if open_now else None
            if best is not None:
                open_now.remove(best)
            commands.append(row["command_id"])
            shifts.append(best[1] if best else None)
        if commands:
            yield pa.RecordBatch.from_arrays(
                [pa.array(commands, pa.int64()), pa.array(shifts, pa.int64())],
                schema=_MATCH_ARROW)


def takings_at(t: Tables, moments: DataFrame) -> DataFrame:
    """(command_id, _collected): what each cashier's tickets took that day, up to a moment.

    ``moments`` has ``command_id``, ``cashier_id`` and ``ts``. Payments of other
    days are dropped before they are joined to their tickets. The rest run past
    the moments in time order as one running total per cashier and day, so each
    payment is read once however many moments there are.
    """
    moments = moments.withColumn("day", F.to_date("ts"))
    tickets = t["parking_tickets"].select(F.col("id").alias("ticket_id"), "cashier_id")
    payments = (t["payments"].select("ticket_id", "amount", F.col("payment_date").alias("ts"))
                .withColumn("day", F.to_date("ts"))
                .join(moments.select("day").distinct(), "day", "left_semi")
                .join(tickets, "ticket_id")
                .join(moments.select("cashier_id", "day").distinct(), ["cashier_id", "day"],
                      "left_semi")
                .drop("ticket_id"))
    # A payment made at the very moment counts, so it comes first.
    in_time = (Window.partitionBy("cashier_id", "day")
               .orderBy("ts", F.col("command_id").isNotNull(), "command_id")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (payments.unionByName(moments, allowMissingColumns=True)
            .withColumn("_collected", F.sum("amount").over(in_time).cast(TOTAL))
            .where(F.col("command_id").isNotNull()).select("command_id", "_collected"))


def close_shifts(t: Tables, log: DataFrame) -> ChangeSet:
    """Close each actor's current shift, storing takings up to the command time and variance.

    Candidate shifts are the open ones of the table and those opened by
    accepted commands of the batch. Takings sum payments dated that day, at
    or before the close, on tickets the actor checked in.
    """
    opened = open_shifts(t, log)
    shifts = opened.tables["shifts"]
    closes = commands(log, "close_shift")
    early = rejected_first((~F.col("body_ok"), "invalid body"),
                           (not_a_number("closing_amount"), "invalid amount"))
    closes = closes.withColumn("_early", early)
    valid = closes.where(F.col("_early").isNull()).select(
        "command_id", "ts", F.col("actor_id").alias("cashier_id"),
        F.to_date("ts").alias("day"))
    candidates = (shifts.where(F.col("status") == "open")
                  .select(F.col("id").alias("shift_id"), "cashier_id",
                          F.col("shift_date").alias("day"), "open_time")
                  .join(valid.select("cashier_id", "day").distinct(), ["cashier_id", "day"],
                        "left_semi"))
    events = (candidates.select("cashier_id", "day", F.col("open_time").alias("ts"),
                                F.lit(0).alias("order"), F.lit(None).cast("bigint")
                                .alias("command_id"), "shift_id", "open_time",
                                F.lit("shift").alias("event"))
              .unionByName(valid.select("cashier_id", "day", "ts", F.lit(1).alias("order"),
                                        "command_id", F.lit(None).cast("bigint").alias("shift_id"),
                                        F.lit(None).cast("timestamp_ntz").alias("open_time"),
                                        F.lit("close").alias("event"))))
    ordered = (events.repartition("cashier_id", "day")
               .sortWithinPartitions("cashier_id", "day", "ts", "order", "command_id"))
    matched = ordered.groupBy("cashier_id", "day").applyInArrow(_match_closes, _MATCH_SCHEMA)
    c = closes.join(matched, "command_id", "left")
    reason = F.coalesce(F.col("_early"),
                        F.when(F.col("shift_id").isNull(), F.lit("no open shift")))
    result = decided(c.withColumn("reason", reason).withColumn("accepted", reason.isNull()))
    acc = result.where("accepted").select(
        "*", F.coalesce(number("closing_amount"), F.lit(0)).cast(TOTAL).alias("_closing"))
    takings = takings_at(t, acc.select("command_id", F.col("actor_id").alias("cashier_id"), "ts"))
    acc = acc.join(takings, "command_id", "left").withColumn(
        "_collected", F.coalesce("_collected", F.lit(0).cast(TOTAL)))
    acc = acc.withColumn("_variance", (F.col("_closing") - F.col("_collected")).cast(TOTAL))
    out = result.join(acc.select("command_id", "_closing", "_collected", "_variance"),
                      "command_id", "left").select(
        "command_id", "accepted", "reason", F.when(F.col("accepted"), F.col("shift_id"))
        .alias("shift_id"), F.col("_closing").alias("closing_amount"),
        F.col("_collected").alias("total_collected"), F.col("_variance").alias("variance"))
    done = acc.select(F.col("shift_id").alias("id"), F.col("ts").alias("_ts"),
                      F.col("_closing").cast(MONEY).alias("_closing"),
                      F.col("_collected").cast(MONEY).alias("_collected"),
                      F.col("_variance").cast(MONEY).alias("_variance"),
                      text("notes").alias("_notes"))
    hit = F.col("_ts").isNotNull()
    shifts_next = (shifts.join(done, "id", "left").select(
        "id", "cashier_id", "shift_date", "open_time",
        F.when(hit, F.col("_ts")).otherwise(F.col("close_time")).alias("close_time"),
        "opening_amount",
        F.when(hit, F.col("_closing")).otherwise(F.col("closing_amount")).alias("closing_amount"),
        F.when(hit, F.col("_collected")).otherwise(F.col("total_collected"))
        .alias("total_collected"),
        F.when(hit, F.col("_variance")).otherwise(F.col("variance")).alias("variance"),
        F.when(hit, F.lit("closed")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_notes")).otherwise(F.col("notes")).alias("notes"),
        "created_at", F.coalesce("_ts", "updated_at").alias("updated_at")))
    audit = opened.audit.unionByName(audit_rows(acc, record_id=F.col("shift_id")))
    return ChangeSet(out, {"shifts": shifts_next}, audit, rejects_of(result, closes))

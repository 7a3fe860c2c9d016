"""Shared pieces of the bulk change jobs.

A batch of commands is decided in (ts, command_id) order. Most rules compare
a command with the tables as they were; the few that depend on earlier
commands of the same batch ("a username added by an earlier accepted
command", "a ticket closed by an earlier check-out") all have the same
shape: among commands on one key, the first that passes every check wins and
the later ones are refused. That is one aggregation per key (the earliest
passing command) joined back, never a sort of the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.json import without_secret_keys
from lotwise.session import shared_dir
from lotwise.sources.commands import ident

AUDIT_ACTIONS = {
    "check_in": ("CHECK_IN", "parking_tickets"),
    "check_out": ("CHECK_OUT", "parking_tickets"),
    "set_slot_status": ("UPDATE_SLOT_STATUS", "parking_slots"),
    "add_slot": ("CREATE_SLOT", "parking_slots"),
    "update_slot": ("UPDATE_SLOT", "parking_slots"),
    "open_shift": ("OPEN_SHIFT", "shifts"),
    "close_shift": ("CLOSE_SHIFT", "shifts"),
    "add_user": ("CREATE_USER", "users"),
    "update_user": ("UPDATE_USER", "users"),
    "delete_user": ("DELETE_USER", "users"),
}

# The body field that names the changed row, per table.
RECORD_KEYS = {"parking_tickets": "ticket_id", "parking_slots": "slot_id", "users": "user_id"}


@dataclass
class ChangeSet:
    """The outcome of one batch of commands.

    ``result`` has one row per command; ``tables`` holds the next version of
    every changed table; ``audit`` the audit rows to append; ``rejects`` the
    refused commands with their reasons.
    """

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    audit: DataFrame | None = None
    rejects: DataFrame | None = None


def decided(result: DataFrame) -> DataFrame:
    """Checkpoint the per-command decisions once; every output table derives from them.

    The decisions feed the result, the changed tables, the audit rows and the
    rejects, so they are written once to the shared checkpoint folder rather
    than recomputed for each.
    """
    shared_dir(result.sparkSession)
    return result.checkpoint()


def order_key() -> Column:
    return F.struct("ts", "command_id")


def first_passing(cmds: DataFrame, key: str | list[str], passes: Column,
                  name: str = "winner") -> DataFrame:
    """Add ``<name>``: the (ts, command_id) of the earliest passing command on the key.

    Computed as a grouped minimum with partial aggregation, then joined back
    on the key, so a busy key is reduced in every task before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = (cmds.where(passes).groupBy(*keys)
                 .agg(F.min(order_key()).alias(name)))
    return cmds.join(first, keys, "left")


def is_winner(name: str = "winner") -> Column:
    return F.coalesce(order_key() == F.col(name), F.lit(False))


def after_winner(name: str = "winner") -> Column:
    return F.coalesce(order_key() > F.col(name), F.lit(False))


def last_accepted(result: DataFrame, key: str) -> DataFrame:
    """Add ``final``: true for the last accepted command on each key."""
    last = (result.where(F.col("accepted")).groupBy(key)
                  .agg(F.max(order_key()).alias("_last")))
    is_last = F.col("accepted") & (order_key() == F.col("_last"))
    return (result.join(last, key, "left")
                  .withColumn("final", F.coalesce(is_last, F.lit(False)))
                  .drop("_last"))


def scrubbed_body(body: Column | str) -> Column:
    """The body as JSON with every key naming a password removed."""
    b = F.col(body) if isinstance(body, str) else body
    return F.to_json(without_secret_keys(F.from_json(b, "map<string,variant>")))


def audit_rows(cmds: DataFrame, old_values: Column | None = None,
               record_id: Column | None = None) -> DataFrame:
    """Audit rows for accepted commands: id = command_id, actor, action and table by kind."""
    action = F.lit(None).cast("string")
    table = F.lit(None).cast("string")
    for kind, (act, tab) in AUDIT_ACTIONS.items():
        action = F.when(F.col("kind") == kind, F.lit(act)).otherwise(action)
        table = F.when(F.col("kind") == kind, F.lit(tab)).otherwise(table)
    if record_id is None:
        named = F.lit(None).cast("bigint")
        for tab, key in RECORD_KEYS.items():
            named = F.when(table == tab, ident(key)).otherwise(named)
        record_id = F.coalesce(named, F.col("command_id"))
    return cmds.select(
        F.col("command_id").alias("id"), F.col("actor_id").alias("user_id"),
        action.alias("action"), table.alias("table_name"), record_id.alias("record_id"),
        (old_values if old_values is not None else F.lit(None).cast("string")).alias("old_values"),
        scrubbed_body("body").alias("new_values"), "ip_address", "user_agent",
        F.col("ts").alias("created_at"))


def rejects_of(result: DataFrame, cmds: DataFrame) -> DataFrame:
    """Refused commands with their raw body and reason."""
    return (result.where(~F.col("accepted")).select("command_id", "reason")
            .join(cmds.select("command_id", "kind", "ts", "actor_id", "body"), "command_id"))

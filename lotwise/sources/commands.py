"""The change-command log: de-duplication, typing and per-kind field access.

Each request to change the tables arrives as a row of the command log with a
JSON body. Deliveries are repeated (resends and double deliveries share the
command id and content), so every consumer first merges them to one command.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.json import (as_spelled, is_json_object, number_texts, parse_object,
                                    read_objects, with_number_texts)

# How long after its own time a command may arrive and still be applied.
LATE_AFTER_MINUTES = 10


def ingest(log: DataFrame) -> DataFrame:
    """One typed record per command id.

    ``deliveries`` counts repeated rows, ``first_received_at`` is the earliest
    arrival, ``late`` flags commands first received more than ten minutes after
    they were made, and ``fields`` maps each top-level body key to its value
    text (null when the body is not one JSON object). The aggregation is
    partial per task, so a command delivered many times costs one row per task
    before the shuffle.
    """
    merged = (log.groupBy("command_id")
                 .agg(F.first("kind").alias("kind"), F.first("ts").alias("ts"),
                      F.first("actor_id").alias("actor_id"),
                      F.first("body").alias("body"),
                      F.first("ip_address").alias("ip_address"),
                      F.first("user_agent").alias("user_agent"),
                      F.min("received_at").alias("first_received_at"),
                      F.count(F.lit(1)).alias("deliveries")))
    allowed = F.expr(f"INTERVAL {LATE_AFTER_MINUTES} MINUTES")
    late = F.col("first_received_at") > F.col("ts") + allowed
    return (merged
            .withColumn("late", late)
            .withColumn("body_ok", is_json_object("body"))
            .withColumn("fields", with_number_texts(parse_object("body"), number_texts("body"))))


def commands(log: DataFrame, kinds: list[str] | str) -> DataFrame:
    """Distinct commands of the given kinds with parsed bodies.

    Columns: command_id, kind, ts, actor_id, ip_address, user_agent, body,
    body_ok, fields.
    """
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    picked = log.where(F.col("kind").isin(kinds)).dropDuplicates(["command_id"])
    return (picked.select("command_id", "kind", "ts", "actor_id", "ip_address", "user_agent",
                          "body")
                  .withColumn("body_ok", is_json_object("body"))
                  .withColumn("fields", parse_object("body")))


def raw(name: str) -> Column:
    """The body value text of a field, null when absent or JSON null."""
    return F.col("fields").getItem(name)


def text(name: str) -> Column:
    """Text field; blank text (only white space) counts as missing; else kept as given."""
    v = raw(name)
    return F.when(~v.rlike(r"^\s*\z"), v)


def present(name: str) -> Column:
    return text(name).isNotNull()


def number(name: str, type_: str = "decimal(10,2)") -> Column:
    """Numeric field: a number or numeric string; null when missing, not a number or too large."""
    return F.regexp_replace(text(name), r"^\s+|\s+$", "").try_cast(type_)


def ident(name: str) -> Column:
    """An id field as bigint; '27', 27 and 27.0 all give 27, a number too large for an id null."""
    v = F.regexp_replace(text(name), r"^\s+|\s+$", "")
    whole = v.try_cast("bigint")
    dec = v.try_cast("decimal(38,6)")
    return F.coalesce(whole, F.when(dec == F.floor(dec), dec.try_cast("bigint")))


def not_a_number(name: str, type_: str = "decimal(10,2)") -> Column:
    """Present but not numeric, or too large for ``type_``."""
    return present(name) & number(name, type_).isNull()


def flag(name: str) -> Column:
    """Boolean field: JSON true or false, 'true'/'false', 1/0; null when missing or other."""
    v = F.lower(F.trim(text(name)))
    return (F.when(v.isin("true", "1", "1.0"), F.lit(True))
             .when(v.isin("false", "0", "0.0"), F.lit(False)))


def rejected_first(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when every check passes."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def write_ingested(ingested: DataFrame, folder: str) -> None:
    """Typed commands partitioned by kind; unparsable bodies quarantined with their raw text."""
    folder = folder.rstrip("/")
    (ingested.where(F.col("body_ok")).drop("body")
     .write.partitionBy("kind").parquet(f"{folder}/commands"))
    (ingested.where(~F.col("body_ok"))
     .select("command_id", "kind", "ts", "actor_id", "first_received_at", "deliveries", "body")
     .write.parquet(f"{folder}/_quarantine"))


def intake_lines(lines: DataFrame) -> DataFrame:
    """Commands delivered as text lines, one JSON object each: one row per distinct line.

    ``lines`` has one column of text. A line holds ``command_id``, ``ts``
    (microseconds since 1970), ``actor_id``, ``kind`` and ``body``, an object.
    Returns ``line``, ``copies`` (how often it came), ``ok`` (whether it is one
    valid JSON object with an object as body), the typed values and ``fields``:
    each top-level key of the body with its value as text, numbers as spelled.
    Without ``ok`` these are null. Values that don't fit their type are null.

    Copies are added up in each task first, so a line sent over and over costs
    one row per task, and every distinct line is parsed once.
    """
    counted = (lines.toDF("line").groupBy("line").agg(F.count("*").alias("copies"))
               .withColumn("read", read_objects(
                   "line", "command_id string, ts string, actor_id string, kind string, "
                           "body map<string,string>")))
    ok = F.col("read.body").isNotNull()

    def whole(name: str) -> Column:
        return as_spelled(F.col(f"read.{name}")).try_cast("bigint")

    return counted.select(
        "line", "copies", ok.alias("ok"), F.when(ok, whole("command_id")).alias("command_id"),
        F.when(ok, F.timestamp_micros(whole("ts")).cast("timestamp_ntz")).alias("ts"),
        F.when(ok, whole("actor_id")).alias("actor_id"),
        F.when(ok, as_spelled(F.col("read.kind"))).alias("kind"),
        F.when(ok, F.transform_values("read.body", lambda _, v: as_spelled(v))).alias("fields"))


def take_in_lines(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read text files of command lines and write what they hold.

    All rows of :func:`intake_lines` go to ``folder/lines``, which is returned;
    malformed lines, unchanged and with their copies, also to ``folder/rejects``.
    """
    folder = folder.rstrip("/")
    taken = intake_lines(spark.read.text(path))
    taken.write.parquet(f"{folder}/lines")
    taken = spark.read.schema(taken.schema).parquet(f"{folder}/lines")
    taken.where(~F.col("ok")).select("line", "copies").write.parquet(f"{folder}/rejects")
    return taken

"""Continuous counts: audit actions per day and API rate-limit breaches.

Both are Spark stateful aggregations over file streams with checkpointed
state, so a restarted query resumes without counting a row twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.operators.analytics import api_rows
from lotwise.session import new_run_dir, use_utc
from lotwise.sources import schemas
from lotwise.streaming.arrivals import (arrival_slices, as_event_time, in_file_order, replay_into,
                                        run_to_end)

# The length of the windows in which requests are counted.
WINDOW = "15 minutes"
# How much older than the largest time already read a request may be.
LATENESS = "15 minutes"
# Rows of the log among which a running maximum is taken one by one.
BLOCK_ROWS = 100_000


def audit_counts_query(stream: DataFrame, out: str, checkpoint: str):
    """Per UTC day and action, the running count, upserted per micro-batch.

    Update mode emits only the keys a micro-batch changed; each micro-batch
    writes them under its own batch number, so a replayed batch overwrites
    its own output and the newest version of a key is its current count.
    """
    counts = (stream.groupBy(F.to_date("created_at").alias("date"), "action")
              .agg(F.count(F.lit(1)).alias("actions")))

    return (counts.writeStream.outputMode("update").foreachBatch(_upsert_by_batch(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True))


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current value of every key: the row of its newest micro-batch."""
    rows = spark.read.parquet(out)
    newest = rows.groupBy("date", "action").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["date", "action", "batch_id"]).select("date", "action", "actions")


def stream_audit_counts(spark: SparkSession, audit_logs: DataFrame, pieces: int = 6) -> DataFrame:
    """Replay the audit table in id order through the streaming count and return the totals."""
    use_utc(spark)
    run = new_run_dir(spark, "audit-counts")
    incoming, out, checkpoint = f"{run}/incoming", f"{run}/out", f"{run}/checkpoint"
    slices = arrival_slices(audit_logs.withColumn("_order", F.timestamp_millis("id")),
                            "_order", pieces)
    slices = [s.drop("_order") for s in slices]
    schema = schemas.SCHEMAS["audit_logs"]

    def start():
        stream = spark.readStream.schema(schema).parquet(incoming)
        return audit_counts_query(stream, out, checkpoint).start()

    replay_into(slices, incoming, start)
    return latest_counts(spark, out)


def _write_batch(rows: DataFrame, out: str) -> None:
    """Write rows under their ``batch_id``, in place of what an earlier attempt left there."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(out))


def _upsert_by_batch(out: str):
    return lambda batch, batch_id: _write_batch(batch.withColumn("batch_id", F.lit(batch_id)), out)


def on_time(requests: DataFrame, largest, lateness: str = LATENESS) -> DataFrame:
    """Requests at most ``lateness`` older than the largest time before them in the log.

    ``requests`` has ``position``, its place in the log; ``largest`` is the
    largest time read earlier, or null. Blocks of positions find their largest
    times apart from each other; a running maximum over these, one row per
    block, then tells each block what came before it.
    """
    above = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("block").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = requests.withColumn("block", F.floor(F.col("position") / BLOCK_ROWS))
    tops = (blocks.groupBy("block").agg(F.max("ts").alias("top"))
            .select("block", F.max("top").over(above).alias("earlier")))
    read = F.greatest("earlier", F.max("ts").over(inside), F.lit(largest).cast("timestamp_ntz"))
    return (blocks.join(F.broadcast(tops), "block").withColumn("read", read)
            .where(F.col("read").isNull() | (F.col("ts") >= F.col("read") - F.expr(f"INTERVAL {lateness}")))
            .select(requests.columns))


class RequestScreen:
    """Counts a stream's API requests per window and address, batch by batch.

    Late requests are dropped and identical rows count once, also across
    batches: a copy that is not late can only repeat one of the requests of the
    last minutes, which each micro-batch keeps. The counts, these requests and
    the largest time read are written under the micro-batch's number, so a
    repeated micro-batch overwrites its own output. Whole rows are shuffled
    only here, and never enter a stream's state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.times = spark, f"{folder}/times"
        self.counted, self.recent = f"{folder}/counted", f"{folder}/recent"
        self.empty = spark.createDataFrame([], "largest timestamp_ntz, batch_id int")
        _write_batch(self.empty, self.times)
        _write_batch(spark.createDataFrame([], _with_batch_id(schemas.API_REQUESTS)), self.recent)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).alias("batch_id")
        names = schemas.API_REQUESTS.names
        times = self.spark.read.schema(self.empty.schema).parquet(self.times)
        earlier = times.where(F.col("batch_id") < batch_id).agg(F.max("largest")).first()[0]
        largest = batch.agg(F.greatest(F.max("ts"), F.lit(earlier).cast("timestamp_ntz"))).first()[0]
        before = (self.spark.read.schema(_with_batch_id(schemas.API_REQUESTS)).parquet(self.recent)
                  .where((F.col("batch_id") < batch_id) & _since(earlier)))
        rows = (api_rows(on_time(batch, earlier)).select(*names, F.lit(False).alias("known"))
                .unionByName(before.select(*names, F.lit(True).alias("known"))))
        # Copies share a window and an address, so one shuffle serves both aggregations.
        counts = (rows.withColumn("event_time", F.window("ts", WINDOW).start)
                  .repartition("event_time", "ip_address")
                  .groupBy("event_time", *names).agg(F.bool_or("known").alias("known"))
                  .where(~F.col("known"))
                  .groupBy("event_time", "ip_address").agg(F.count(F.lit(1)).alias("requests")))
        self._write_counts(counts.unionByName(self._time_read(largest)), batch_id)
        _write_batch(api_rows(batch).where(_since(largest)).select(*names, number), self.recent)
        _write_batch(self.spark.range(1).select(
            F.lit(largest).cast("timestamp_ntz").alias("largest"), number), self.times)

    def query(self, stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True))

    def finish(self) -> None:
        """Add a time an hour after all others, which completes every window of a finished log."""
        last = self.spark.read.parquet(self.times).agg(F.max("largest")).first()[0]
        self._write_counts(self._time_read(last and last + datetime.timedelta(hours=1)), -1)

    def _time_read(self, largest) -> DataFrame:
        """A row that counts nothing and tells the watermark how far the log was read."""
        return self.spark.range(1).select(F.lit(largest).cast("timestamp_ntz").alias("event_time"),
                                          F.lit(None).cast("string").alias("ip_address"),
                                          F.lit(0).cast("long").alias("requests"))

    def _write_counts(self, counts: DataFrame, batch_id: int) -> None:
        _write_batch(counts.withColumn("batch_id", F.lit(batch_id)), self.counted)


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])


def _since(largest) -> Column:
    """True for requests that are not late once ``largest`` was read."""
    return F.col("ts") >= F.lit(largest).cast("timestamp_ntz") - F.expr(f"INTERVAL {LATENESS}")


def rate_limit_query(stream: DataFrame, out: str, checkpoint: str, window: str = WINDOW,
                     lateness: str = LATENESS, limit: int = 100):
    """Epoch-aligned windows in which an address made more than ``limit`` API requests.

    ``stream`` holds the counts of a ``RequestScreen``. The watermark follows
    all requests; once it has passed a window's end, the window is emitted,
    once, and its state dropped.
    """
    events = (as_event_time(stream, "event_time", "event_time")
              .withWatermark("event_time", lateness))
    counts = (events.groupBy(F.window("event_time", window).alias("w"), "ip_address")
              .agg(F.sum("requests").alias("request_count"))
              .where(F.col("request_count") > limit)
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "ip_address",
                      "request_count", (F.col("request_count") - limit).alias("excess")))
    return (counts.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True))


def stream_rate_limit_breaches(spark: SparkSession, requests: DataFrame,
                               pieces: int = 6, limit: int = 100) -> DataFrame:
    """Replay the request log in file order through the streaming breach counter.

    ``requests`` must come straight from its files, which tell each row's place.
    """
    use_utc(spark)
    run = new_run_dir(spark, "rate-limit")
    incoming, out = f"{run}/incoming", f"{run}/out"
    screen = RequestScreen(spark, run)
    schema = T.StructType([*schemas.API_REQUESTS.fields, T.StructField("position", T.LongType())])
    counted = "event_time timestamp_ntz, ip_address string, requests bigint, batch_id int"

    def count():
        return rate_limit_query(spark.readStream.schema(counted).parquet(screen.counted), out,
                                f"{run}/emitted", limit=limit).start()

    def start():
        run_to_end(screen.query(spark.readStream.schema(schema).parquet(incoming),
                                f"{run}/screened").start())
        return count()

    replay_into(arrival_slices(in_file_order(requests), "position", pieces), incoming, start)
    screen.finish()
    run_to_end(count())
    return spark.read.schema("window_start timestamp_ntz, ip_address string, request_count bigint, "
                             "excess bigint").parquet(out)

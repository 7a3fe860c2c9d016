"""Merging vehicles that were recorded under several spellings of one plate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Taken from the latest row that has a value there.
DESCRIPTION = ["make", "model", "color", "year", "owner_name", "owner_phone", "owner_email"]


def merged_vehicles(vehicles: DataFrame) -> DataFrame:
    """One row per real vehicle, with ``merged_ids``, the ascending ids of its rows.

    Plates are the same once upper-cased and rid of white space and hyphens; a
    plate of nothing else is like no other. The row with the lowest id gives id
    and plate, the latest row with a value (by ``updated_at``, null first, then
    id) gives each describing column. Creation is the earliest, the update the
    latest. One aggregation does all of it, with partial results in every task.
    """
    plate = F.upper(F.regexp_replace("license_plate", r"(?U)[\s\-]", ""))
    # Vehicles without a plate of their own are told apart by id.
    rows = vehicles.withColumn("_alone", F.when(F.coalesce(plate, F.lit("")) == "", F.col("id"))) \
                   .withColumn("_plate", plate)

    def latest(name: str):
        has_value = F.col(name).isNotNull() & ~F.col(name).cast("string").rlike(r"(?U)^\s*\z")
        return F.max_by(name, F.when(has_value, F.struct("updated_at", "id"))).alias(name)

    return (rows.groupBy("_plate", "_alone")
            .agg(F.min(F.struct("id", "license_plate")).alias("first"), *map(latest, DESCRIPTION),
                 F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"),
                 F.array_sort(F.collect_list("id")).alias("merged_ids"))
            .select("first.*", *DESCRIPTION, "created_at", "updated_at", "merged_ids"))


def merge_duplicate_vehicles(vehicles: DataFrame, tickets: DataFrame, folder: str) -> DataFrame:
    """The merged vehicles with ``tickets``, the number of stays of any of their rows.

    Writes ``folder/vehicles.parquet`` and ``folder/parking_tickets.parquet``,
    in which tickets name the vehicle kept; ids of unknown vehicles stay. Tickets
    are counted per vehicle id before the join, and only ids that were merged
    away are joined to the tickets.
    """
    spark, folder = vehicles.sparkSession, folder.rstrip("/")
    merged = merged_vehicles(vehicles)
    merged.write.parquet(f"{folder}/merged.parquet")
    merged = spark.read.schema(merged.schema).parquet(f"{folder}/merged.parquet")
    merged.drop("merged_ids").write.parquet(f"{folder}/vehicles.parquet")
    kept = merged.select(F.col("id").alias("_kept"), F.explode("merged_ids").alias("vehicle_id"))
    gone = kept.where(F.col("_kept") != F.col("vehicle_id"))
    (tickets.join(gone, "vehicle_id", "left")
     .withColumn("vehicle_id", F.coalesce("_kept", "vehicle_id")).select(tickets.columns)
     .write.parquet(f"{folder}/parking_tickets.parquet"))
    stays = (tickets.groupBy("vehicle_id").agg(F.count("*").alias("n")).join(kept, "vehicle_id")
             .groupBy(F.col("_kept").alias("id")).agg(F.sum("n").alias("tickets")))
    return merged.join(stays, "id", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)))


MERGED_VEHICLES_SQL = r"""
WITH v AS (
    SELECT *, upper(regexp_replace(license_plate, '[\s\-]', '', 'g')) AS plate FROM vehicles),
g AS (SELECT *, CASE WHEN plate = '' THEN 'id ' || id ELSE plate END AS grp FROM v),
stays AS (SELECT vehicle_id, count(*) AS n FROM parking_tickets GROUP BY vehicle_id),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY updated_at NULLS FIRST, id) AS place,
           coalesce(n, 0) AS own FROM g LEFT JOIN stays ON g.id = stays.vehicle_id)
SELECT min(id) AS id, arg_min(license_plate, id) AS license_plate,
       arg_max(make, place) FILTER (WHERE trim(make) <> '') AS make,
       arg_max(model, place) FILTER (WHERE trim(model) <> '') AS model,
       arg_max(color, place) FILTER (WHERE trim(color) <> '') AS color,
       arg_max("year", place) FILTER (WHERE "year" IS NOT NULL) AS "year",
       arg_max(owner_name, place) FILTER (WHERE trim(owner_name) <> '') AS owner_name,
       arg_max(owner_phone, place) FILTER (WHERE trim(owner_phone) <> '') AS owner_phone,
       arg_max(owner_email, place) FILTER (WHERE trim(owner_email) <> '') AS owner_email,
       min(created_at) AS created_at, max(updated_at) AS updated_at,
       list_sort(list(id)) AS merged_ids, CAST(sum(own) AS BIGINT) AS tickets
FROM ordered GROUP BY grp
"""

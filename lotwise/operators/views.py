"""Listings and joined ticket views for the desk, the office and exports.

Every join here is an equi-join on a foreign key. Slots and staff are the
small dimensions; vehicles and drivers grow with the tickets, so no join
carries a broadcast hint and adaptive execution picks the strategy from the
runtime sizes (and splits a popular vehicle's partition when it is skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.billing import billed_hours, duration_hours, fee, ntz
from lotwise.functions.dates import on_days
from lotwise.functions.text import elapsed

Tables = dict[str, DataFrame]

SLOT_COLUMNS = ["id", "slot_number", "slot_name", "status", "slot_type", "hourly_rate",
                "daily_rate", "created_at"]


def list_slots(t: Tables) -> DataFrame:
    return t["parking_slots"].select(*SLOT_COLUMNS).orderBy("slot_number", "id")


def available_slots(t: Tables) -> DataFrame:
    """Vacant slots offered for check-in.

    The desk's filter compares the type column with 'out_of_service', which
    only ever removes slots whose type is null; that meaning is kept.
    """
    s = t["parking_slots"]
    return (s.where((F.col("status") == "vacant") & F.col("slot_type").isNotNull())
             .orderBy("slot_number", "id"))


def list_users(t: Tables, active_only: bool = False) -> DataFrame:
    u = t["users"]
    if active_only:
        u = u.where(F.col("is_active"))
    return (u.select("id", "username", "full_name", "role", "email", "phone", "is_active",
                     "created_at")
             .orderBy(F.desc("created_at"), F.desc("id")))


def lookup(df: DataFrame, keys: DataFrame, on: str = "id") -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (each row once)."""
    return df.join(keys.select(on), on, "left_semi")


def _slots(t: Tables, *cols: str) -> DataFrame:
    return t["parking_slots"].select(F.col("id").alias("slot_id"), *cols)


def _vehicles(t: Tables, *cols: str) -> DataFrame:
    return t["vehicles"].select(F.col("id").alias("vehicle_id"), *cols)


def _drivers(t: Tables) -> DataFrame:
    return t["drivers"].select(F.col("id").alias("driver_id"),
                               F.col("full_name").alias("driver_name"),
                               F.col("phone").alias("driver_phone"), "id_number",
                               "license_number")


def ticket_details(t: Tables, tickets: DataFrame | None = None) -> DataFrame:
    """Tickets whose slot, vehicle and driver all exist, with their display columns."""
    tk = tickets if tickets is not None else t["parking_tickets"]
    joined = (tk.join(_slots(t, "slot_number", "slot_name", "hourly_rate", "daily_rate"),
                      "slot_id")
                .join(_vehicles(t, "license_plate", "make", "model", "color", "year",
                                "owner_name", "owner_phone"), "vehicle_id")
                .join(_drivers(t), "driver_id"))
    return joined


DETAIL_COLUMNS = ["id", "ticket_number", "check_in_time", "check_out_time", "payment_status",
                  "total_amount", "slot_number", "slot_name", "hourly_rate", "daily_rate",
                  "license_plate", "make", "model", "color", "year", "owner_name",
                  "owner_phone", "driver_name", "driver_phone", "id_number", "license_number"]


def ticket_detail_rows(t: Tables) -> DataFrame:
    return ticket_details(t).select(*DETAIL_COLUMNS)


def recent_tickets(t: Tables, k: int = 10) -> DataFrame:
    """Per cashier, the ``k`` latest tickets they checked in, with slot and plate.

    The rank filter lets Spark keep each cashier's top ``k`` inside every task
    before the shuffle, so the busiest account moves only ``k`` rows per task.
    """
    w = Window.partitionBy("cashier_id").orderBy(F.desc("check_in_time"), F.desc("id"))
    top = (t["parking_tickets"]
           .select("id", "ticket_number", "slot_id", "vehicle_id", "cashier_id", "check_in_time",
                   "payment_status", "total_amount")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (top.join(_slots(t, "slot_number", "slot_name"), "slot_id", "left")
               .join(_vehicles(t, "license_plate"), "vehicle_id", "left")
               .select("cashier_id", "rank", "id", "ticket_number", "check_in_time",
                       "payment_status", "total_amount", "slot_number", "slot_name",
                       "license_plate"))


def pending_payments(t: Tables) -> DataFrame:
    """Pending tickets of every cashier, oldest first, with their slot number."""
    tk = t["parking_tickets"].where(F.col("payment_status") == "pending")
    return (tk.join(_slots(t, "slot_number"), "slot_id", "left")
              .select("id", "ticket_number", "check_in_time", "total_amount", "slot_number")
              .orderBy("check_in_time", "id"))


def with_quote(df: DataFrame, as_of, start: str = "check_in_time",
               rate: str = "hourly_rate") -> DataFrame:
    """Add the running quote at ``as_of``: hours, started hours and amount due."""
    hours = duration_hours(start, ntz(as_of))
    return (df.withColumn("duration_hours", hours)
              .withColumn("billed_hours", billed_hours(F.col("duration_hours")))
              .withColumn("amount_due", fee(F.col("billed_hours"), rate)))


def pending_checkouts(t: Tables, as_of) -> DataFrame:
    """Pending tickets of all cashiers with slot, vehicle, driver and the amount due."""
    tk = t["parking_tickets"].where(F.col("payment_status") == "pending")
    rows = with_quote(ticket_details(t, tk), as_of)
    return (rows.select("id", "ticket_number", "cashier_id", "check_in_time", "slot_number",
                        "slot_name", "hourly_rate", "license_plate", "make", "model",
                        "driver_name", "driver_phone", "duration_hours", "billed_hours",
                        "amount_due")
                .orderBy("check_in_time", "id"))


def first_payments(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    """Per ticket, the payment with the lowest id, as one aggregate (no window sort)."""
    pay = payments if payments is not None else t["payments"]
    first = F.min_by(F.struct("id", "amount", "payment_method", "reference_number",
                              "receipt_number", "payment_date", "cashier_id", "notes"), "id")
    return (pay.groupBy(F.col("ticket_id").alias("id")).agg(first.alias("p"))
               .select("id", F.col("p.id").alias("payment_id"), "p.amount", "p.payment_method",
                       "p.reference_number", "p.receipt_number", "p.payment_date",
                       F.col("p.notes").alias("payment_notes")))


def receipt_rows(t: Tables) -> DataFrame:
    """One receipt per paid ticket with a payment: its first payment and check-in cashier."""
    tk = (t["parking_tickets"].where(F.col("payment_status") == "paid")
          .select("id", "ticket_number", "slot_id", "vehicle_id", "driver_id", "cashier_id",
                  "check_in_time", "check_out_time", "duration_hours", "notes"))
    cashiers = t["users"].select(F.col("id").alias("cashier_id"),
                                 F.col("full_name").alias("cashier_name"))
    rows = (tk.join(first_payments(t), "id")
              .join(_slots(t, "slot_number", "slot_name"), "slot_id")
              .join(_vehicles(t, "license_plate", "make", "model", "color"), "vehicle_id")
              .join(t["drivers"].select(F.col("id").alias("driver_id"),
                                        F.col("full_name").alias("driver_name")), "driver_id")
              .join(cashiers, "cashier_id"))
    return rows.select("id", "ticket_number", "check_in_time", "check_out_time",
                       "duration_hours", "notes", "slot_number", "slot_name", "license_plate",
                       "make", "model", "color", "driver_name", "amount", "payment_method",
                       "reference_number", "receipt_number", "payment_date", "cashier_name")


def export_tickets(t: Tables, start, end) -> DataFrame:
    """Tickets checked in within the range with slot, vehicle, driver and cashier, latest first."""
    tk = t["parking_tickets"].where(on_days("check_in_time", start, end))
    cashiers = t["users"].select(F.col("id").alias("cashier_id"),
                                 F.col("full_name").alias("cashier_name"))
    rows = (tk.join(_slots(t, "slot_number", "slot_name"), "slot_id")
              .join(_vehicles(t, "license_plate", "make", "model", "color"), "vehicle_id")
              .join(t["drivers"].select(F.col("id").alias("driver_id"),
                                        F.col("full_name").alias("driver_name"),
                                        F.col("phone").alias("driver_phone")), "driver_id")
              .join(cashiers, "cashier_id"))
    return (rows.select("id", "ticket_number", "slot_id", "vehicle_id", "driver_id", "cashier_id",
                        "check_in_time", "check_out_time", "duration_hours", "total_amount",
                        "payment_status", "payment_method", "notes", "slot_number", "slot_name",
                        "license_plate", "make", "model", "color", "driver_name", "driver_phone",
                        "cashier_name")
                .orderBy(F.desc("check_in_time"), F.desc("id")))


def export_payments(t: Tables, start, end) -> DataFrame:
    """Payments dated within the range with ticket, slot, vehicle, driver and collector."""
    pay = t["payments"].where(on_days("payment_date", start, end))
    tk = t["parking_tickets"].select(F.col("id").alias("ticket_id"), "ticket_number",
                                     "check_in_time", "check_out_time", "slot_id", "vehicle_id",
                                     "driver_id")
    collectors = t["users"].select(F.col("id").alias("cashier_id"),
                                   F.col("full_name").alias("cashier_name"))
    rows = (pay.join(tk, "ticket_id")
               .join(_slots(t, "slot_number"), "slot_id")
               .join(_vehicles(t, "license_plate"), "vehicle_id")
               .join(t["drivers"].select(F.col("id").alias("driver_id"),
                                         F.col("full_name").alias("driver_name")), "driver_id")
               .join(collectors, "cashier_id"))
    return (rows.select("id", "ticket_id", "amount", "payment_method", "reference_number",
                        "cashier_id", "payment_date", "receipt_number", "notes", "ticket_number",
                        "check_in_time", "check_out_time", "slot_number", "license_plate",
                        "driver_name", "cashier_name")
                .orderBy(F.desc("payment_date"), F.desc("id")))


def paid_without_payment(t: Tables) -> DataFrame:
    """Tickets marked exactly 'paid' that no payment row refers to."""
    tk = t["parking_tickets"].where(F.col("payment_status") == "paid")
    pay = t["payments"].select(F.col("ticket_id").alias("id"))
    return (tk.join(pay, "id", "left_anti")
              .select("id", "ticket_number", "slot_id", "check_in_time", "check_out_time",
                      "total_amount"))


def slot_board(t: Tables, as_of) -> DataFrame:
    """Every slot with the vehicle parked on it at ``as_of`` and for how long.

    The vehicle is that of the slot's newest open ticket. ``agrees`` is false
    where the stored status says occupied and no ticket is open, or the reverse.
    """
    parked = (t["parking_tickets"]
              .where((F.col("payment_status") == "pending") & (F.col("check_in_time") <= ntz(as_of)))
              .groupBy("slot_id")
              .agg(F.count(F.lit(1)).alias("open_tickets"),
                   F.max(F.struct("check_in_time", "id", "vehicle_id")).alias("newest")))
    plates = t["vehicles"].select(F.col("id").alias("vehicle_id"), "license_plate")
    # Grouped again because an imported vehicle id may occur twice.
    parked = (parked.select("slot_id", "open_tickets", F.col("newest.id").alias("ticket_id"),
                            "newest.check_in_time", "newest.vehicle_id")
              .join(plates, "vehicle_id", "left")
              .groupBy("slot_id", "open_tickets", "ticket_id", "check_in_time")
              .agg(F.min("license_plate").alias("license_plate")))
    occupied = F.coalesce(F.col("status") == "occupied", F.lit(False))
    return (t["parking_slots"].withColumnRenamed("id", "slot_id").join(parked, "slot_id", "left")
            .select("slot_id", "slot_number", "status",
                    F.coalesce("open_tickets", F.lit(0)).alias("open_tickets"), "ticket_id",
                    "license_plate", elapsed("check_in_time", ntz(as_of), short=True).alias("parked"),
                    (occupied == F.col("ticket_id").isNotNull()).alias("agrees")))


SLOT_BOARD_SQL = """
WITH parked AS (
    SELECT *, count(*) OVER (PARTITION BY slot_id) AS n,
           (epoch_us(TIMESTAMP '{as_of}') - epoch_us(check_in_time)) // 60000000 AS minutes
    FROM parking_tickets WHERE payment_status = 'pending' AND check_in_time <= TIMESTAMP '{as_of}'
    QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY check_in_time DESC, id DESC,
                               vehicle_id DESC NULLS LAST) = 1)
SELECT s.id AS slot_id, s.slot_number, s.status, coalesce(p.n, 0) AS open_tickets,
       p.id AS ticket_id,
       (SELECT min(v.license_plate) FROM vehicles v WHERE v.id = p.vehicle_id) AS license_plate,
       CASE WHEN p.minutes < 60 THEN p.minutes || 'm'
            ELSE (p.minutes // 60) || 'h ' || (p.minutes % 60) || 'm' END AS parked,
       (s.status IS NOT DISTINCT FROM 'occupied') = (p.id IS NOT NULL) AS agrees
FROM parking_slots s LEFT JOIN parked p ON p.slot_id = s.id
"""

LIST_SLOTS_SQL = """
SELECT id, slot_number, slot_name, status, slot_type, hourly_rate, daily_rate, created_at
FROM parking_slots
"""

AVAILABLE_SLOTS_SQL = """
SELECT * FROM parking_slots WHERE status = 'vacant' AND slot_type IS NOT NULL
"""

ACTIVE_USERS_SQL = """
SELECT id, username, full_name, role, email, phone, is_active, created_at
FROM users WHERE is_active
"""

VEHICLES_OF_TICKETS_SQL = """
SELECT * FROM vehicles WHERE id IN (SELECT vehicle_id FROM parking_tickets)
"""

TICKET_DETAILS_SQL = """
SELECT t.id, t.ticket_number, t.check_in_time, t.check_out_time, t.payment_status,
       t.total_amount, s.slot_number, s.slot_name, s.hourly_rate, s.daily_rate,
       v.license_plate, v.make, v.model, v.color, v.year, v.owner_name, v.owner_phone,
       d.full_name AS driver_name, d.phone AS driver_phone, d.id_number, d.license_number
FROM parking_tickets t
JOIN parking_slots s ON s.id = t.slot_id
JOIN vehicles v ON v.id = t.vehicle_id
JOIN drivers d ON d.id = t.driver_id
"""

PENDING_PAYMENTS_SQL = """
SELECT t.id, t.ticket_number, t.check_in_time, t.total_amount, s.slot_number
FROM parking_tickets t LEFT JOIN parking_slots s ON s.id = t.slot_id
WHERE t.payment_status = 'pending'
"""

PENDING_CHECKOUTS_SQL = """
WITH q AS (
  SELECT t.id, t.ticket_number, t.cashier_id, t.check_in_time, s.slot_number, s.slot_name,
         s.hourly_rate, v.license_plate, v.make, v.model, d.full_name AS driver_name,
         d.phone AS driver_phone,
         (epoch_ms(TIMESTAMP '{as_of}') - epoch_ms(t.check_in_time)) / 3600000.0 AS duration_hours
  FROM parking_tickets t
  JOIN parking_slots s ON s.id = t.slot_id
  JOIN vehicles v ON v.id = t.vehicle_id
  JOIN drivers d ON d.id = t.driver_id
  WHERE t.payment_status = 'pending')
SELECT *, CAST(ceil(duration_hours) AS BIGINT) AS billed_hours,
       CAST(CAST(ceil(duration_hours) AS BIGINT) * hourly_rate AS DECIMAL(18,2)) AS amount_due
FROM q
"""

RECEIPT_ROWS_SQL = """
WITH fp AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY ticket_id ORDER BY id) AS rn
                 FROM payments p) WHERE rn = 1)
SELECT t.id, t.ticket_number, t.check_in_time, t.check_out_time, t.duration_hours, t.notes,
       s.slot_number, s.slot_name, v.license_plate, v.make, v.model, v.color,
       d.full_name AS driver_name, fp.amount, fp.payment_method, fp.reference_number,
       fp.receipt_number, fp.payment_date, u.full_name AS cashier_name
FROM parking_tickets t
JOIN fp ON fp.ticket_id = t.id
JOIN parking_slots s ON s.id = t.slot_id
JOIN vehicles v ON v.id = t.vehicle_id
JOIN drivers d ON d.id = t.driver_id
JOIN users u ON u.id = t.cashier_id
WHERE t.payment_status = 'paid'
"""

EXPORT_TICKETS_SQL = """
SELECT t.id, t.ticket_number, t.slot_id, t.vehicle_id, t.driver_id, t.cashier_id,
       t.check_in_time, t.check_out_time, t.duration_hours, t.total_amount, t.payment_status,
       t.payment_method, t.notes, s.slot_number, s.slot_name, v.license_plate, v.make, v.model,
       v.color, d.full_name AS driver_name, d.phone AS driver_phone, u.full_name AS cashier_name
FROM parking_tickets t
JOIN parking_slots s ON s.id = t.slot_id
JOIN vehicles v ON v.id = t.vehicle_id
JOIN drivers d ON d.id = t.driver_id
JOIN users u ON u.id = t.cashier_id
WHERE CAST(t.check_in_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
"""

EXPORT_PAYMENTS_SQL = """
SELECT p.id, p.ticket_id, p.amount, p.payment_method, p.reference_number, p.cashier_id,
       p.payment_date, p.receipt_number, p.notes, t.ticket_number, t.check_in_time,
       t.check_out_time, s.slot_number, v.license_plate, d.full_name AS driver_name,
       u.full_name AS cashier_name
FROM payments p
JOIN parking_tickets t ON t.id = p.ticket_id
JOIN parking_slots s ON s.id = t.slot_id
JOIN vehicles v ON v.id = t.vehicle_id
JOIN drivers d ON d.id = t.driver_id
JOIN users u ON u.id = p.cashier_id
WHERE CAST(p.payment_date AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
"""

PAID_WITHOUT_PAYMENT_SQL = """
SELECT id, ticket_number, slot_id, check_in_time, check_out_time, total_amount
FROM parking_tickets t
WHERE payment_status = 'paid' AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.ticket_id = t.id)
"""

RECENT_TICKETS_SQL = """
SELECT r.cashier_id, CAST(r.rank AS INTEGER) AS rank, r.id, r.ticket_number, r.check_in_time,
       r.payment_status, r.total_amount, s.slot_number, s.slot_name, v.license_plate
FROM (SELECT *, row_number() OVER (PARTITION BY cashier_id
                                   ORDER BY check_in_time DESC, id DESC) AS rank
      FROM parking_tickets) r
LEFT JOIN parking_slots s ON s.id = r.slot_id
LEFT JOIN vehicles v ON v.id = r.vehicle_id
WHERE r.rank <= {k}
"""

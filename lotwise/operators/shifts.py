"""Cash-drawer shifts: the current shift, its running summary, the closing preview
and reconciliation of closed shifts.

A shift is found only on its own date, so one left open overnight is not
current the next day. Takings cover the whole day of the cashier's tickets.
Two different totals exist and both are kept: the stored one sums payments
dated that day on the cashier's tickets; the closing page sums payments on
tickets the cashier checked in that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.billing import ntz
from lotwise.functions.dates import day_of, on_day
from lotwise.functions.text import elapsed
from lotwise.operators.reports import tickets_with_payments
from lotwise.sources.schemas import TOTAL

Tables = dict[str, DataFrame]


def _zero():
    return F.lit(0).cast(TOTAL)


def current_shifts(t: Tables, as_of) -> DataFrame:
    """Per cashier, the latest-opened shift that is open and dated today (ties: higher id).

    A ranking window per cashier over today's open shifts only; that set is
    bounded by the shifts opened in one day.
    """
    today = day_of(as_of)
    open_today = t["shifts"].where((F.col("status") == "open")
                                   & (F.col("shift_date") == F.lit(today)))
    w = Window.partitionBy("cashier_id").orderBy(F.desc("open_time"), F.desc("id"))
    return (open_today.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("cashier_id", F.col("id").alias("shift_id"), "open_time",
                    "opening_amount"))


def _todays_rows(t: Tables, as_of) -> DataFrame:
    return tickets_with_payments(t, on_day("check_in_time", day_of(as_of)),
                                 ("id", "cashier_id", "payment_status"))


def shift_summary(t: Tables, as_of) -> DataFrame:
    """For each current shift, today's check-ins of its cashier joined to their payments."""
    per = (_todays_rows(t, as_of).groupBy("cashier_id")
           .agg(F.count(F.lit(1)).alias("total_tickets"),
                F.sum(F.when(F.col("payment_status") == "paid", 1).otherwise(0)).cast("bigint")
                 .alias("paid_tickets"),
                F.sum(F.when(F.col("payment_status") == "pending", 1).otherwise(0))
                 .cast("bigint").alias("pending_tickets"),
                F.sum("amount").cast(TOTAL).alias("total_collected")))
    return (current_shifts(t, as_of).join(per, "cashier_id", "left")
            .select("cashier_id", "shift_id",
                    F.coalesce("total_tickets", F.lit(0)).cast("bigint").alias("total_tickets"),
                    "paid_tickets", "pending_tickets",
                    F.coalesce("total_collected", _zero()).alias("total_collected")))


def shift_close_preview(t: Tables, as_of) -> DataFrame:
    """The closing page's figures for each current shift, with distinct ticket counts."""
    per = (_todays_rows(t, as_of).groupBy("cashier_id")
           .agg(F.sum("amount").cast(TOTAL).alias("total_collected"),
                F.count_distinct("id").alias("total_tickets"),
                F.count_distinct(F.when(F.col("payment_status") == "pending", F.col("id")))
                 .alias("pending_payments")))
    rows = current_shifts(t, as_of).join(per, "cashier_id", "left")
    collected = F.coalesce("total_collected", _zero())
    return rows.select(
        "cashier_id", "shift_id", collected.alias("total_collected"),
        F.coalesce("total_tickets", F.lit(0)).cast("bigint").alias("total_tickets"),
        F.coalesce("pending_payments", F.lit(0)).cast("bigint").alias("pending_payments"),
        (F.coalesce("opening_amount", _zero()) + collected).cast(TOTAL).alias("expected_closing"),
        elapsed("open_time", ntz(as_of)).alias("elapsed"))


def collections_by_payment_day(t: Tables) -> DataFrame:
    """Per (check-in cashier, payment date), payments on that cashier's tickets."""
    tk = t["parking_tickets"].select(F.col("id").alias("ticket_id"), "cashier_id")
    return (t["payments"].select("ticket_id", "amount", "payment_date").join(tk, "ticket_id")
            .groupBy("cashier_id", F.to_date("payment_date").alias("shift_date"))
            .agg(F.sum("amount").cast(TOTAL).alias("total_collected")))


def collections_by_check_in_day(t: Tables) -> DataFrame:
    """Per (cashier, check-in date), payments on tickets checked in that day."""
    rows = tickets_with_payments(t, None, ("id", "cashier_id", "check_in_time"))
    return (rows.groupBy("cashier_id", F.to_date("check_in_time").alias("shift_date"))
            .agg(F.sum("amount").cast(TOTAL).alias("preview_collected")))


def reconcile_shifts(t: Tables) -> DataFrame:
    """Both variances of every closed shift.

    ``variance`` is the stored figure: closing minus payments dated that day
    on the cashier's tickets. ``preview_variance`` is the closing page's:
    closing minus the opening float plus payments on tickets the cashier
    checked in that day. Each total is one aggregation keyed by
    (cashier, date), joined to the shifts on that key.
    """
    closed = t["shifts"].where(F.col("status") == "closed").select(
        F.col("id").alias("shift_id"), "cashier_id", "shift_date", "opening_amount",
        "closing_amount")
    rows = (closed.join(collections_by_payment_day(t), ["cashier_id", "shift_date"], "left")
                  .join(collections_by_check_in_day(t), ["cashier_id", "shift_date"], "left"))
    closing = F.coalesce("closing_amount", _zero()).cast(TOTAL)
    collected = F.coalesce("total_collected", _zero())
    expected = (F.coalesce("opening_amount", _zero()) + F.coalesce("preview_collected", _zero()))
    preview = (closing - expected).cast(TOTAL)
    return rows.select(
        "shift_id", "cashier_id", "shift_date", closing.alias("closing_amount"),
        collected.cast(TOTAL).alias("total_collected"),
        (closing - collected).cast(TOTAL).alias("variance"),
        expected.cast(TOTAL).alias("expected_closing"),
        preview.alias("preview_variance"),
        F.when(preview > 0, "over").when(preview < 0, "short").otherwise("balanced")
         .alias("outcome"))


def overnight_shifts(t: Tables, as_of) -> DataFrame:
    """Shifts still open after their own date, which the closing page can never find.

    One row per such shift with its cashier, opening float, whole days it has
    been open at ``as_of`` and the payments dated after its date on the
    cashier's tickets that no shift will count.
    """
    today = day_of(as_of)
    stale = (t["shifts"].where((F.col("status") == "open") & (F.col("shift_date") < F.lit(today)))
             .select(F.col("id").alias("shift_id"), "cashier_id", "shift_date", "opening_amount"))
    later = (collections_by_payment_day(t)
             .withColumnRenamed("shift_date", "paid_day")
             .where(F.col("paid_day") <= F.lit(today)))
    missed = (stale.join(later, "cashier_id")
              .where(F.col("paid_day") > F.col("shift_date"))
              .groupBy("shift_id").agg(F.sum("total_collected").cast(TOTAL).alias("uncounted")))
    return (stale.join(missed, "shift_id", "left")
            .select("shift_id", "cashier_id", "shift_date", "opening_amount",
                    F.datediff(F.lit(today), F.col("shift_date")).cast("bigint")
                    .alias("days_open"),
                    F.coalesce("uncounted", _zero()).alias("uncounted")))


def cashier_variance_trend(t: Tables) -> DataFrame:
    """Per cashier and ISO week of closed shifts: shifts, summed stored variance, short closes."""
    closed = t["shifts"].where(F.col("status") == "closed")
    week = F.date_trunc("week", F.col("shift_date").cast("timestamp_ntz")).cast("date")
    return (closed.groupBy("cashier_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("closed_shifts"),
                 F.coalesce(F.sum("variance"), F.lit(0)).cast(TOTAL).alias("total_variance"),
                 F.count_if(F.col("variance") < 0).alias("short_closes")))


CURRENT_SHIFTS_SQL = """
SELECT cashier_id, id AS shift_id, open_time, opening_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY cashier_id ORDER BY open_time DESC, id DESC) AS rn
  FROM shifts WHERE status = 'open' AND shift_date = DATE '{day}') WHERE rn = 1
"""

SHIFT_SUMMARY_SQL = """
WITH cur AS ({current}),
rows AS (
  SELECT t.cashier_id, t.payment_status, p.amount
  FROM parking_tickets t LEFT JOIN payments p ON p.ticket_id = t.id
  WHERE CAST(t.check_in_time AS DATE) = DATE '{day}')
SELECT c.cashier_id, c.shift_id,
       CAST(count(r.cashier_id) AS BIGINT) AS total_tickets,
       CAST(sum(CASE WHEN r.cashier_id IS NULL THEN NULL
                     WHEN r.payment_status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid_tickets,
       CAST(sum(CASE WHEN r.cashier_id IS NULL THEN NULL
                     WHEN r.payment_status = 'pending' THEN 1 ELSE 0 END) AS BIGINT)
         AS pending_tickets,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(18,2)) AS total_collected
FROM cur c LEFT JOIN rows r ON r.cashier_id = c.cashier_id
GROUP BY c.cashier_id, c.shift_id
"""

RECONCILE_SHIFTS_SQL = """
WITH byp AS (
  SELECT t.cashier_id, CAST(p.payment_date AS DATE) AS d, sum(p.amount) AS s
  FROM payments p JOIN parking_tickets t ON t.id = p.ticket_id GROUP BY 1, 2),
byc AS (
  SELECT t.cashier_id, CAST(t.check_in_time AS DATE) AS d, sum(p.amount) AS s
  FROM parking_tickets t LEFT JOIN payments p ON p.ticket_id = t.id GROUP BY 1, 2),
r AS (
  SELECT sh.id AS shift_id, sh.cashier_id, sh.shift_date,
         coalesce(sh.closing_amount, 0) AS closing, coalesce(byp.s, 0) AS collected,
         coalesce(sh.opening_amount, 0) + coalesce(byc.s, 0) AS expected
  FROM shifts sh
  LEFT JOIN byp ON byp.cashier_id = sh.cashier_id AND byp.d = sh.shift_date
  LEFT JOIN byc ON byc.cashier_id = sh.cashier_id AND byc.d = sh.shift_date
  WHERE sh.status = 'closed')
SELECT shift_id, cashier_id, shift_date, CAST(closing AS DECIMAL(18,2)) AS closing_amount,
       CAST(collected AS DECIMAL(18,2)) AS total_collected,
       CAST(closing - collected AS DECIMAL(18,2)) AS variance,
       CAST(expected AS DECIMAL(18,2)) AS expected_closing,
       CAST(closing - expected AS DECIMAL(18,2)) AS preview_variance,
       CASE WHEN closing - expected > 0 THEN 'over' WHEN closing - expected < 0 THEN 'short'
            ELSE 'balanced' END AS outcome
FROM r
"""

OVERNIGHT_SHIFTS_SQL = """
WITH byp AS (
  SELECT t.cashier_id, CAST(p.payment_date AS DATE) AS d, sum(p.amount) AS s
  FROM payments p JOIN parking_tickets t ON t.id = p.ticket_id GROUP BY 1, 2)
SELECT sh.id AS shift_id, sh.cashier_id, sh.shift_date, sh.opening_amount,
       CAST(DATE '{day}' - sh.shift_date AS BIGINT) AS days_open,
       CAST(coalesce((SELECT sum(s) FROM byp WHERE byp.cashier_id = sh.cashier_id
                      AND byp.d > sh.shift_date AND byp.d <= DATE '{day}'), 0)
            AS DECIMAL(18,2)) AS uncounted
FROM shifts sh WHERE sh.status = 'open' AND sh.shift_date < DATE '{day}'
"""

CASHIER_VARIANCE_TREND_SQL = """
SELECT cashier_id, CAST(date_trunc('week', shift_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS closed_shifts,
       CAST(coalesce(sum(variance), 0) AS DECIMAL(18,2)) AS total_variance,
       CAST(count(*) FILTER (WHERE variance < 0) AS BIGINT) AS short_closes
FROM shifts WHERE status = 'closed' GROUP BY 1, 2
"""

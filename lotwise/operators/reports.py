"""Revenue, occupancy and staff reports.

Reports keep the meaning of the figures the desk sees: revenue is booked on
the check-in date, a ticket paid twice counts once per payment, the dashboard
books revenue on the payment date, and takings go to the check-in cashier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import month_text, on_day, on_days
from lotwise.sources.schemas import TOTAL

Tables = dict[str, DataFrame]


def _status_counts(status: str = "payment_status") -> list:
    return [F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(F.col(status) == "paid").alias("paid_tickets"),
            F.count_if(F.col(status) == "pending").alias("pending_tickets"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_revenue")]


def tickets_with_payments(t: Tables, ticket_filter=None, cols=("id", "check_in_time",
                                                                "payment_status")) -> DataFrame:
    """Tickets left-joined to payments: one row per payment, or one for an unpaid ticket."""
    tk = t["parking_tickets"]
    if ticket_filter is not None:
        tk = tk.where(ticket_filter)
    tk = tk.select(*cols)
    pay = t["payments"].select(F.col("ticket_id").alias("id"), "amount")
    return tk.join(pay, "id", "left")


def daily_report(t: Tables, start, end) -> DataFrame:
    """Per check-in date: joined rows, paid and pending rows and revenue, latest first."""
    rows = tickets_with_payments(t, on_days("check_in_time", start, end))
    return (rows.groupBy(F.to_date("check_in_time").alias("date"))
                .agg(*_status_counts())
                .orderBy(F.desc("date")))


def monthly_report(t: Tables, start, end) -> DataFrame:
    """Per check-in month ('yyyy-MM'); the range is by day, so edge months are partial."""
    rows = tickets_with_payments(t, on_days("check_in_time", start, end))
    return (rows.groupBy(month_text("check_in_time").alias("month"))
                .agg(*_status_counts())
                .orderBy(F.desc("month")))


def cashier_report(t: Tables, start, end) -> DataFrame:
    """Per cashier: joined rows, money collected on their tickets and distinct check-in days.

    Aggregates per cashier id first, then attaches names, so the staff table
    meets one row per cashier instead of one per ticket.
    """
    rows = tickets_with_payments(t, on_days("check_in_time", start, end),
                                 ("id", "cashier_id", "check_in_time"))
    per = (rows.groupBy("cashier_id")
               .agg(F.count(F.lit(1)).alias("total_tickets"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_collected"),
                    F.count_distinct(F.to_date("check_in_time")).alias("working_days")))
    cashiers = (t["users"].where(F.col("role") == "cashier")
                .select(F.col("id").alias("cashier_id"), F.col("full_name").alias("cashier_name")))
    return (per.join(cashiers, "cashier_id")
               .select("cashier_id", "cashier_name", "total_tickets", "total_collected",
                       "working_days")
               .orderBy(F.desc("total_collected"), "cashier_id"))


def daily_summary(t: Tables, day) -> DataFrame:
    """One row for a check-in day; paid and pending are null when the day has no tickets."""
    rows = tickets_with_payments(t, on_day("check_in_time", day),
                                 ("id", "cashier_id", "payment_status"))
    return rows.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.sum(F.when(F.col("payment_status") == "paid", 1).otherwise(0)).cast("bigint")
         .alias("paid_tickets"),
        F.sum(F.when(F.col("payment_status") == "pending", 1).otherwise(0)).cast("bigint")
         .alias("pending_tickets"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
        F.count_distinct("cashier_id").alias("active_cashiers"))


def slot_status_counts(slots: DataFrame) -> DataFrame:
    return slots.agg(*[F.count_if(F.col("status") == s).alias(f"{s}_slots")
                       for s in ("vacant", "occupied", "reserved", "out_of_service")])


def revenue_by_payment_day(t: Tables) -> DataFrame:
    """Payments whose ticket exists, summed per payment date."""
    known = t["payments"].join(t["parking_tickets"].select(F.col("id").alias("ticket_id")),
                               "ticket_id", "left_semi")
    return (known.groupBy(F.to_date("payment_date").alias("payment_date"))
                 .agg(F.sum("amount").cast(TOTAL).alias("total_revenue")))


def revenue_on(t: Tables, day=None) -> DataFrame:
    """Revenue per payment date, or for one date when ``day`` is given (0.00 when none)."""
    if day is None:
        return revenue_by_payment_day(t)
    pay = t["payments"].where(on_day("payment_date", day))
    known = pay.join(t["parking_tickets"].select(F.col("id").alias("ticket_id")),
                     "ticket_id", "left_semi")
    return known.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_revenue"))


def _scalars(frame: DataFrame) -> list:
    """Each column of a one-row aggregate as a scalar subquery (merged into one by Spark)."""
    return [frame.select(c).scalar().alias(c) for c in frame.columns]


def dashboard_stats(t: Tables, today) -> DataFrame:
    """Slots by status, today's tickets by status and today's revenue by payment date.

    Three one-row aggregates (slots, today's tickets, today's revenue) read as
    scalar subqueries; Spark merges the subqueries over one table into one
    aggregation.
    """
    tickets = (t["parking_tickets"].where(on_day("check_in_time", today))
               .agg(F.count(F.lit(1)).alias("today_tickets"),
                    F.count_if(F.col("payment_status") == "paid").alias("today_paid"),
                    F.count_if(F.col("payment_status") == "pending").alias("today_pending")))
    revenue = revenue_on(t, today).withColumnRenamed("total_revenue", "today_revenue")
    slots = slot_status_counts(t["parking_slots"])
    return slots.select(*slots.columns, *_scalars(tickets), *_scalars(revenue))


def cashier_dashboard(t: Tables, recent_cap: int = 10) -> DataFrame:
    """Per cashier, the home-page figures.

    ``today_tickets`` is the length of the cashier's recent-ticket list, which
    holds tickets of any date and at most ``recent_cap``; ``today_pending``
    counts every pending ticket of all cashiers. Slot and pending figures are
    the same for every cashier and come from scalar subqueries.
    """
    slots = t["parking_slots"].agg(
        F.count_if((F.col("status") == "vacant") & F.col("slot_type").isNotNull())
         .alias("vacant_slots"),
        F.count_if(F.col("status") == "occupied").alias("occupied_slots"))
    pending = t["parking_tickets"].agg(
        F.count_if(F.col("payment_status") == "pending").alias("today_pending"))
    per = (t["parking_tickets"].groupBy("cashier_id")
           .agg(F.count(F.lit(1)).alias("n")))
    cashiers = (t["users"].where(F.col("role") == "cashier")
                .select(F.col("id").alias("cashier_id")))
    mine = cashiers.join(per, "cashier_id", "left")
    return mine.select("cashier_id", *_scalars(slots),
                       F.least(F.coalesce("n", F.lit(0)), F.lit(recent_cap)).cast("bigint")
                       .alias("today_tickets"),
                       *_scalars(pending))


def rate_card(t: Tables) -> DataFrame:
    """Distinct slot type and rate combinations."""
    return (t["parking_slots"].select("slot_type", "hourly_rate", "daily_rate").distinct()
            .orderBy(F.asc_nulls_first("slot_type"), F.asc_nulls_first("hourly_rate"),
                     F.asc_nulls_first("daily_rate")))


def cashier_collections(t: Tables) -> DataFrame:
    """Per payment day and check-in cashier of the ticket, the money taken in every method."""
    tk = t["parking_tickets"].select(F.col("id").alias("ticket_id"), "cashier_id")
    pay = t["payments"].select("ticket_id", "amount", "payment_date")
    return (pay.join(tk, "ticket_id")
               .groupBy(F.to_date("payment_date").alias("payment_date"), "cashier_id")
               .agg(F.sum("amount").cast(TOTAL).alias("total_collected")))


def user_reference_counts(t: Tables) -> DataFrame:
    """Per staff account, rows of each table that refer to it, zeros included.

    Each table is counted per user before the union, so the union carries one
    row per user and table rather than one per referring row.
    """
    parts = [
        t["parking_tickets"].groupBy(F.col("cashier_id").alias("user_id")).count()
                            .withColumn("kind", F.lit("tickets")),
        t["payments"].groupBy(F.col("cashier_id").alias("user_id")).count()
                     .withColumn("kind", F.lit("payments")),
        t["shifts"].groupBy(F.col("cashier_id").alias("user_id")).count()
                   .withColumn("kind", F.lit("shifts")),
        t["audit_logs"].where(F.col("user_id").isNotNull()).groupBy("user_id").count()
                       .withColumn("kind", F.lit("audit_rows")),
    ]
    counts = (reduce(DataFrame.unionByName, parts)
              .groupBy("user_id")
              .pivot("kind", ["tickets", "payments", "shifts", "audit_rows"])
              .agg(F.sum("count")))
    users = t["users"].select(F.col("id").alias("user_id"))
    kinds = ["tickets", "payments", "shifts", "audit_rows"]
    out = users.join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds])
    return out.withColumn("total", sum(F.col(k) for k in kinds))


DAILY_REPORT_SQL = """
SELECT CAST(t.check_in_time AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(count(*) FILTER (WHERE t.payment_status = 'paid') AS BIGINT) AS paid_tickets,
       CAST(count(*) FILTER (WHERE t.payment_status = 'pending') AS BIGINT) AS pending_tickets,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_revenue
FROM parking_tickets t LEFT JOIN payments p ON p.ticket_id = t.id
WHERE CAST(t.check_in_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY 1
"""

MONTHLY_REPORT_SQL = """
SELECT strftime(t.check_in_time, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(count(*) FILTER (WHERE t.payment_status = 'paid') AS BIGINT) AS paid_tickets,
       CAST(count(*) FILTER (WHERE t.payment_status = 'pending') AS BIGINT) AS pending_tickets,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_revenue
FROM parking_tickets t LEFT JOIN payments p ON p.ticket_id = t.id
WHERE CAST(t.check_in_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY 1
"""

CASHIER_REPORT_SQL = """
SELECT u.id AS cashier_id, u.full_name AS cashier_name,
       CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_collected,
       CAST(count(DISTINCT CAST(t.check_in_time AS DATE)) AS BIGINT) AS working_days
FROM users u JOIN parking_tickets t ON t.cashier_id = u.id
LEFT JOIN payments p ON p.ticket_id = t.id
WHERE u.role = 'cashier'
  AND CAST(t.check_in_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY u.id, u.full_name
"""

DAILY_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(sum(CASE WHEN t.payment_status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid_tickets,
       CAST(sum(CASE WHEN t.payment_status = 'pending' THEN 1 ELSE 0 END) AS BIGINT)
         AS pending_tickets,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(count(DISTINCT t.cashier_id) AS BIGINT) AS active_cashiers
FROM parking_tickets t LEFT JOIN payments p ON p.ticket_id = t.id
WHERE CAST(t.check_in_time AS DATE) = DATE '{day}'
"""

DASHBOARD_STATS_SQL = """
SELECT (SELECT CAST(count(*) FILTER (WHERE status = 'vacant') AS BIGINT) FROM parking_slots)
         AS vacant_slots,
       (SELECT CAST(count(*) FILTER (WHERE status = 'occupied') AS BIGINT) FROM parking_slots)
         AS occupied_slots,
       (SELECT CAST(count(*) FILTER (WHERE status = 'reserved') AS BIGINT) FROM parking_slots)
         AS reserved_slots,
       (SELECT CAST(count(*) FILTER (WHERE status = 'out_of_service') AS BIGINT)
          FROM parking_slots) AS out_of_service_slots,
       (SELECT CAST(count(*) AS BIGINT) FROM parking_tickets
          WHERE CAST(check_in_time AS DATE) = DATE '{day}') AS today_tickets,
       (SELECT CAST(count(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) FROM parking_tickets
          WHERE CAST(check_in_time AS DATE) = DATE '{day}') AS today_paid,
       (SELECT CAST(count(*) FILTER (WHERE payment_status = 'pending') AS BIGINT)
          FROM parking_tickets WHERE CAST(check_in_time AS DATE) = DATE '{day}') AS today_pending,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM payments
          WHERE CAST(payment_date AS DATE) = DATE '{day}'
            AND ticket_id IN (SELECT id FROM parking_tickets)) AS today_revenue
"""

REVENUE_BY_PAYMENT_DAY_SQL = """
SELECT CAST(payment_date AS DATE) AS payment_date,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM payments WHERE ticket_id IN (SELECT id FROM parking_tickets)
GROUP BY 1
"""

CASHIER_DASHBOARD_SQL = """
SELECT u.id AS cashier_id,
       (SELECT CAST(count(*) AS BIGINT) FROM parking_slots
          WHERE status = 'vacant' AND slot_type IS NOT NULL) AS vacant_slots,
       (SELECT CAST(count(*) AS BIGINT) FROM parking_slots WHERE status = 'occupied')
         AS occupied_slots,
       CAST(least((SELECT count(*) FROM parking_tickets t WHERE t.cashier_id = u.id), 10)
            AS BIGINT) AS today_tickets,
       (SELECT CAST(count(*) AS BIGINT) FROM parking_tickets WHERE payment_status = 'pending')
         AS today_pending
FROM users u WHERE u.role = 'cashier'
"""

RATE_CARD_SQL = """
SELECT DISTINCT slot_type, hourly_rate, daily_rate FROM parking_slots
"""

CASHIER_COLLECTIONS_SQL = """
SELECT CAST(p.payment_date AS DATE) AS payment_date, t.cashier_id,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_collected
FROM payments p JOIN parking_tickets t ON t.id = p.ticket_id
GROUP BY 1, 2
"""

USER_REFERENCE_COUNTS_SQL = """
SELECT u.id AS user_id,
       CAST((SELECT count(*) FROM parking_tickets x WHERE x.cashier_id = u.id) AS BIGINT) AS tickets,
       CAST((SELECT count(*) FROM payments x WHERE x.cashier_id = u.id) AS BIGINT) AS payments,
       CAST((SELECT count(*) FROM shifts x WHERE x.cashier_id = u.id) AS BIGINT) AS shifts,
       CAST((SELECT count(*) FROM audit_logs x WHERE x.user_id = u.id) AS BIGINT) AS audit_rows,
       CAST((SELECT count(*) FROM parking_tickets x WHERE x.cashier_id = u.id)
          + (SELECT count(*) FROM payments x WHERE x.cashier_id = u.id)
          + (SELECT count(*) FROM shifts x WHERE x.cashier_id = u.id)
          + (SELECT count(*) FROM audit_logs x WHERE x.user_id = u.id) AS BIGINT) AS total
FROM users u
"""

"""Ready-to-run jobs: each takes a session and the folder holding the tables.

A job loads only the tables it needs, sets the session to UTC and runs an
operator with the parameters of a standard run (report ranges, the moment
quotes are priced at, search terms). Callers with other parameters use the
operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import (analytics, audit, billing, documents, quality, reports, search,
                               shifts, views)
from lotwise.session import use_utc
from lotwise.sources.schemas import TABLES
from lotwise.sources.tables import load_report, load_tables, read_api_requests

# Parameters of the standard runs.
REPORT_START, REPORT_END = "2024-01-01", "2024-03-31"
MONTHLY_START, MONTHLY_END = "2024-01-15", "2024-03-10"
SUMMARY_DAY = "2024-03-15"
TODAY = "2024-03-31"
END_OF_DAY = "2024-03-31 23:59:59"
CLOSE_OF_HISTORY = "2024-04-01 00:00:00"
AUDIT_START, AUDIT_END = "2024-02-01", "2024-03-31"
EXPORT_START, EXPORT_END = "2024-02-01", "2024-02-29"
RECOVERY_USER = 2
PERIOD_START, PERIOD_END = "2024-01-01", "2024-04-01"
RETENTION_DAYS = 90
VEHICLE_TERMS = ["ab", "AB-1", "c_1", "555", "é", "a", "100%"]
DRIVER_TERMS = ["ka", "KA", "555", "DL1", "ñ", "x", "1_3"]
TICKET_TERMS = ["TKT1704", "abc", " ab", "99"]
WORKLIST_TERMS = ["TKT1704", "zzzz-none", ""]
ROW_TERMS = ["kasumi", "EXAMPLE.ORG", " 12 ", "ø", "%"]
AUDIT_SEARCH = {"action": "CHECK_OUT", "start": "2024-02-01", "end": "2024-02-29",
                "limit": 50, "offset": 10}
FORECAST_HISTORY = ("2024-01-01", "2024-03-17")
FORECAST_END = "2024-03-31"


def _tables(spark: SparkSession, path: str, *names: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return load_tables(spark, path, list(names))


def daily_report(spark, path):
    """Tickets, paid and pending counts and revenue per check-in day of the first quarter."""
    return reports.daily_report(_tables(spark, path, "parking_tickets", "payments"),
                                REPORT_START, REPORT_END)


def monthly_report(spark, path):
    """The same figures per check-in month, for a range that cuts the edge months."""
    return reports.monthly_report(_tables(spark, path, "parking_tickets", "payments"),
                                  MONTHLY_START, MONTHLY_END)


def cashier_report(spark, path):
    """Per cashier: tickets checked in, money collected on them and working days."""
    return reports.cashier_report(_tables(spark, path, "parking_tickets", "payments", "users"),
                                  REPORT_START, REPORT_END)


def daily_summary(spark, path):
    """One-row summary of one check-in day, with the number of active cashiers."""
    return reports.daily_summary(_tables(spark, path, "parking_tickets", "payments"),
                                 SUMMARY_DAY)


def dashboard_stats(spark, path):
    """The office dashboard on the last day: slots by status, tickets and takings."""
    t = _tables(spark, path, "parking_slots", "parking_tickets", "payments")
    return reports.dashboard_stats(t, TODAY)


def revenue_on(spark, path):
    """Revenue per payment day, counting only payments whose ticket exists."""
    return reports.revenue_on(_tables(spark, path, "payments", "parking_tickets"))


def cashier_dashboard(spark, path):
    """The figures of each cashier's home page."""
    t = _tables(spark, path, "users", "parking_slots", "parking_tickets")
    return reports.cashier_dashboard(t)


def rate_card(spark, path):
    """The distinct slot types and rates in use."""
    return reports.rate_card(_tables(spark, path, "parking_slots"))


def cashier_collections(spark, path):
    """Per payment day and check-in cashier, the money taken on that cashier's tickets."""
    return reports.cashier_collections(_tables(spark, path, "payments", "parking_tickets"))


def user_reference_counts(spark, path):
    """Per staff account, the tickets, payments, shifts and audit rows that refer to it."""
    t = _tables(spark, path, "users", "parking_tickets", "payments", "shifts", "audit_logs")
    return reports.user_reference_counts(t)


def current_shifts(spark, path):
    """Each cashier's current shift at the end of the quarter."""
    return shifts.current_shifts(_tables(spark, path, "shifts"), END_OF_DAY)


def shift_summary(spark, path):
    """For each current shift, the day's check-ins of its cashier and their takings."""
    t = _tables(spark, path, "shifts", "parking_tickets", "payments")
    return shifts.shift_summary(t, END_OF_DAY)


def shift_close_preview(spark, path):
    """The closing page's figures for each current shift."""
    t = _tables(spark, path, "shifts", "parking_tickets", "payments")
    return shifts.shift_close_preview(t, END_OF_DAY)


def reconcile_shifts(spark, path):
    """Both variances of every closed shift: as stored and as the closing page shows."""
    t = _tables(spark, path, "shifts", "payments", "parking_tickets")
    return shifts.reconcile_shifts(t)


def list_slots(spark, path):
    """Every slot for the slot administration page."""
    return views.list_slots(_tables(spark, path, "parking_slots"))


def available_slots(spark, path):
    """Slots offered for check-in."""
    return views.available_slots(_tables(spark, path, "parking_slots"))


def list_users(spark, path):
    """Staff accounts that may log in, newest first."""
    return views.list_users(_tables(spark, path, "users"), active_only=True)


def lookup_by_keys(spark, path):
    """The vehicles named by any ticket, each once."""
    t = _tables(spark, path, "vehicles", "parking_tickets")
    keys = t["parking_tickets"].selectExpr("vehicle_id AS id")
    return views.lookup(t["vehicles"], keys)


def ticket_details(spark, path):
    """Every ticket with its slot, vehicle and driver."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers")
    return views.ticket_detail_rows(t)


def recent_tickets(spark, path):
    """Each cashier's ten latest check-ins."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles")
    return views.recent_tickets(t, 10)


def pending_payments(spark, path):
    """All pending tickets, oldest first."""
    return views.pending_payments(_tables(spark, path, "parking_tickets", "parking_slots"))


def pending_checkouts(spark, path):
    """Pending tickets with the amount due at the close of the quarter."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers")
    return views.pending_checkouts(t, CLOSE_OF_HISTORY)


def receipt_rows(spark, path):
    """One receipt record per paid ticket that has a payment."""
    t = _tables(spark, path, "parking_tickets", "payments", "parking_slots", "vehicles",
                "drivers", "users")
    return views.receipt_rows(t)


def paid_without_payment(spark, path):
    """Tickets marked paid with no payment record."""
    return views.paid_without_payment(_tables(spark, path, "parking_tickets", "payments"))


def quote_tickets(spark, path):
    """Every stay priced up to the close of the quarter."""
    return billing.quote_tickets(_tables(spark, path, "parking_tickets", "parking_slots"),
                                 CLOSE_OF_HISTORY)


def recover_payments(spark, path):
    """Recovery payments for paid tickets without one, appended to a new payments table."""
    from lotwise.session import new_run_dir
    t = _tables(spark, path, "parking_tickets", "payments", "parking_slots")
    recovered = billing.recover_payments(t, CLOSE_OF_HISTORY, RECOVERY_USER)
    payments = t["payments"].unionByName(billing.as_payment_rows(recovered, CLOSE_OF_HISTORY))
    payments.write.parquet(new_run_dir(spark, "payments") + "/payments.parquet")
    return recovered


def payment_mismatches(spark, path):
    """Tickets whose payments do not add up to the stored amount."""
    return billing.payment_mismatches(_tables(spark, path, "parking_tickets", "payments"))


def search_vehicles(spark, path):
    """Vehicle search for a set of terms typed at the desk."""
    return search.search_vehicles(_tables(spark, path, "vehicles"), VEHICLE_TERMS)


def search_drivers(spark, path):
    """Driver search for a set of terms."""
    return search.search_drivers(_tables(spark, path, "drivers"), DRIVER_TERMS)


def search_tickets(spark, path):
    """Ticket search by number or plate, with the amount due."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers")
    return search.search_tickets(t, TICKET_TERMS, CLOSE_OF_HISTORY)


def checkout_worklist(spark, path):
    """The check-out page's list for each search term."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers")
    return search.checkout_worklist(t, WORKLIST_TERMS, CLOSE_OF_HISTORY)


def search_rows(spark, path):
    """Literal, case-insensitive search across every vehicle column."""
    return search.search_rows(_tables(spark, path, "vehicles")["vehicles"], ROW_TERMS)


def search_audit(spark, path):
    """One page of the audit trail filtered by action and dates."""
    return search.search_audit(_tables(spark, path, "audit_logs", "users"), **AUDIT_SEARCH)


def sort_as_text(spark, path):
    """Vehicles in human language order of their plates, numbered."""
    return search.sort_as_text(_tables(spark, path, "vehicles")["vehicles"], "license_plate")


def audit_stats(spark, path):
    """One-row audit summary over a date range."""
    return audit.audit_stats(_tables(spark, path, "audit_logs"), AUDIT_START, AUDIT_END)


def user_activity(spark, path):
    """Per user, audit actions, active days and first and last action."""
    return audit.user_activity(_tables(spark, path, "audit_logs", "users"),
                               REPORT_START, REPORT_END)


def recent_activity(spark, path):
    """The twenty latest audit rows with the actor's name."""
    return audit.recent_activity(_tables(spark, path, "audit_logs", "users"), 20)


def top_actions(spark, path):
    """The ten most frequent audit actions."""
    return audit.top_actions(_tables(spark, path, "audit_logs"), 10)


def audit_field_changes(spark, path):
    """The fields each audited update changed, secrets left out."""
    return audit.audit_field_changes(_tables(spark, path, "audit_logs"))


def audit_sessions(spark, path):
    """Working sessions from each user's logins and logouts."""
    return audit.audit_sessions(_tables(spark, path, "audit_logs"))


def audit_password_exposure(spark, path):
    """Audit rows whose images hold password fields, to scrub."""
    return audit.audit_password_exposure(_tables(spark, path, "audit_logs"))


def purge_audit_logs(spark, path):
    """Audit retention: writes the kept rows and reports kept and removed counts."""
    from lotwise.session import new_run_dir
    kept, counts = audit.purge_audit(_tables(spark, path, "audit_logs"), CLOSE_OF_HISTORY,
                                     RETENTION_DAYS)
    kept.write.parquet(new_run_dir(spark, "audit") + "/audit_logs.parquet")
    return counts


def apply_defaults(spark, path):
    """Slots with absent values filled by the schema defaults."""
    return quality.apply_defaults(_tables(spark, path, "parking_slots")["parking_slots"],
                                  CLOSE_OF_HISTORY)


def constraint_violations(spark, path):
    """Every breach of the schema's not-null, allowed-value, key and unique rules."""
    return quality.constraint_violations(_tables(spark, path))


def orphan_rows(spark, path):
    """Rows whose foreign keys point to no row."""
    return quality.orphan_rows(_tables(spark, path))


def validate_records(spark, path):
    """Driver records checked for a name and well-formed email and phone."""
    d = _tables(spark, path, "drivers")["drivers"]
    return quality.validate_records(d, ["full_name"], email="email", phone="phone")


def plate_variants(spark, path):
    """Vehicles whose plates differ only in case, spaces or hyphens."""
    return quality.plate_variants(_tables(spark, path, "vehicles"))


def driver_identities(spark, path):
    """Driver rows grouped into persons linked by phone, id number or licence."""
    return quality.driver_identities(spark, _tables(spark, path, "drivers"))


def overlapping_stays(spark, path):
    """Pairs of completed stays that overlap on one slot."""
    return quality.overlapping_stays(_tables(spark, path, "parking_tickets"))


def load_parking_tables(spark, path):
    """Typed load: writes a snapshot, quarantines rows, reports counts."""
    from lotwise.session import new_run_dir
    from lotwise.sources.tables import write_snapshot
    t = _tables(spark, path)
    write_snapshot(t, new_run_dir(spark, "typed"))
    return load_report(t)


def hourly_occupancy(spark, path):
    """Occupied slot-hours per clock hour and slot type."""
    t = _tables(spark, path, "parking_tickets", "parking_slots")
    return analytics.hourly_occupancy(t, PERIOD_START, PERIOD_END)


def slot_utilization(spark, path):
    """Per slot: stays, occupied hours, share of the quarter and revenue."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "payments")
    return analytics.slot_utilization(t, PERIOD_START, PERIOD_END)


def repeat_visits(spark, path):
    """Per vehicle: visits, first and last visit, days and money paid."""
    return analytics.repeat_visits(_tables(spark, path, "parking_tickets", "payments"))


def stay_duration_quantiles(spark, path):
    """Median, 90th and 99th percentile of stay length per slot type."""
    t = _tables(spark, path, "parking_tickets", "parking_slots")
    return analytics.stay_duration_quantiles(t)


def approx_daily_vehicles(spark, path):
    """Distinct vehicles per day, estimated with a sketch."""
    return analytics.approx_daily_vehicles(_tables(spark, path, "parking_tickets"))


def heavy_hitter_ips(spark, path):
    """Client addresses sending at least 1% of API requests."""
    use_utc(spark)
    return analytics.heavy_hitter_ips(read_api_requests(spark, path))


def rate_limit_breaches(spark, path):
    """Addresses over 100 API requests in a 15-minute window."""
    use_utc(spark)
    return analytics.rate_limit_breaches(read_api_requests(spark, path))


def forecast_daily_tickets(spark, path):
    """Daily check-ins forecast for the last two weeks of March."""
    return analytics.forecast_daily_tickets(_tables(spark, path, "parking_tickets"),
                                            *FORECAST_HISTORY, FORECAST_END)


def format_report(spark, path):
    """Tickets as export-ready display text."""
    return documents.format_ticket_report(_tables(spark, path, "parking_tickets"))


def print_ticket_slips(spark, path):
    """One entry slip per pending ticket, also written as text files."""
    from pyspark.sql import functions as F

    from lotwise.session import new_run_dir
    from lotwise.sources.sinks import write_text_files
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers")
    run = new_run_dir(spark, "slips")
    documents.print_ticket_slips(t, CLOSE_OF_HISTORY).write.parquet(f"{run}/slips.parquet")
    slips = spark.read.parquet(f"{run}/slips.parquet")
    named = slips.withColumn("file_name", F.concat(F.lit("Slip_"), F.col("ticket_id")
                                                   .cast("string"), F.lit(".txt")))
    write_text_files(named, "file_name", "slip_text", f"{run}/files") \
        .write.format("noop").mode("overwrite").save()
    return slips


def issue_receipts(spark, path):
    """Recovery payments, then one receipt per paid ticket, also written as text files."""
    t = _tables(spark, path, "parking_tickets", "payments", "parking_slots", "vehicles",
                "drivers", "users")
    from pyspark.sql import functions as F

    from lotwise.session import new_run_dir
    from lotwise.sources.sinks import write_text_files
    receipts, payments = documents.issue_receipts(t, CLOSE_OF_HISTORY, RECOVERY_USER)
    run = new_run_dir(spark, "receipts")
    payments.write.parquet(f"{run}/payments.parquet")
    receipts.write.parquet(f"{run}/receipts.parquet")
    receipts = spark.read.parquet(f"{run}/receipts.parquet")
    # Receipt numbers can repeat or be missing, so stored names lead with the ticket id.
    stored = receipts.withColumn("path", F.concat(
        F.lit("ticket-"), F.col("ticket_id").cast("string"), F.lit("_"),
        F.coalesce("file_name", F.lit("Receipt.txt"))))
    write_text_files(stored, "path", "receipt_text", f"{run}/receipts") \
        .write.format("noop").mode("overwrite").save()
    return receipts


# Bulk changes from the command log. Each returns its per-command result; the
# changed tables are written by the batch job in lotwise.plans.batch.

def _written(spark, change, label):
    """Write a change's tables, audit rows and rejects to a fresh folder; return its result."""
    from lotwise.session import new_run_dir
    run = new_run_dir(spark, label)
    for name, df in change.tables.items():
        df.write.parquet(f"{run}/{name}.parquet")
    if change.audit is not None:
        change.audit.write.parquet(f"{run}/audit_rows.parquet")
    if change.rejects is not None:
        change.rejects.write.parquet(f"{run}/rejects.parquet")
    return change.result


def _appended(spark, t, name, rows):
    """Write table ``name`` with ``rows`` appended to a fresh folder; return the new rows."""
    from lotwise.changes.common import ChangeSet
    table = t[name].unionByName(rows, allowMissingColumns=True)
    return _written(spark, ChangeSet(rows, {name: table}), f"append_{name}")


def _with_log(spark, path, *names):
    from lotwise.sources.tables import read_command_log
    t = _tables(spark, path, *names)
    return t, read_command_log(spark, path)


def add_users(spark, path):
    """Staff accounts created from the command log."""
    from lotwise.changes import users
    change = users.add_users(*_with_log(spark, path, "users"))
    return _written(spark, change, "add_users")


def update_users(spark, path):
    """Staff account edits from the command log."""
    from lotwise.changes import users
    change = users.update_users(*_with_log(spark, path, "users"))
    return _written(spark, change, "update_users")


def delete_users(spark, path):
    """Staff account deletions from the command log, with forced removal of their records."""
    from lotwise.changes import users
    t, log = _with_log(spark, path, "users", "parking_tickets", "payments", "shifts",
                       "audit_logs")
    return _written(spark, users.delete_users(t, log), "delete_users")


def add_slots(spark, path):
    """Slots added from the command log."""
    from lotwise.changes import slots
    change = slots.add_slots(*_with_log(spark, path, "parking_slots"))
    return _written(spark, change, "add_slots")


def update_slots(spark, path):
    """Slot edits from the command log."""
    from lotwise.changes import slots
    change = slots.update_slots(*_with_log(spark, path, "parking_slots"))
    return _written(spark, change, "update_slots")


def set_slot_status(spark, path):
    """Slot status overrides from the command log."""
    from lotwise.changes import slots
    change = slots.set_slot_status(*_with_log(spark, path, "parking_slots"))
    return _written(spark, change, "set_slot_status")


def provision_slot_layout(spark, path):
    """The default layout, created only for an empty slot table."""
    from lotwise.changes import slots
    t = _tables(spark, path, "parking_slots")
    new = slots.provision_slot_layout(spark, t["parking_slots"])
    _appended(spark, t, "parking_slots", slots.numbered_slots(new, CLOSE_OF_HISTORY))
    return new


def open_shifts(spark, path):
    """Shifts opened from the command log."""
    from lotwise.changes import shifts as shift_changes
    change = shift_changes.open_shifts(*_with_log(spark, path, "shifts"))
    return _written(spark, change, "open_shifts")


def close_shifts(spark, path):
    """Shifts closed from the command log, with takings and variance."""
    from lotwise.changes import shifts as shift_changes
    t, log = _with_log(spark, path, "shifts", "payments", "parking_tickets")
    return _written(spark, shift_changes.close_shifts(t, log), "close_shifts")


def apply_check_ins(spark, path):
    """Check-ins from the command log: tickets, vehicles, drivers, slots and audit rows."""
    from lotwise.changes import stays
    t, log = _with_log(spark, path, "parking_slots", "vehicles", "parking_tickets", "drivers")
    return _written(spark, stays.check_in(t, log), "check_ins")


def apply_check_outs(spark, path):
    """Check-outs from the command log: priced exits, payments, freed slots and audit rows."""
    from lotwise.changes import stays
    t, log = _with_log(spark, path, "parking_tickets", "parking_slots", "payments")
    return _written(spark, stays.check_out(t, log), "check_outs")


def upsert_vehicles(spark, path):
    """The vehicles table after every check-in body's plate is upserted."""
    from lotwise.changes import stays
    from lotwise.changes.common import ChangeSet
    vehicles = stays.upsert_vehicles(*_with_log(spark, path, "vehicles"))
    return _written(spark, ChangeSet(vehicles, {"vehicles": vehicles}), "upsert_vehicles")


def append_drivers(spark, path):
    """One new driver row per check-in command, appended to the drivers table."""
    from lotwise.changes import stays
    t, log = _with_log(spark, path, "drivers")
    return _appended(spark, t, "drivers", stays.append_drivers(t, log))


def append_audit_entries(spark, path):
    """The audit rows the command log adds, passwords removed, appended to the audit trail."""
    from lotwise.changes import audit as audit_changes
    t, log = _with_log(spark, path, "audit_logs")
    return _appended(spark, t, "audit_logs", audit_changes.append_audit_entries(log))


def replay_slot_commands(spark, path):
    """Check-ins, check-outs and status overrides replayed in time order."""
    from lotwise.changes.common import ChangeSet, rejects_of
    from lotwise.changes.replay import SLOT_KINDS
    from lotwise.plans.batch import apply_slot_replay
    from lotwise.sources.commands import commands
    names = ["parking_slots", "parking_tickets", "payments", "vehicles", "drivers"]
    t, log = _with_log(spark, path, *names)
    tables, result, audit_rows = apply_slot_replay(t, log)
    rejects = rejects_of(result, commands(log, SLOT_KINDS))
    out = result.select("command_id", "kind", "slot_id", "accepted", "slot_status_after")
    return _written(spark, ChangeSet(out, tables, audit_rows, rejects), "replay")


def ingest_command_log(spark, path):
    """The command log merged to one typed record per command, written per kind."""
    from lotwise.session import new_run_dir
    from lotwise.sources import commands as command_source
    _, log = _with_log(spark, path)
    run = new_run_dir(spark, "commands")
    ingested = command_source.ingest(log)
    ingested.write.parquet(f"{run}/ingested")
    ingested = spark.read.schema(ingested.schema).parquet(f"{run}/ingested")
    command_source.write_ingested(ingested, run)
    return ingested.select(
        "command_id", "kind", "ts", "actor_id", "first_received_at", "deliveries", "late",
        "body_ok", "fields")


# Streams, replayed from the stored logs in arrival order.

def stream_slot_commands(spark, path):
    """The slot replay run as a stream over the command log in arrival order."""
    from lotwise.streaming import slots as slot_stream
    t, log = _with_log(spark, path, "parking_slots", "parking_tickets")
    state = slot_stream.stream_slot_commands(spark, log, t["parking_slots"],
                                             t["parking_tickets"])
    return state.results().select("command_id", "kind", "slot_id", "accepted",
                                  "slot_status_after")


def live_dashboard(spark, path):
    """Dashboard figures kept current from the streaming replay."""
    from lotwise.streaming import slots as slot_stream
    t, log = _with_log(spark, path, "parking_slots", "parking_tickets", "payments")
    state = slot_stream.stream_slot_commands(spark, log, t["parking_slots"],
                                             t["parking_tickets"])
    return slot_stream.live_dashboard(spark, state, t["parking_slots"], t["parking_tickets"],
                                      t["payments"])


def stream_rate_limit_breaches(spark, path):
    """Rate-limit breaches counted as a stream."""
    from lotwise.streaming import counts
    use_utc(spark)
    return counts.stream_rate_limit_breaches(spark, read_api_requests(spark, path))


def stream_audit_counts(spark, path):
    """Audit actions per day and action counted as a stream."""
    from lotwise.streaming import counts
    return counts.stream_audit_counts(spark, _tables(spark, path, "audit_logs")["audit_logs"])


def predict_stay_hours(spark, path):
    """Predicted stay length for every ticket still open."""
    t = _tables(spark, path, "parking_tickets", "parking_slots")
    return analytics.predict_stay_hours(t)


# Exports, written to a fresh folder under the shared checkpoint folder.

def export_report_csv(spark, path):
    """The daily, monthly and cashier reports written as CSV files."""
    from lotwise.session import new_run_dir
    from lotwise.sources import sinks
    t = _tables(spark, path, "parking_tickets", "payments", "users")
    return sinks.export_reports(t, REPORT_START, REPORT_END, new_run_dir(spark, "reports"))


def export_table_csv(spark, path):
    """Every table written as fully quoted CSV."""
    from lotwise.session import new_run_dir
    from lotwise.sources import sinks
    return sinks.export_tables(_tables(spark, path), new_run_dir(spark, "tables"))


def _json_export(spark, df):
    from lotwise.session import new_run_dir
    from lotwise.sources import sinks
    out = new_run_dir(spark, "json") + "/export"
    sinks.write_json_lines(df, out)
    return spark.read.schema(df.schema).json(out)


def export_tickets_json(spark, path):
    """February's tickets exported as JSON lines."""
    t = _tables(spark, path, "parking_tickets", "parking_slots", "vehicles", "drivers", "users")
    return _json_export(spark, views.export_tickets(t, EXPORT_START, EXPORT_END))


def export_payments_json(spark, path):
    """February's payments exported as JSON lines."""
    t = _tables(spark, path, "payments", "parking_tickets", "parking_slots", "vehicles",
                "drivers", "users")
    return _json_export(spark, views.export_payments(t, EXPORT_START, EXPORT_END))


# The first day of the command log, applied as one batch.
COMMAND_DAY = "2024-04-01"


def apply_command_batch(spark, path):
    """The first day of the command log applied to all tables as a new snapshot."""
    from lotwise.plans import batch
    from lotwise.session import new_run_dir
    t, log = _with_log(spark, path, *TABLES)
    return batch.apply_command_batch(spark, t, log, COMMAND_DAY, new_run_dir(spark, "snapshot"))


# Further operational queries.

def overnight_shifts(spark, path):
    """Shifts left open after their own date."""
    t = _tables(spark, path, "shifts", "payments", "parking_tickets")
    return shifts.overnight_shifts(t, END_OF_DAY)


def cashier_variance_trend(spark, path):
    """Weekly closed shifts, variance and short closes per cashier."""
    return shifts.cashier_variance_trend(_tables(spark, path, "shifts"))


def slot_turnover(spark, path):
    """Per slot and day: stays, mean stay, occupied and idle hours."""
    t = _tables(spark, path, "parking_tickets", "parking_slots")
    return analytics.slot_turnover(t, PERIOD_START, PERIOD_END)


def receipt_gaps(spark, path):
    """Paid tickets whose first payment is dated outside their time on the slot."""
    return billing.receipt_gaps(_tables(spark, path, "parking_tickets", "payments"))


def slot_board(spark, path):
    """Every slot with the vehicle on it, and whether its status agrees with its tickets."""
    t = _tables(spark, path, "parking_slots", "parking_tickets", "vehicles")
    return views.slot_board(t, CLOSE_OF_HISTORY)


def compare_tariffs(spark, path):
    """Revenue per month and slot type by the hour, and with the daily rate as a cap."""
    return analytics.compare_tariffs(_tables(spark, path, "parking_tickets", "parking_slots"))


def repair_imported_tables(spark, path):
    """Every value repaired or refused in imported slots, tickets, payments and shifts."""
    from lotwise.operators.repair import repair_tables
    from lotwise.session import new_run_dir
    t = _tables(spark, path, "parking_slots", "parking_tickets", "payments", "shifts")
    return repair_tables(t, CLOSE_OF_HISTORY, new_run_dir(spark, "repair"))


def merge_duplicate_vehicles(spark, path):
    """One row per real vehicle, whatever spellings its plate was recorded under."""
    from lotwise.changes import vehicles
    from lotwise.session import new_run_dir
    t = _tables(spark, path, "vehicles", "parking_tickets")
    return vehicles.merge_duplicate_vehicles(t["vehicles"], t["parking_tickets"],
                                             new_run_dir(spark, "vehicles"))


def scrub_audit_secrets(spark, path):
    """The audit trail without the passwords that its JSON images carry."""
    from lotwise.session import new_run_dir
    logs = audit.scrub_audit(_tables(spark, path, "audit_logs")["audit_logs"])
    out = new_run_dir(spark, "scrubbed") + "/audit_logs.parquet"
    logs.write.parquet(out)
    return spark.read.schema(logs.schema).parquet(out)

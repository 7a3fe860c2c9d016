"""Declared schemas of the car-park tables, their required columns and allowed values."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S = T.StringType()
L = T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("id", L), ("username", S), ("full_name", S), ("role", S), ("email", S),
                     ("phone", S), ("is_active", T.BooleanType()), ("created_at", TS),
                     ("updated_at", TS)),
    "parking_slots": _schema(("id", L), ("slot_number", S), ("slot_name", S), ("status", S),
                             ("slot_type", S), ("hourly_rate", MONEY), ("daily_rate", MONEY),
                             ("created_at", TS), ("updated_at", TS)),
    "vehicles": _schema(("id", L), ("license_plate", S), ("make", S), ("model", S), ("color", S),
                        ("year", T.IntegerType()), ("owner_name", S), ("owner_phone", S),
                        ("owner_email", S), ("created_at", TS), ("updated_at", TS)),
    "drivers": _schema(("id", L), ("full_name", S), ("phone", S), ("email", S), ("id_number", S),
                       ("license_number", S), ("address", S), ("created_at", TS),
                       ("updated_at", TS)),
    "parking_tickets": _schema(("id", L), ("ticket_number", S), ("slot_id", L), ("vehicle_id", L),
                               ("driver_id", L), ("cashier_id", L), ("check_in_time", TS),
                               ("check_out_time", TS), ("duration_hours", T.DoubleType()),
                               ("total_amount", MONEY), ("payment_status", S),
                               ("payment_method", S), ("notes", S), ("created_at", TS),
                               ("updated_at", TS)),
    "payments": _schema(("id", L), ("ticket_id", L), ("amount", MONEY), ("payment_method", S),
                        ("reference_number", S), ("cashier_id", L), ("payment_date", TS),
                        ("receipt_number", S), ("notes", S), ("created_at", TS)),
    "shifts": _schema(("id", L), ("cashier_id", L), ("shift_date", T.DateType()),
                      ("open_time", TS), ("close_time", TS), ("opening_amount", MONEY),
                      ("closing_amount", MONEY), ("total_collected", MONEY), ("variance", MONEY),
                      ("status", S), ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "audit_logs": _schema(("id", L), ("user_id", L), ("action", S), ("table_name", S),
                          ("record_id", L), ("old_values", S), ("new_values", S),
                          ("ip_address", S), ("user_agent", S), ("created_at", TS)),
}

# The eight operational tables, in the order they are loaded and reported.
TABLES = list(SCHEMAS)

COMMAND_LOG = _schema(("command_id", L), ("ts", TS), ("received_at", TS), ("actor_id", L),
                      ("kind", S), ("body", S), ("ip_address", S), ("user_agent", S))

API_REQUESTS = _schema(("ts", TS), ("ip_address", S), ("method", S), ("path", S),
                       ("status_code", T.IntegerType()), ("user_id", L), ("user_agent", S),
                       ("duration_ms", T.DoubleType()))

# Columns declared NOT NULL besides the primary key and created_at.
REQUIRED: dict[str, list[str]] = {
    "users": ["username", "full_name", "role"],
    "parking_slots": ["slot_number"],
    "vehicles": ["license_plate"],
    "drivers": ["full_name"],
    "parking_tickets": ["ticket_number", "slot_id", "vehicle_id", "driver_id", "cashier_id",
                        "check_in_time"],
    "payments": ["ticket_id", "amount", "payment_method", "cashier_id"],
    "shifts": ["cashier_id", "shift_date", "open_time"],
    "audit_logs": ["action"],
}

# Allowed values of the enumerated columns, as the schema declares them.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("users", "role"): ["admin", "cashier"],
    ("parking_slots", "status"): ["vacant", "occupied", "reserved", "out_of_service"],
    ("parking_slots", "slot_type"): ["standard", "disabled", "vip"],
    ("parking_tickets", "payment_status"): ["pending", "paid", "cancelled"],
    ("parking_tickets", "payment_method"): ["cash", "mfs", "card"],
    ("payments", "payment_method"): ["cash", "mfs", "card"],
    ("shifts", "status"): ["open", "closed"],
}

# Columns whose non-null values must be unique.
UNIQUE: dict[str, list[str]] = {
    "users": ["username"],
    "parking_slots": ["slot_number"],
    "vehicles": ["license_plate"],
    "parking_tickets": ["ticket_number"],
    "payments": ["receipt_number"],
}

# Foreign keys: (table, column, referenced table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("parking_tickets", "slot_id", "parking_slots"),
    ("parking_tickets", "vehicle_id", "vehicles"),
    ("parking_tickets", "driver_id", "drivers"),
    ("parking_tickets", "cashier_id", "users"),
    ("payments", "ticket_id", "parking_tickets"),
    ("payments", "cashier_id", "users"),
    ("shifts", "cashier_id", "users"),
    ("audit_logs", "user_id", "users"),
]

# Schema defaults used when a value is absent.
SLOT_DEFAULTS = {"status": "vacant", "slot_type": "standard", "hourly_rate": "5.00",
                 "daily_rate": "50.00"}
DEFAULTS: dict[str, dict[str, str]] = {
    "parking_slots": SLOT_DEFAULTS,
    "parking_tickets": {"payment_status": "pending", "payment_method": "cash"},
    "payments": {},
    "shifts": {"status": "open", "opening_amount": "0.00", "closing_amount": "0.00",
               "total_collected": "0.00", "variance": "0.00"},
}
PAYMENT_METHODS = ["cash", "card", "mfs"]
SLOT_STATUSES = ENUMS[("parking_slots", "status")]
SLOT_TYPES = ENUMS[("parking_slots", "slot_type")]
ROLES = ENUMS[("users", "role")]

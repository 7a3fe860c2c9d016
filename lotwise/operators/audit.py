"""Analysis of the audit trail: summaries, activity, sessions, field-level changes,
exposed secrets and retention."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.billing import ntz
from lotwise.functions.dates import on_days
from lotwise.functions.json import (is_json_object, number_texts, parse_object, secret_keys,
                                    with_number_texts)
from lotwise.functions.secrets import without_secrets

Tables = dict[str, DataFrame]


def audit_stats(t: Tables, start, end) -> DataFrame:
    a = t["audit_logs"].where(on_days("created_at", start, end))
    return a.agg(F.count(F.lit(1)).alias("total_actions"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_distinct("action").alias("unique_actions"),
                 F.count_distinct("table_name").alias("unique_tables"))


def user_activity(t: Tables, start, end) -> DataFrame:
    """Per known user with audit rows in range: counts, active days, first and last action."""
    a = t["audit_logs"].where(on_days("created_at", start, end) & F.col("user_id").isNotNull())
    per = (a.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("action_count"),
                 F.count_distinct(F.to_date("created_at")).alias("active_days"),
                 F.min("created_at").alias("first_action"),
                 F.max("created_at").alias("last_action")))
    users = t["users"].select(F.col("id").alias("user_id"), "username", "full_name")
    return (per.join(users, "user_id")
               .select("user_id", "username", "full_name", "action_count", "active_days",
                       "first_action", "last_action")
               .orderBy(F.desc("action_count"), "user_id"))


def recent_activity(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` latest audit rows (a top-k per task, then merged) with the actor's name."""
    top = t["audit_logs"].orderBy(F.desc("created_at"), F.desc("id")).limit(k)
    users = t["users"].select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"))
    return (top.join(users, "user_id", "left")
               .select("id", "action", "created_at", "user_name", "table_name", "record_id")
               .orderBy(F.desc("created_at"), F.desc("id")))


def top_actions(t: Tables, k: int = 10) -> DataFrame:
    return (t["audit_logs"].groupBy("action").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "action").limit(k))


def _json_text_map(c: str):
    """Top-level key to the value's JSON text (numbers as spelled there), for objects only."""
    typed = F.transform_values(F.from_json(F.col(c), "map<string,variant>"),
                               lambda _, v: F.to_json(v))
    return F.when(is_json_object(c), with_number_texts(typed, number_texts(c)))


def _unquote(json_text):
    """JSON text of a string without its quotes; other values unchanged."""
    return F.when(json_text.startswith('"'),
                  F.coalesce(F.get_json_object(F.concat(F.lit('{"v":'), json_text, F.lit("}")),
                                               "$.v"), json_text)).otherwise(json_text)


def audit_field_changes(t: Tables) -> DataFrame:
    """Per update, the top-level fields whose JSON value changed, secrets left out."""
    a = (t["audit_logs"]
         .select(F.col("id").alias("audit_id"), "action",
                 _json_text_map("old_values").alias("o"), _json_text_map("new_values").alias("n"))
         .where(F.col("o").isNotNull() & F.col("n").isNotNull()))
    keys = F.array_union(F.map_keys("o"), F.map_keys("n"))
    fields = a.select("audit_id", "action", "o", "n", F.explode(keys).alias("field"))
    fields = fields.where(~F.lower("field").contains("password"))
    old_v = F.col("o").getItem(F.col("field"))
    new_v = F.col("n").getItem(F.col("field"))
    return (fields.where(~old_v.eqNullSafe(new_v))
                  .select("audit_id", "action", "field", _unquote(old_v).alias("old_value"),
                          _unquote(new_v).alias("new_value")))


def audit_password_exposure(t: Tables) -> DataFrame:
    """Audit rows whose JSON images hold keys naming a password."""
    a = t["audit_logs"].select(F.col("id").alias("audit_id"), "action",
                               F.coalesce(secret_keys(parse_object("old_values")),
                                          F.array().cast("array<string>")).alias("ko"),
                               F.coalesce(secret_keys(parse_object("new_values")),
                                          F.array().cast("array<string>")).alias("kn"))
    return (a.where((F.size("ko") > 0) | (F.size("kn") > 0))
             .select("audit_id", "action",
                     F.array_sort(F.array_distinct(F.concat("ko", "kn"))).alias("keys"),
                     (F.size("ko") > 0).alias("in_old"), (F.size("kn") > 0).alias("in_new")))


def audit_sessions(t: Tables) -> DataFrame:
    """Pair each login with the user's next event when that is a logout.

    Between one login and the next only logouts can occur, so the first
    logout before the next login is simply the next event. The window is
    keyed by user and day, so a busy account is spread over its days; the
    next event of a day's last row comes from the first row of the user's
    next active day, found on a table with one row per user and day.
    """
    ev = (t["audit_logs"].where(F.col("action").isin("LOGIN", "LOGOUT")
                                & F.col("user_id").isNotNull())
          .select("id", "user_id", "action", "created_at",
                  F.to_date("created_at").alias("day")))
    in_day = Window.partitionBy("user_id", "day").orderBy("created_at", "id")
    ev = ev.select("*", F.lead("action").over(in_day).alias("next_action"),
                   F.lead("created_at").over(in_day).alias("next_at"))
    firsts = (ev.groupBy("user_id", "day")
                .agg(F.min_by(F.struct("action", "created_at"), F.struct("created_at", "id"))
                      .alias("first")))
    days = Window.partitionBy("user_id").orderBy("day")
    nxt = firsts.select("user_id", "day", F.lead("first").over(days).alias("nd"))
    joined = ev.join(nxt, ["user_id", "day"], "left")
    next_action = F.coalesce("next_action", F.col("nd.action"))
    next_at = F.when(F.col("next_action").isNotNull(), F.col("next_at")).otherwise(
        F.col("nd.created_at"))
    logins = joined.where(F.col("action") == "LOGIN").select(
        F.col("id").alias("login_id"), "user_id", F.col("created_at").alias("login_at"),
        F.when(next_action == "LOGOUT", next_at).alias("logout_at"))
    return logins.withColumn(
        "minutes", F.timestamp_diff("SECOND", "login_at", "logout_at") / F.lit(60.0))


def purge_cutoff(as_of, days: int) -> datetime.datetime:
    if isinstance(as_of, str):
        as_of = datetime.datetime.fromisoformat(as_of)
    return as_of - datetime.timedelta(days=days)


def scrub_audit(logs: DataFrame) -> DataFrame:
    """The audit trail without the passwords in its JSON images, plus ``changed``.

    Keys that contain 'password' go with their values at any depth; everything
    else stays. An image that isn't valid JSON and mentions a password becomes
    null, since what it holds can't be told. Running it again changes nothing.
    """
    images = ["old_values", "new_values"]
    scrubbed = logs.select("*", *[without_secrets(c).alias(f"_{c}") for c in images])
    changed = [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in images]
    return scrubbed.select(*[F.col(f"_{c}").alias(c) if c in images else c for c in logs.columns],
                           (changed[0] | changed[1]).alias("changed"))


def purge_audit(t: Tables, as_of, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Rows kept after dropping those strictly older than ``as_of - days``, and the counts."""
    cutoff = ntz(purge_cutoff(as_of, days))
    a = t["audit_logs"]
    kept = a.where(~(F.col("created_at") < cutoff) | F.col("created_at").isNull())
    counts = a.agg(F.count_if(~(F.col("created_at") < cutoff) | F.col("created_at").isNull())
                   .alias("kept_rows"),
                   F.count_if(F.col("created_at") < cutoff).alias("removed_rows"))
    return kept, counts


AUDIT_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT action) AS BIGINT) AS unique_actions,
       CAST(count(DISTINCT table_name) AS BIGINT) AS unique_tables
FROM audit_logs WHERE CAST(created_at AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
"""

USER_ACTIVITY_SQL = """
SELECT a.user_id, u.username, u.full_name, CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(DISTINCT CAST(a.created_at AS DATE)) AS BIGINT) AS active_days,
       min(a.created_at) AS first_action, max(a.created_at) AS last_action
FROM audit_logs a JOIN users u ON u.id = a.user_id
WHERE CAST(a.created_at AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY a.user_id, u.username, u.full_name
"""

RECENT_ACTIVITY_SQL = """
SELECT a.id, a.action, a.created_at, u.full_name AS user_name, a.table_name, a.record_id
FROM (SELECT * FROM audit_logs ORDER BY created_at DESC, id DESC LIMIT {k}) a
LEFT JOIN users u ON u.id = a.user_id
"""

TOP_ACTIONS_SQL = """
SELECT action, CAST(count(*) AS BIGINT) AS count FROM audit_logs
GROUP BY action ORDER BY count DESC, action LIMIT {k}
"""

AUDIT_SESSIONS_SQL = """
WITH ev AS (
  SELECT id, user_id, action, created_at,
         lead(action) OVER (PARTITION BY user_id ORDER BY created_at, id) AS na,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) AS nt
  FROM audit_logs WHERE action IN ('LOGIN', 'LOGOUT') AND user_id IS NOT NULL)
SELECT id AS login_id, user_id, created_at AS login_at,
       CASE WHEN na = 'LOGOUT' THEN nt END AS logout_at,
       CASE WHEN na = 'LOGOUT' THEN date_diff('second', created_at, nt) / 60.0 END AS minutes
FROM ev WHERE action = 'LOGIN'
"""

PURGE_AUDIT_SQL = """
SELECT CAST(count(*) FILTER (WHERE NOT (created_at < TIMESTAMP '{cutoff}')
                             OR created_at IS NULL) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE created_at < TIMESTAMP '{cutoff}') AS BIGINT) AS removed_rows
FROM audit_logs
"""

AUDIT_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS date, action, CAST(count(*) AS BIGINT) AS actions
FROM audit_logs GROUP BY 1, 2
"""

"""Builders for small command logs used by the tests (all bodies are made up)."""

import datetime as dt
import json

from lotwise.sources.schemas import COMMAND_LOG

BASE = dt.datetime(2024, 4, 1, 8, 0, 0)


def log(spark, entries):
    """entries: (command_id, minute, actor_id, kind, body as dict or raw text[, delay minutes])."""
    rows = []
    for e in entries:
        cid, minute, actor, kind, body = e[:5]
        delay = e[5] if len(e) > 5 else 0.1
        ts = BASE + dt.timedelta(minutes=minute)
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((cid, ts, ts + dt.timedelta(minutes=delay), actor, kind, text, "10.0.0.1",
                     "test-agent"))
    return spark.createDataFrame(rows, COMMAND_LOG)

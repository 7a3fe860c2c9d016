"""Removing passwords from JSON text."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The function below travels to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s"{}\[\],:]+')


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _value_without_secrets(tokens: Iterator[str]) -> tuple[str, bool]:
    """The next value's text without secret members, and whether it had any."""
    opening = next(tokens)
    if opening not in ("{", "["):
        return opening, False
    closing, items, found = "}" if opening == "{" else "]", [], False
    for token in tokens:
        if token == closing:
            break
        if token == ",":
            continue
        if opening == "{":
            next(tokens)  # the colon
            value, inner = _value_without_secrets(tokens)
            secret = "password" in json.loads(token).lower()
            items += [] if secret else [f"{token}:{value}"]
            found |= secret or inner
        else:
            value, inner = _value_without_secrets(chain((token,), tokens))
            items.append(value)
            found |= inner
    return opening + ",".join(items) + closing, found


def scrubbed(text: str) -> str | None:
    """JSON text without the keys that contain 'password' in any case, at any depth.

    All other keys and values keep their spelling; a text without such a key is
    returned as it is. Text that isn't valid JSON gives None.
    """
    try:
        json.loads(text, parse_constant=_not_json)
        left, found = _value_without_secrets(iter(_TOKEN.findall(text)))
    except (ValueError, RecursionError):
        return None
    return left if found else text


def _scrub(images: pd.Series) -> pd.Series:
    return images.map(scrubbed, na_action="ignore")


def without_secrets(image: Column | str) -> Column:
    """A logged JSON image without its password fields; see :func:`scrubbed`.

    Only images in which a password may be named reach Python; the others stay in the JVM.
    """
    image = F.col(image) if isinstance(image, str) else image
    # A key may also be spelled with escapes.
    named = F.lower(image).contains("password") | image.contains("\\u")
    left = F.pandas_udf(_scrub, "string")(F.when(named, image))
    kept = F.when(left.isNull() & ~F.lower(image).contains("password"), image).otherwise(left)
    return F.when(named, kept).otherwise(image)

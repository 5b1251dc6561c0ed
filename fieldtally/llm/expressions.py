"""Helpers for writing algorithms as Spark expressions."""

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal. It is passed to Spark as one JSON string, which the optimizer constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, separators=(",", ":"))), schema, {"mode": "FAILFAST"}
    )


def lookup(entries: dict[str, object], value_type: str, key: Column) -> Column:
    """Look up a string key in constant time. Return its value as `value_type`, or null if the key is missing."""
    # Spark map lookups are linear scans, so hash the entries into many small maps.
    buckets = [{} for _ in range(len(entries) // 4 + 1)]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return nested_literal(buckets, f"array<map<string, {value_type}>>")[bucket][key]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    # Aggregating an empty array passes the initial value straight to `finish`. `transform` would copy the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))

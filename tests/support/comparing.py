"""Compare results regardless of row order."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples or dicts to a multiset of nested tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual, expected):
    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {extra[:3]!r:.1500}\n"
        f"{len(missing)} missing, such as {missing[:3]!r:.1500}"
    )

"""Fallback parser for JSON lines that Spark's parser rejects.

Spark also rejects some valid lines: those with duplicate keys, very deep nesting, or a very long
string or number.
"""

import json
import re
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINK = pa.struct(
    [("target", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]
)
_RECORD = pa.struct(
    [("title", pa.string()), ("text", pa.string()), ("links", pa.list_(_LINK))]
)
_PARSE_RESULT = pa.struct([("is_object", pa.bool_()), ("record", _RECORD)])

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
_RECORD_DEPTH = 3


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_int32(digits: str) -> int | None:
    return int(digits) if len(digits) < 12 and -(2**31) <= int(digits) < 2**31 else None


def _parse_shallow(text: str) -> Any:
    return json.loads(text, parse_int=_parse_int32, parse_constant=_reject_constant)


def _parse(line: str) -> Any:
    """Parse JSON of any depth.

    Containers nested deeper than the record schema are validated, then replaced with ``[]``.
    """
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _RECORD_DEPTH:
                _parse_shallow(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("unclosed bracket")
    return _parse_shallow("".join(stack[0]))


def _get_typed_field(value: Any, key: str, expected_type: type) -> Any:
    if not isinstance(value, dict) or type(value.get(key)) is not expected_type:
        raise TypeError(key)
    # Replace unpaired surrogates with a question mark to match Spark.
    return (
        value[key].encode(errors="replace").decode()
        if expected_type is str
        else value[key]
    )


def _parse_record(line: str) -> tuple[bool, tuple | None]:
    try:
        value = _parse(line)
    except ValueError:
        return False, None
    try:
        links = [
            (
                _get_typed_field(link, "target", str),
                _get_typed_field(link, "start", int),
                _get_typed_field(link, "stop", int),
            )
            for link in _get_typed_field(value, "links", list)
        ]
        return True, (
            _get_typed_field(value, "title", str),
            _get_typed_field(value, "text", str),
            links,
        )
    except TypeError:
        return isinstance(value, dict), None


def read_records(lines: pa.Array) -> pa.Array:
    """Parse each line into an ``is_object`` flag and a ``record``, which is null if invalid.

    For duplicate keys, the last value is used. A null line returns null.
    """
    return pa.array(
        [None if line is None else _parse_record(line) for line in lines.to_pylist()],
        _PARSE_RESULT,
    )

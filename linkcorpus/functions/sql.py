"""Helpers for building Spark SQL expression strings."""

from collections.abc import Callable

_SCAN_CHUNK_SIZE = 32


def literal(value: str) -> str:
    """Quote ``value`` as a string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    printable = (
        c if c.isprintable() or ord(c) > 0xFFFF else f"\\u{ord(c):04x}" for c in escaped
    )
    return f"'{''.join(printable)}'"


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def let(bindings: dict[str, str], body: str) -> str:
    """Evaluate each binding once, in order, making it available to later bindings and ``body``.

    A repeated expression is recomputed, as is one aliased in an earlier ``select``, because
    Catalyst inlines it into any filter that references it. Lambda arguments are never inlined.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def scan_left(items: str, initial: str, step: Callable[[str, str], str]) -> str:
    """Return every state of a left fold: element ``i`` is the state before item ``i``.

    ``items`` is the name of an array, and ``step(state, item)`` returns the next state. Spark
    copies the accumulator at every step, so collecting all states in one fold would be quadratic.
    Instead, one fold computes the initial state of each small chunk, then each chunk is scanned.
    """
    chunk_items = f"slice({items}, run * {_SCAN_CHUNK_SIZE} + 1, {_SCAN_CHUNK_SIZE})"
    last_chunk_index = f"int(array_size({items}) div {_SCAN_CHUNK_SIZE})"
    end_state = f"aggregate({chunk_items}, starts[run], (state, item) -> {step('state', 'item')})"
    start_states = f"""
        aggregate(slice(sequence(0, {last_chunk_index}), 1, {last_chunk_index}), array({initial}),
                  (starts, run) -> array_append(starts, {end_state}))"""
    next_state = step("element_at(states, -1)", "item")
    chunk_states = f"""
        slice(aggregate({chunk_items}, array(run_start),
                        (states, item) -> array_append(states, {next_state})), 1, {_SCAN_CHUNK_SIZE})"""
    return f"flatten(transform({start_states}, (run_start, run) -> {chunk_states}))"

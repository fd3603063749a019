"""Route key lookups from all corpus blocks through a multi-level shuffle that avoids tiny messages.

An all-to-all exchange between B blocks and B shards needs B squared messages, which shrink as B
grows. Instead, nodes form a butterfly network: at each level a node sends to a fixed number of
peers whose ids match one more digit of the target shard. Each node merges its incoming messages,
so even a key present in every block is reduced to one entry at each level. Replies follow the same
paths in reverse.

With L levels there are 2 L B ``fan_out`` messages, and each node handles about one block's keys.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from linkcorpus.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)

FAN_OUT = 512

_NODES_PER_TASK = 32
_ADDRESS_SCHEMA = "node int, sender int, size bigint, note binary"
_ANSWERS_SCHEMA = f"{_ADDRESS_SCHEMA}, answers binary"

Answer = Callable[[np.ndarray | None], np.ndarray]


class Question[Entries](Protocol):
    """A distributed lookup over key-value entries with distinct keys in ascending order."""

    columns: tuple[str, ...]
    answer_type: np.dtype

    def shards(self, entries: Entries, num_shards: int) -> np.ndarray:
        """Range-partition the keys evenly into ``num_shards`` shards, preserving key order."""

    def pack(self, entries: Entries, offsets: np.ndarray) -> list[np.ndarray]:
        """Return one array per column with one value per entry; messages start at ``offsets``."""

    def combine(self, messages: pa.Table) -> tuple[Entries, Answer]:
        """Merge entries by key and return them with a callback that answers the original entries.

        The callback takes the answers for the merged entries, or None if they cover the corpus.
        """


def _compute_bit_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row byte offsets and all bit positions for byte-aligned rows of bits."""
    offsets = lengths_to_offsets((sizes + 7) // 8)
    return offsets, concat_ranges(8 * offsets[:-1], sizes)


def read_answers(question: Question, replies: pa.Table) -> np.ndarray:
    """Decode the replies to one node into an array of answers, in entry order."""
    replies = replies.sort_by("sender")
    if question.answer_type != bool:
        return Ragged.from_binary(replies["answers"], question.answer_type).values
    bits = np.unpackbits(Ragged.from_binary(replies["answers"]).values).view(bool)
    return bits[_compute_bit_offsets(replies["size"].to_numpy())[1]]


def _build_replies(
    question: Question, messages: pa.Table, replies: pa.Table | None = None
) -> pa.Table:
    _, resolve_answers = question.combine(messages)
    values = resolve_answers(
        None if replies is None else read_answers(question, replies)
    )
    answers = Ragged.from_lengths(values, messages["size"].to_numpy())
    if question.answer_type == bool:
        offsets, bit_positions = _compute_bit_offsets(answers.lengths)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[bit_positions] = values
        answers = Ragged(np.packbits(bits), offsets)
    header = {
        "node": messages["sender"],
        "sender": messages["node"],
        "size": messages["size"],
    }
    return pa.table(header | {"note": messages["note"], "answers": answers.to_binary()})


def message_schema(question: Question) -> str:
    """Return the DDL schema of the messages produced by :meth:`Relay.ask`."""
    return ", ".join(
        [_ADDRESS_SCHEMA, *(f"{name} binary" for name in question.columns)]
    )


@dataclass(frozen=True)
class Relay:
    """``fan ** levels`` nodes distributed evenly over ``tasks``. Requesters have the lowest ids."""

    fan: int
    levels: int
    tasks: int

    @classmethod
    def between(
        cls, num_requesters: int, least_tasks: int, fan_out: int = FAN_OUT
    ) -> "Relay":
        """Create a relay with the fewest levels ``fan_out`` allows and bounded nodes per task."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        levels = next(
            levels for levels in count(1) if fan_out**levels >= num_requesters
        )
        radix = next(radix for radix in count(1) if radix**levels >= num_requesters)
        return cls(
            radix,
            levels,
            max(
                ceil(num_requesters / _NODES_PER_TASK), min(num_requesters, least_tasks)
            ),
        )

    def _by_node(self, df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguity, as both sides of a cogroup share the same lineage.
        return df.toDF(*df.columns).repartitionById(self.tasks, "node").groupBy("node")

    def at_nodes(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group ``df`` by ``node`` and apply ``func`` to each group."""
        return self._by_node(df).applyInArrow(lambda node_rows: func(node_rows), schema)

    def at_nodes_with(
        self,
        df: DataFrame,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``df`` and ``replies`` by ``node`` and apply ``func`` to each pair of groups."""
        cogrouped = self._by_node(df).cogroup(self._by_node(replies))
        return cogrouped.applyInArrow(
            lambda node_rows, node_replies: func(node_rows, node_replies), schema
        )

    def ask[Entries](
        self,
        question: Question[Entries],
        entries: Entries,
        sender: int,
        note: bytes | None = None,
        level: int = 0,
    ) -> pa.Table:
        """Build one node's request messages. If there are any, one reply echoes ``note``."""
        stride = self.fan ** (self.levels - 1 - level)
        shard_prefixes = question.shards(entries, self.fan**self.levels) // stride
        starts = np.flatnonzero(mark_run_starts(shard_prefixes))
        offsets = np.append(starts, len(shard_prefixes))
        digit_deltas = (
            shard_prefixes[starts].astype(np.int64) % self.fan
            - sender // stride % self.fan
        )
        # Vary which message carries the note by sender, so one node does not receive all the notes.
        notes = [
            note if i == sender % len(starts) else None for i in range(len(starts))
        ]
        header = {
            "node": (sender + digit_deltas * stride).astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "size": np.diff(offsets),
            "note": pa.array(notes, pa.binary()),
        }
        packed = (
            Ragged(values, offsets).to_binary()
            for values in question.pack(entries, offsets)
        )
        return pa.table(header | dict(zip(question.columns, packed)))

    def _pass_on(self, question: Question, level: int, messages: pa.Table) -> pa.Table:
        entries, _ = question.combine(messages)
        return self.ask(question, entries, messages["node"][0].as_py(), level=level)

    def replies(self, question: Question, requests_df: DataFrame) -> DataFrame:
        """Route all requests through the relay and return the replies for :func:`read_answers`."""
        level_dfs = [requests_df]
        for level in range(1, self.levels):
            forward = partial(self._pass_on, question, level)
            level_dfs.append(
                self.at_nodes(level_dfs[-1], forward, message_schema(question))
            )
        replies_df = self.at_nodes(
            level_dfs.pop(), partial(_build_replies, question), _ANSWERS_SCHEMA
        )
        for messages_df in reversed(level_dfs):
            replies_df = self.at_nodes_with(
                messages_df,
                replies_df,
                partial(_build_replies, question),
                _ANSWERS_SCHEMA,
            )
        return replies_df

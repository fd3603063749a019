"""Helpers for building small document DataFrames. All texts are synthetic."""

import random
import re

import pyarrow as pa

_SAMPLE_WORDS = "the of a to é 😀 Zebra it's 12 x.y ß über, end. (no) ДОМ 語".split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "one"),
    (5, "a\x00b\xa0c   d\x1c"),
    (None, None),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (6, "a row that comes twice"),
    (6, "a row that comes twice"),
    (7, "one id with"),
    (7, "two different texts"),
    (-(2**63), "a row that comes twice"),
    (2**62, "a text without an id"),
]


def prose(seed, num_words, vocab_size=2000):
    """Generate random text with skewed word frequencies and mixed whitespace separators."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_SAMPLE_WORDS)
            if rng.random() < 0.4
            else f"w{rng.randrange(vocab_size):x}"
        )
        for _ in range(num_words)
    )
    return "".join(word + rng.choice("       \n\t") for word in words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def id_order(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def documents(spark, rows, *extra_columns):
    """Build a ``doc_id, text`` DataFrame with at most two partitions.

    Each extra column is filled with its own name.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(2)

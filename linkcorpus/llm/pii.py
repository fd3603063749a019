"""Replace PII and secrets with surrogates that are consistent across a corpus.

Each entity maps to the same surrogate in every document and spelling, and no two entities share
one. A surrogate never matches a real value in the corpus. The texts are scanned once; only the
spans are stored, and they are joined back to the documents to rewrite them.
"""

from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.sql import identifier
from linkcorpus.llm.name_candidates import NAME_KINDS, find_name_part_mentions
from linkcorpus.llm.pii_detection import apart, find_personal_data
from linkcorpus.llm.pii_patterns import Mention
from linkcorpus.llm.rows import document_key, unique_column_name
from linkcorpus.llm.surrogates import format_surrogate, generate_surrogate
from linkcorpus.llm.tasks import with_computed_columns
from linkcorpus.runtime.scratch import ScratchTable, materialize
from linkcorpus.runtime.skew import HotKeys, skew_join

_SPAN_FIELDS = [("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]
_REPLACED_SCHEMA = "array<struct<start: int, stop: int, kind: string>>"


def _propose_surrogates(
    key: bytes, attempt: int, values: pa.Array, kinds: pa.Array
) -> dict:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return {
        "surrogate": pa.array(
            [generate_surrogate(key, kind, value, attempt) for kind, value in entities]
        )
    }


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct pair of ``kind`` and ``value``.

    Each iteration generates the next candidate for every unassigned entity. Candidates that match a
    real value or an assigned surrogate are rejected. If several entities collide on a candidate, it
    goes to the one that sorts first.
    """
    pending = materialize(entities.select("kind", "value").distinct(), "entities")
    reserved = pending.selectExpr("value AS surrogate")
    assigned = []
    for attempt in count():
        proposals = with_computed_columns(
            pending,
            ["value", "kind"],
            partial(_propose_surrogates, key, attempt),
            "surrogate string",
        )
        # Reserved values have a null kind, so they rank ahead of any proposal that collides with them.
        ranked = proposals.unionByName(reserved, allowMissingColumns=True).selectExpr(
            "*",
            "row_number() OVER (PARTITION BY surrogate ORDER BY kind, value) = 1 AS won",
        )
        table = ScratchTable("surrogates")
        results = table.save(
            ranked.filter("kind IS NOT NULL"), lost=F.expr("count_if(NOT won)")
        )
        assigned.append(results.filter("won").drop("won"))
        if not table.metrics["lost"]:
            return reduce(DataFrame.union, assigned)
        pending = results.filter("NOT won").select("kind", "value")
        reserved = reserved.union(assigned[-1].select("surrogate"))


def _replace_mentions(text: str, mention_rows: list[dict]) -> tuple[str, list[tuple]]:
    surrogates = {
        (row["kind"], row["value"]): row.pop("surrogate") for row in mention_rows
    }
    name_kinds = {value: kind for kind, value in surrogates if kind in NAME_KINDS}
    mentions = apart(
        [
            *(Mention(**row) for row in mention_rows),
            *find_name_part_mentions(text, name_kinds),
        ]
    )
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, value in mentions:
        replacement = format_surrogate(surrogates[kind, value], kind, text[start:stop])
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = stop
        shift = shift + len(replacement) - (stop - start)
    return "".join(parts) + text[cursor:], spans


def _replace_mentions_batch(texts: pa.Array, mentions: pa.Array) -> dict:
    rows = zip(texts.to_pylist(), mentions.to_pylist())
    new_texts, spans = zip(
        *(_replace_mentions(*row) if row[1] else (row[0], []) for row in rows)
    )
    return {
        "text": pa.array(new_texts, pa.string()),
        "replaced": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
    }


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add their kinds and spans as ``replaced``.

    Detects email, street and IP addresses; phone, card, bank account, social security and labelled
    document numbers; passwords, tokens and private keys; and person names, including other mentions
    of their parts in the same text. Surrogates have valid check digits and are derived from the
    secret ``key``; they depend on the rest of the corpus only through collisions and name voting.

    Null, empty and PII-free texts are unchanged and have no spans. All rows are kept regardless of
    id. An existing ``replaced`` column is overwritten, and other columns pass through.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = find_personal_data(docs)
    key_col = unique_column_name(docs, "document_key")
    mentions_col = unique_column_name(docs, "mentions")
    replacements = materialize(
        HotKeys(mentions, "kind", "value")
        .join(mentions, assign_surrogates(mentions, key))
        .groupBy(F.col("key").alias(key_col))
        .agg(
            F.expr("collect_list((start, stop, kind, value, surrogate))").alias(
                mentions_col
            )
        ),
        "replacements",
    )
    joined = skew_join(
        docs.withColumn(key_col, document_key()), replacements, key_col, "left"
    )
    schema = f"text string, replaced {_REPLACED_SCHEMA}"
    doc_cols = map(identifier, docs.drop("replaced").columns)
    return with_computed_columns(
        joined, ["text", mentions_col], _replace_mentions_batch, schema
    ).select(*doc_cols, "replaced")

"""Detect PII in a corpus and identify which mentions refer to the same entity.

A single pass over the texts stores pattern match spans and name candidates. Names are then confirmed
with corpus-wide statistics: a candidate's score is its best context evidence in any document, plus a
bonus for each word that is rarely lowercase and a penalty for each that usually is. A name that
appears with a title in one document is therefore recognized without it in all others.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.name_candidates import (
    EVIDENCE_THRESHOLD,
    FEMALE,
    GIVEN,
    MALE,
    NAME_SEARCHES,
    SURNAME,
    Candidate,
)
from linkcorpus.llm.pii_patterns import PII_SEARCHES, Mention
from linkcorpus.llm.rows import document_key
from linkcorpus.llm.tasks import iter_chunks, map_batches, with_computed_columns
from linkcorpus.llm.words import Words, byte_class
from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.skew import prefilter_by_keys, skew_join

_MENTION_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "kind": pa.string(), "value": pa.string()}
)
_CANDIDATE_TYPE = pa.struct(
    {"name": pa.string(), "evidence": pa.float64(), "parts": pa.list_(_MENTION_TYPE)}
)
_MENTIONS_SCHEMA = "array<struct<start: int, stop: int, kind: string, value: string>>"
_CANDIDATES_SCHEMA = (
    f"array<struct<name: string, evidence: double, parts: {_MENTIONS_SCHEMA}>>"
)

# Emails, URLs and paths contain lowercased names, so their punctuation is not a word boundary here.
_WORD_BYTE_TABLE = byte_class(rb"[0-9A-Za-z@/_.\x80-\xFF]")

# Per-word score adjustments based on casing. Many surnames are common words, but few first names are.
_PROPER = 1.0
_ORDINARY_FIRST = -2.0
_ORDINARY_LATER = -0.5
# Suffixes that classify a first name as female unless a title or name list indicates otherwise.
_FEMALE_ENDING = "(a|ah|ie|ine|lle|tte|yn|а|я|α|η|ة|子)$"


def _search(texts: pa.Array, searches: Iterable[tuple]) -> list[list]:
    matches = [[] for _ in range(len(texts))]
    for trigger, search in searches:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist():
            matches[row] += search(texts[row].as_py())
    return matches


def apart(mentions: Iterable[Mention]) -> list[Mention]:
    """Sort mentions and drop overlaps, preferring the earliest start and then the longest span."""
    disjoint = []
    for mention in sorted(
        mentions, key=lambda mention: (mention.start, -mention.stop, mention)
    ):
        if not disjoint or disjoint[-1].stop <= mention.start:
            disjoint.append(mention)
    return disjoint


def find_pattern_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the PII mentions in each text, excluding names. Null texts have no mentions."""
    return [
        *map(
            apart,
            _search(
                texts, ((search.trigger, search.mentions) for search in PII_SEARCHES)
            ),
        )
    ]


def find_name_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return the name candidates in each text. Candidates can overlap."""
    return _search(texts, NAME_SEARCHES.items())


def _detect_batch(texts: pa.Array) -> dict:
    return {
        "mentions": pa.array(find_pattern_mentions(texts), pa.list_(_MENTION_TYPE)),
        "candidates": pa.array(find_name_candidates(texts), pa.list_(_CANDIDATE_TYPE)),
    }


def _count_lowercase_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, size=8 << 20):
        words = Words(batch["text"], _WORD_BYTE_TABLE)
        vocabulary = pc.utf8_rtrim(words.distinct.view(pa.string()), ".")
        word_counts = pa.record_batch(
            {"value": vocabulary, "uses": np.bincount(words.codes)}
        )
        yield word_counts.filter(pc.utf8_is_lower(vocabulary))


def _confirm_names(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``name`` of each candidate whose corpus-wide score meets the evidence threshold."""
    words = materialize(
        candidates.groupBy("name")
        .agg(F.expr("max(evidence) AS evidence"), F.expr("count(*) AS as_name"))
        .selectExpr("*", "posexplode(split(name, ' ')) AS (place, value)"),
        "name-words",
    )
    counts = map_batches(
        docs.select("text"), _count_lowercase_occurrences, "value string, uses bigint"
    )
    counts = (
        prefilter_by_keys(counts, words, "value")
        .groupBy("value")
        .agg(F.expr("sum(uses) AS in_lower_case"))
    )
    penalty_expr = f"IF(place = 0, {_ORDINARY_FIRST}, {_ORDINARY_LATER})"
    score_expr = (
        f"max(evidence) + sum(IF(in_lower_case >= as_name, {penalty_expr}, {_PROPER}))"
    )
    words_with_counts = skew_join(words, counts, "value", "left")
    scored = words_with_counts.groupBy("name").agg(F.expr(f"{score_expr} AS score"))
    return materialize(
        scored.filter(f"score >= {EVIDENCE_THRESHOLD}").select("name"), "names"
    )


def _resolve_name_kinds(name_parts: DataFrame) -> DataFrame:
    """Assign one ``kind`` to each name part by majority vote over all its mentions."""
    female, male, given, surname = (
        f"count_if(kind = '{kind}')" for kind in (FEMALE, MALE, GIVEN, SURNAME)
    )
    kind_expr = f"""CASE
        WHEN {female} + {male} + {given} < {surname} THEN '{SURNAME}'
        WHEN {female} != {male} THEN IF({female} > {male}, '{FEMALE}', '{MALE}')
        ELSE IF(value RLIKE '{_FEMALE_ENDING}', '{FEMALE}', '{MALE}') END"""
    return materialize(
        name_parts.groupBy("value").agg(F.expr(f"{kind_expr} AS kind")), "name-kinds"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with ``start, stop, kind, value`` and the document's ``key``.

    Names produce one mention per word, and each word has a single kind across the corpus. Rows with
    the same id and text share a key and therefore the same mentions.
    """
    schema = f"mentions {_MENTIONS_SCHEMA}, candidates {_CANDIDATES_SCHEMA}"
    detections = materialize(
        with_computed_columns(
            docs.select("doc_id", "text"), ["text"], _detect_batch, schema
        )
        .filter("size(mentions) + size(candidates) > 0")
        .select(document_key().alias("key"), "mentions", "candidates")
        .distinct(),
        "personal-data",
    )
    candidates = detections.select("key", F.inline("candidates"))
    names = skew_join(candidates, _confirm_names(docs, candidates), "name").select(
        "key", F.inline("parts")
    )
    names = materialize(names.distinct(), "name-parts")
    names = skew_join(names.drop("kind"), _resolve_name_kinds(names), "value")
    return materialize(
        detections.select("key", F.inline("mentions")).unionByName(names), "mentions"
    )

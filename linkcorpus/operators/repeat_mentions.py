"""Link repeat mentions: unlinked occurrences of a name that an article already links once."""

import sys
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.operators.links import hot_targets
from linkcorpus.operators.redirects import follow_redirects
from linkcorpus.schemas import DEFAULT_PREFIX

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPEATS_SCHEMA = "array<struct<start: int, stop: int, anchor: string, target: string, is_title: boolean>>"


def _is_word_char(char: str) -> bool:
    return bool(char) and unicodedata.category(char)[0] in "LN"


def _find_repeat_mentions(
    title: str, text: str, links: list[dict], prefix: str
) -> Iterator[tuple]:
    """Match all anchors and the title in one Aho-Corasick scan, linear in text and matches."""
    automaton = ahocorasick.Automaton()
    link_mask = bytearray(len(text))
    for link in links:
        target = link["target"] or ""
        start = link["start"]
        stop = link["stop"]
        if None not in (start, stop) and 0 <= start < stop <= len(text):
            link_mask[start:stop] = b"\x01" * (stop - start)
            if target.startswith(prefix) and text[start:stop] not in automaton:
                automaton.add_word(text[start:stop], (stop - start, target, False))
    if (display_title := title.replace("_", " ")) and display_title not in automaton:
        automaton.add_word(display_title, (len(display_title), prefix + title, True))
    if not len(automaton):
        return

    automaton.make_automaton()
    matches = (
        (end_index + 1 - length, -length, *target_info)
        for end_index, (length, *target_info) in automaton.iter(text)
    )
    prev_stop = 0
    for start, neg_length, *target_info in sorted(matches):
        stop = start - neg_length
        is_whole_word = not (
            _is_word_char(text[start - 1 : start])
            or _is_word_char(text[stop : stop + 1])
        )
        if start >= prev_stop and is_whole_word and link_mask.find(1, start, stop) < 0:
            prev_stop = stop
            yield start, stop, text[start:stop], *target_info


def link_repeat_mentions(
    articles: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Find unlinked occurrences of each article's own anchors and title, with their ``entity``.

    An occurrence is an exact, whole-word match outside existing links. Overlaps are resolved by
    earliest start, then longest match. An anchor maps to its first link's target after one
    redirect hop.
    """

    def find_mentions_in_batch(
        titles: pa.Array, texts: pa.Array, link_lists: pa.Array
    ) -> pa.Array:
        rows = zip(titles.to_pylist(), texts.to_pylist(), link_lists.to_pylist())
        matches = [
            [*_find_repeat_mentions(title or "", text or "", links or [], prefix)]
            for title, text, links in rows
        ]
        span_fields = {"start": pa.int32(), "stop": pa.int32(), "anchor": pa.string()}
        return pa.array(
            matches,
            pa.list_(
                pa.struct(span_fields | {"target": pa.string(), "is_title": pa.bool_()})
            ),
        )

    matches_col = F.arrow_udf(
        find_mentions_in_batch, _REPEATS_SCHEMA
    ).asNondeterministic()("title", "text", "links")
    repeats = articles.select("article_id", matches_col.alias("found")).select(
        "article_id", F.inline("found")
    )
    repeats = repeats.withColumn("own_page", F.expr("IF(is_title, target, NULL)"))
    return follow_redirects(repeats, redirects, hot_targets(articles)).selectExpr(
        "article_id", "start", "stop", "anchor", "coalesce(own_page, target) AS entity"
    )

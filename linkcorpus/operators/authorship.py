"""Attribute each word of a page's current text to the revision that introduced it.

Words are runs of letters and numbers in the raw markup. A *phrase* is a word trigram, and its
origin is the page's earliest revision that contains it, so a passage that is moved, or deleted and
restored, keeps its original author. Revisions mostly overlap, so each task deduplicates phrases
across a batch of revisions, and historical texts are neither stored nor shuffled.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.skew import top_n_per_group, skew_join
from linkcorpus.sources.history import reduce_history, edit_order

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD = re.compile(r"[^\W_]+")
_PHRASE_WORDS = 3
_MAX_BUFFERED_CHARS = 2 << 20

_ORIGIN_COLUMNS = ("edited_at", "rev_id", "author")
_FIRST_USES_SCHEMA = """edited_at timestamp, rev_id bigint, author string,
    phrases array<string>, words array<string>"""


class _PhraseOrigins:
    """Track the earliest revision seen per phrase, including shorter phrases that end a text."""

    def __init__(self) -> None:
        self._phrases: dict[str, tuple] = {}
        self._lines: dict[tuple, tuple] = {}
        self.characters = 0

    def add(self, origin: tuple, text: str) -> None:
        """Index a revision, skipping lines an earlier revision had with the same next words."""
        next_words = ()
        for line in reversed(text.split("\n")):
            cached = self._lines.get((line, next_words))
            if cached is None or origin < cached[0]:
                words = (*_WORD.findall(line), *next_words)
                for start in range(len(words) - len(next_words)):
                    phrase = " ".join(words[start : start + _PHRASE_WORDS])
                    self._phrases[phrase] = min(
                        self._phrases.get(phrase, origin), origin
                    )
                cached = self._lines[line, next_words] = (
                    origin,
                    words[: _PHRASE_WORDS - 1],
                )
                self.characters += len(line) + 1
            next_words = cached[1]

    def rows(self) -> Iterator[dict]:
        by_origin = defaultdict(list)
        for phrase, origin in self._phrases.items():
            by_origin[origin].append(phrase)
        return (
            dict(zip(_ORIGIN_COLUMNS, origin), phrases=phrases)
            for origin, phrases in by_origin.items()
        )


def _find_first_uses(revisions: Iterator[dict]) -> Iterator[dict]:
    origins, latest = _PhraseOrigins(), None
    for revision in revisions:
        if revision["wikitext"] is not None:
            origins.add(
                tuple(revision[name] for name in _ORIGIN_COLUMNS), revision["wikitext"]
            )
            latest = max(latest or revision, revision, key=edit_order)
        if origins.characters > _MAX_BUFFERED_CHARS:
            yield from origins.rows()
            origins = _PhraseOrigins()
    yield from origins.rows()
    if latest:
        yield latest | {"words": _WORD.findall(latest["wikitext"])}


def read_first_uses(spark: SparkSession, path: str) -> DataFrame:
    """Reduce a history dump to the ``phrases`` each revision may have introduced, and the
    ``words`` of each candidate for a page's latest revision."""
    return reduce_history(spark, path, _find_first_uses, _FIRST_USES_SCHEMA)


def text_authorship(first_uses: DataFrame) -> DataFrame:
    """Return each revision's ``word_count`` and ``word_share`` in its page's latest visible text.

    A word is attributed to the earliest origin among the phrases that cover it; a text of fewer
    than three words is a single phrase. Revisions with no surviving words and pages without words
    are omitted. ``first_uses`` comes from :func:`read_first_uses`.
    """
    newest_first = [F.desc("edited_at"), F.desc("rev_id")]
    latest_revisions = materialize(
        top_n_per_group(
            first_uses.filter("words IS NOT NULL"), ["page_id"], newest_first, 1, "age"
        )
        .filter("size(words) > 0")
        .selectExpr(
            "page_id", "title", "words", f"least(size(words), {_PHRASE_WORDS}) AS width"
        ),
        "current-words",
    )
    short_pages = latest_revisions.filter(f"width < {_PHRASE_WORDS}").select(
        "page_id", "width"
    )
    candidates = first_uses.selectExpr(
        "page_id", f"({', '.join(_ORIGIN_COLUMNS)}) AS origin", "phrases"
    )
    truncated_phrase_expr = (
        f"substring_index(used, ' ', nvl(width, {_PHRASE_WORDS})) AS phrase"
    )
    origins = (
        skew_join(
            candidates.filter("phrases IS NOT NULL"),
            materialize(short_pages, "stubs"),
            "page_id",
            "left",
        )
        .selectExpr("page_id", "origin", "width", "explode(phrases) AS used")
        .groupBy("page_id", F.expr(truncated_phrase_expr))
        .agg(F.expr("min(origin) AS origin"))
    )
    full_phrase_expr = (
        "IF(place + width <= size(words), slice(words, place + 1, width), array())"
    )
    phrases_expr = (
        f"transform(words, (word, place) -> array_join({full_phrase_expr}, ' '))"
    )
    window_spec = (
        f"PARTITION BY page_id ORDER BY place ROWS {_PHRASE_WORDS - 1} PRECEDING"
    )
    return (
        latest_revisions.selectExpr(
            "page_id", f"posexplode({phrases_expr}) AS (place, phrase)"
        )
        # Force a sort-merge join: Spark underestimates exploded phrases and would broadcast them.
        .join(origins.hint("merge"), ["page_id", "phrase"], "left")
        .selectExpr("page_id", f"min(origin) OVER ({window_spec}) AS origin")
        .groupBy("page_id", "origin")
        .agg(F.expr("count(*) AS word_count"))
        .join(
            latest_revisions.selectExpr("page_id", "title", "size(words) AS total"),
            "page_id",
        )
        .selectExpr(
            *("origin.rev_id", "page_id", "title", "origin.edited_at", "origin.author"),
            *("word_count", "word_count / total AS word_share"),
        )
    )

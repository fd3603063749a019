"""Convert a column of wiki markup to plain text, in one pass or one rule at a time.

Each operator rewrites ``column`` and keeps the other columns. All operators preserve nulls,
require no shuffle, and support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions import markup
from linkcorpus.functions.entities import decoded_entities
from linkcorpus.functions.rewriting import Rule, rewrite
from linkcorpus.functions.sql import identifier
from linkcorpus.functions.templates import without_templates


def apply_rules(
    rows: DataFrame, rules: Sequence[Rule], column: str = "text"
) -> DataFrame:
    """Apply a sequence of rewrite rules to a column."""
    return rows.withColumn(column, F.expr(rewrite(identifier(column), rules)))


def strip_language_links(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove a page's trailing ``[[code:Title]]`` lines; elsewhere they are ordinary links."""
    return apply_rules(rows, markup.LANGUAGE_BLOCK, column)


def strip_templates(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove ``{{templates}}`` at any depth. An unclosed template runs to the end of the text."""
    return rows.withColumn(column, F.expr(without_templates(identifier(column))))


def inline_captions(
    rows: DataFrame, column: str = "text", keep_captions: bool = True
) -> DataFrame:
    """Replace ``[[File:...|caption]]`` and image embeds with the caption as a sentence, or remove
    them if ``keep_captions`` is false."""
    return apply_rules(rows, markup.build_embed_rules(keep_captions), column)


def strip_non_prose(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove comments and ``ref``, ``nowiki`` and ``math`` elements with their content."""
    return apply_rules(rows, markup.NON_PROSE, column)


def strip_tags(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove everything from each ``<`` through the next ``>``, keeping the text between tags."""
    return apply_rules(rows, markup.TAGS, column)


def flatten_headings(rows: DataFrame, column: str = "text") -> DataFrame:
    """Convert ``== Title ==`` to ``Title``."""
    return apply_rules(rows, markup.HEADINGS, column)


def strip_categories(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove ``[[Category:...]]`` assignments, preserving ``[[:Category:...]]`` links."""
    return apply_rules(rows, markup.CATEGORIES, column)


def flatten_tables(rows: DataFrame, column: str = "text") -> DataFrame:
    """Put each table cell on its own line and remove table and cell formatting."""
    return apply_rules(rows, markup.TABLES, column)


def flatten_emphasis(rows: DataFrame, column: str = "text") -> DataFrame:
    """Unwrap bold text and doubled quotes, and put italic text in quotes."""
    return apply_rules(rows, markup.EMPHASIS, column)


def tidy_text(rows: DataFrame, column: str = "text") -> DataFrame:
    """Remove all square brackets, then trim leading and trailing Unicode whitespace."""
    return rows.withColumn(
        column, F.expr(markup.strip_brackets_and_trim(identifier(column)))
    )


def decode_entities(rows: DataFrame, column: str = "text") -> DataFrame:
    """Decode named, decimal and hexadecimal HTML entities, non-recursively."""
    return rows.withColumn(column, F.expr(decoded_entities(identifier(column))))


def clean_wikitext(
    rows: DataFrame, column: str = "text", keep_marks: bool = False
) -> DataFrame:
    """Apply all cleaning rules in their fixed order, leaving only prose and link anchor text.

    Set ``keep_marks`` to preserve link markers so ``extract_link_spans`` can compute offsets.
    """
    clean_fn = markup.marked_text if keep_marks else markup.plain_text
    return rows.withColumn(column, F.expr(clean_fn(identifier(column))))

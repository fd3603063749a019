"""Extract the metadata that cleaning removes: categories, language links and templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions import markup
from linkcorpus.functions.rewriting import rewrite
from linkcorpus.functions.sql import let, literal
from linkcorpus.functions.templates import (
    parse_template_fields,
    extract_outermost_templates,
    template_name,
)
from linkcorpus.functions.titles import canonical_title
from linkcorpus.operators.pages import convert_markup, select_articles
from linkcorpus.schemas import DEFAULT_PREFIX


def category_members(pages: DataFrame) -> DataFrame:
    """Return one row per page and category, with the sort key of the last assignment.

    Repeated assignments are deduplicated within the page's row to avoid a shuffle.
    """
    prose_expr = rewrite("wikitext", markup.NON_PROSE)
    assignment_expr = f"""
        named_struct(
            'category', {canonical_title("substring_index(contents, '|', 1)")},
            'place', i,
            'sort_key', IF(contains(contents, '|'),
                           substring(contents, instr(contents, '|') + 1), NULL))"""
    matches_expr = f"regexp_extract_all({prose_expr}, {literal(markup.CATEGORY)})"
    deduplicated_expr = let(
        {
            "sorted": f"sort_array(transform({matches_expr}, (contents, i) -> {assignment_expr}))"
        },
        "filter(sorted, (one, i) -> NOT one.category <=> get(sorted, i + 1).category)",
    )
    return (
        pages.selectExpr("page_id", "title", "ns", f"inline({deduplicated_expr})")
        .filter("category != ''")
        .select("page_id", "category", "title", "ns", "sort_key")
    )


def language_links(pages: DataFrame) -> DataFrame:
    """Return one row per ``[[code:Title]]`` in an article's trailing language link block."""
    links_expr = markup.extract_trailing_language_links("text")
    return (
        select_articles(pages)
        .selectExpr("page_id", "title", f"posexplode({links_expr}) AS (pos, item)")
        .selectExpr(
            "page_id",
            "pos",
            "title",
            "substring_index(item, ':', 1) AS lang_code",
            "substring_index(item, ':', -1) AS foreign_title",
        )
    )


def template_usage(pages: DataFrame) -> DataFrame:
    """Compute usage counts and removed text length for each outermost template in articles."""
    return (
        select_articles(pages)
        .selectExpr("page_id", f"inline({extract_outermost_templates('text')})")
        .selectExpr(
            "page_id",
            "is_closed",
            f"{template_name('markup')} AS template_name",
            "length(markup) AS length",
        )
        .groupBy("template_name")
        .agg(
            F.expr("count(*) AS use_count"),
            F.expr("count(DISTINCT page_id) AS page_count"),
            F.expr("count_if(NOT is_closed) AS unclosed_count"),
            F.expr("sum(length) AS removed_length"),
        )
    )


def template_fields(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Extract every field of each article's outermost templates, which cleaning discards.

    Each value is returned both raw and as plain ``text`` with ``links``. Requires no shuffle.
    """
    id_cols = ["page_id", "template_no", "title"]
    fields = (
        select_articles(pages)
        .selectExpr(
            "*",
            f"posexplode_outer({extract_outermost_templates('text')}) AS (template_no, use)",
        )
        .filter("use.is_closed")
        .selectExpr(
            *id_cols, f"{template_name('use.markup')} AS template_name", "use.markup"
        )
        .selectExpr(
            *id_cols,
            "template_name",
            f"inline_outer({parse_template_fields('markup')})",
        )
        .filter("field_no IS NOT NULL")
    )
    return convert_markup(
        fields.withColumn("text", F.col("raw_value")), prefix=prefix
    ).select(
        *("page_id", "template_no", "field_no", "title", "template_name"),
        *("field_name", "raw_value", "text", "links"),
    )

"""Extract lead paragraphs and sections from articles."""

from pyspark.sql import DataFrame

from linkcorpus.functions.sql import identifier, let, literal
from linkcorpus.functions.text import is_valid_span
from linkcorpus.operators import cleaning
from linkcorpus.operators.pages import convert_markup, select_articles
from linkcorpus.schemas import DEFAULT_PREFIX

# Matches a full heading line. Groups: opening equals signs, title, closing equals signs.
_HEADING_LINE = r"(={2,}+)([^\n]*[^=\n])(={2,}+) *+(?=\n|\z)"


def article_leads(articles: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lead_text``, the first paragraph, and keep only the links within it.

    Articles with an empty first paragraph are dropped.
    """
    other_columns = [name for name in articles.columns if name not in ("text", "links")]
    is_lead_link = f"link.target IS NOT NULL AND {is_valid_span('link.start', 'link.stop', 'lead_length')}"
    links_expr = let(
        {"lead_length": "length(lead_text)"}, f"filter(links, link -> {is_lead_link})"
    )
    return (
        articles.filter(r"text != '' AND NOT startswith(text, '\n\n')")
        .selectExpr("*", r"substring_index(text, '\n\n', 1) AS lead_text")
        .selectExpr(
            *map(identifier, other_columns),
            "lead_text",
            f"coalesce({links_expr}, array()) AS links",
        )
    )


def article_sections(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Split each article at its heading lines and convert each section independently.

    Section 0 is the text before the first heading. Templates, comments and footnotes are stripped
    first so that headings inside them do not start a section.
    """
    # A newline is prepended below so that section 0 exists even if the first line is a heading.
    split_pattern = literal(rf"(?<=\n)(?={_HEADING_LINE})")

    def extract_heading(group: int) -> str:
        return f"regexp_extract(section, {literal(rf'\A{_HEADING_LINE}')}, {group})"

    return (
        select_articles(pages)
        .transform(cleaning.strip_language_links)
        .transform(cleaning.strip_templates)
        .transform(cleaning.strip_non_prose)
        .selectExpr(
            "page_id",
            rf"posexplode(split(concat('\n', text), {split_pattern})) AS (section_no, section)",
        )
        .selectExpr(
            "page_id",
            "section_no",
            f"least(length({extract_heading(1)}), length({extract_heading(3)})) AS heading_level",
            f"IF(section_no > 0, {extract_heading(2)}, NULL) AS heading",
            f"substring(section, IF(section_no > 0, length({extract_heading(0)}), 1) + 1) AS text",
        )
        .transform(cleaning.clean_wikitext, "heading")
        .transform(convert_markup, prefix=prefix)
    )

"""Queries that clean page markup, using the full pipeline or individual rules."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators import cleaning, links
from linkcorpus.queries.tables import PREFIX, table
from linkcorpus.runtime.sizes import spread


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wiki_pages").selectExpr(
        "page_id", "wikitext AS text"
    )


def clean_wikitext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page to plain text by applying all cleaning rules."""
    return cleaning.clean_wikitext(spread(_texts(spark, data_dir)))


WITHOUT_LANGUAGE_LINKS_SQL = r"""
SELECT page_id,
       regexp_replace(wikitext, '(?:\n\[\[[a-z]{2}[\pL\pN_-]*:[^:\]]+\]\])+(\n?)$', '\1') AS text
FROM wiki_pages"""


def strip_language_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the trailing block of interlanguage links from each page."""
    return cleaning.strip_language_links(_texts(spark, data_dir))


def strip_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove templates from each page."""
    return cleaning.strip_templates(_texts(spark, data_dir))


def inline_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two text columns per page: embeds replaced by their captions, and embeds removed."""
    return (
        spread(_texts(spark, data_dir))
        .selectExpr("*", "text AS text_no_captions")
        .transform(cleaning.inline_captions)
        .transform(cleaning.inline_captions, "text_no_captions", keep_captions=False)
    )


WITHOUT_NON_PROSE_SQL = """
SELECT page_id,
       wikitext.regexp_replace('<!--.*?-->', '', 'gs')
               .regexp_replace('<ref[> ].*?(</ref>|/>)', '', 'gs')
               .regexp_replace('<nowiki[> ].*?(</nowiki>|/>)', '', 'gs')
               .regexp_replace('<math[> ].*?(</math>|/>)', '', 'gs') AS text
FROM wiki_pages"""


def strip_non_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove comments, footnotes, nowiki and math elements from each page."""
    return cleaning.strip_non_prose(_texts(spark, data_dir))


WITHOUT_TAGS_SQL = """
SELECT page_id, regexp_replace(wikitext, '<[^>]*>', '', 'g') AS text FROM wiki_pages"""


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove HTML tags from each page."""
    return cleaning.strip_tags(_texts(spark, data_dir))


def flatten_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the headings in each page with their title text."""
    return cleaning.flatten_headings(_texts(spark, data_dir))


WITHOUT_CATEGORIES_SQL = r"""
SELECT page_id, regexp_replace(wikitext, '\[\[Category:[^\[\]]*\]\]', '', 'g') AS text
FROM wiki_pages"""


def strip_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove category assignments from each page."""
    return cleaning.strip_categories(_texts(spark, data_dir))


FLAT_TABLES_SQL = r"""
SELECT page_id,
       array_to_string(list_transform(lines, lambda line, i: CASE
           WHEN i = 1 THEN line
           WHEN i < len(lines) AND line[:2] IN ('{|', '|-', '|}') THEN ''
           WHEN line[:1] IN ('|', '!') THEN string_split(line[2:], '|')[-1]
           ELSE line END), e'\n') AS text
FROM (SELECT page_id, string_split(replace(wikitext, '||', e'\n|'), e'\n') AS lines
      FROM wiki_pages)"""


def flatten_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's tables to one cell per line and remove table formatting."""
    return cleaning.flatten_tables(_texts(spark, data_dir))


def flatten_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bold markup from each page and replace italic markup with quotes."""
    return cleaning.flatten_emphasis(_texts(spark, data_dir))


TIDY_TEXT_SQL = r"""
SELECT page_id,
       translate(wikitext, '[]', '')
           .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
FROM wiki_pages"""


def tidy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove square brackets from each page and trim leading and trailing whitespace."""
    return cleaning.tidy_text(_texts(spark, data_dir))


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the HTML entities in each page."""
    return cleaning.decode_entities(_texts(spark, data_dir))


def mark_external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bracketed external links with their anchor text and extract the link spans."""
    marked_df = links.mark_external_links(spread(_texts(spark, data_dir)))
    return links.extract_link_spans(marked_df, prefix=PREFIX)


def mark_piped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace piped internal links with their anchor text and extract the link spans."""
    marked_df = links.mark_piped_links(spread(_texts(spark, data_dir)))
    return links.extract_link_spans(marked_df, prefix=PREFIX)


def mark_plain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace plain internal links with their anchor text and extract the link spans."""
    marked_df = links.mark_plain_links(spread(_texts(spark, data_dir)))
    return links.extract_link_spans(marked_df, prefix=PREFIX)


def extract_link_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``<a href>`` links with their anchor text and extract the link spans."""
    texts_df = table(spark, data_dir, "tagged_texts").withColumnRenamed(
        "tagged_text", "text"
    )
    return links.extract_tagged_links(texts_df, prefix=PREFIX)


def canonical_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each page's redirect title to the canonical form used to match pages."""
    pages_df = table(spark, data_dir, "wiki_pages")
    raw_titles_df = pages_df.selectExpr("page_id", "redirect AS canonical_title")
    return links.canonical_titles(raw_titles_df, "canonical_title")


def canonical_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the page title in each link row's target URL."""
    return links.canonical_targets(table(spark, data_dir, "link_rows"), prefix=PREFIX)

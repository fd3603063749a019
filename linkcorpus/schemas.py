"""Schemas of the tables that the library reads and writes."""

DEFAULT_PREFIX = "https://en.wikipedia.org/wiki/"
"""The default URL prefix prepended to wiki page titles."""

ARTICLE_NAMESPACE = "0"
CATEGORY_NAMESPACE = "14"

LINKS = "array<struct<target:string,start:int,stop:int>>"
"""An article's links. Spans are zero-based code point offsets into its text, ``stop`` exclusive."""

RECORD = f"title string, text string, links {LINKS}"
"""One JSON Lines record of a published corpus."""

PAGE = "page_id bigint, title string, ns string, redirect string, wikitext string"
PAGE_EXPORT = "export_id bigint, received_at timestamp, page_xml string"
PAGE_EDIT = (
    "rev_id bigint, page_id bigint, edited_at timestamp, received_at timestamp, "
    "is_deleted boolean, title string, ns string, redirect string, wikitext string"
)
ARTICLE = f"article_id bigint, {RECORD}"
ARTICLE_LABEL = "article_id bigint, entity_type string"
REDIRECT = "source string, destination string"
LINK_ROW = "title string, pos int, target string, start int, stop int"
CORPUS_LINE = "line_id bigint, json_line string"
TAGGED_TEXT = "text_id bigint, tagged_text string"
NAMESPACE = "ns string, ns_name string"

"""Test page and JSON line queries that SQL cannot express against pure-Python references."""

import json
import re
from itertools import pairwise

import pytest
import regex

from linkcorpus.queries import corpus, markup, mentions, pages
from linkcorpus.queries.tables import PREFIX
from tests.support import slow_markup as slow
from tests.support import slow_wiki, tables
from tests.support.comparing import assert_same_rows

TEXT_QUERIES = {
    markup.clean_wikitext: lambda text: slow.convert(text, PREFIX)[:1],
    markup.strip_templates: lambda text: slow.split_templates(text)[:1],
    markup.flatten_headings: lambda text: [slow.flatten_headings(text)],
    markup.flatten_emphasis: lambda text: [slow.flatten_emphasis(text)],
    markup.decode_entities: lambda text: [slow.decode_entities(text)],
    markup.inline_captions: lambda text: [
        slow.inline_captions(text, keep) for keep in (True, False)
    ],
    markup.mark_external_links: lambda text: slow.parse_marked_text(
        slow.mark_external_links(text), PREFIX
    ),
    markup.mark_piped_links: lambda text: slow.parse_marked_text(
        slow.mark_piped_links(text, PREFIX), PREFIX
    ),
    markup.mark_plain_links: lambda text: slow.parse_marked_text(
        slow.mark_plain_links(text, PREFIX), PREFIX
    ),
}


@pytest.fixture
def wiki(data_dir):
    return tables.read(data_dir, "wiki_pages")


@pytest.fixture
def articles(wiki):
    return list(filter(slow_wiki.is_article, wiki))


@pytest.mark.parametrize("query", TEXT_QUERIES, ids=lambda query: query.__name__)
def test_text_query_matches_reference(spark, data_dir, wiki, query):
    reference_fn = TEXT_QUERIES[query]
    null_result = [None if value == "" else value for value in reference_fn("")]
    expected = [
        (p.page_id, *(null_result if p.wikitext is None else reference_fn(p.wikitext)))
        for p in wiki
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_build_articles(spark, data_dir, articles):
    expected = [
        (page.page_id, page.title, *slow_wiki.convert_page(page)) for page in articles
    ]
    assert_same_rows(pages.build_articles(spark, data_dir), expected)


def test_select_redirects(spark, data_dir, wiki):
    assert_same_rows(
        pages.select_redirects(spark, data_dir), slow_wiki.redirect_pairs(wiki)
    )


def test_canonical_titles(spark, data_dir, wiki):
    expected = [
        (p.page_id, p.redirect and slow.canonical_title(p.redirect)) for p in wiki
    ]
    assert_same_rows(markup.canonical_titles(spark, data_dir), expected)


def test_canonical_targets(spark, data_dir):
    expected = [
        (
            row.title,
            row.pos,
            slow.canonical_target(row.target, PREFIX),
            row.start,
            row.stop,
        )
        for row in tables.read(data_dir, "link_rows")
    ]
    assert_same_rows(markup.canonical_targets(spark, data_dir), expected)


def test_extract_link_spans(spark, data_dir):
    def parse_anchor_tags(tagged_text):
        text, links = "", []
        *segments, remainder = tagged_text.split("</a>")
        for segment in segments:
            before, opening, tag = segment.rpartition('<a href="')
            target, _, anchor = tag.partition('">')
            if opening and target and anchor and not set(target + anchor) & set("<>"):
                text += before + anchor
                target = slow.canonical_target(target, PREFIX)
                links.append((target, len(text) - len(anchor), len(text)))
            else:
                text += segment + "</a>"
        return text + remainder, links

    expected = [
        (
            row.text_id,
            *(
                (None, [])
                if row.tagged_text is None
                else parse_anchor_tags(row.tagged_text)
            ),
        )
        for row in tables.read(data_dir, "tagged_texts")
    ]
    assert_same_rows(markup.extract_link_spans(spark, data_dir), expected)


def test_article_sections(spark, data_dir, articles):
    expected = []
    for page in articles:
        text = slow.split_templates(slow.split_language_block(page.wikitext)[0])[0]
        sections = [[0, None, []]]
        for line in slow.strip_non_prose(text).split("\n"):
            trimmed = line.rstrip(" ")
            level = len(trimmed) - max(
                len(trimmed.lstrip("=")), len(trimmed.rstrip("="))
            )
            if level >= 2 and trimmed.strip("="):
                sections[-1][2].append("")
                sections.append(
                    [level, slow.convert(trimmed.strip("="), PREFIX)[0], [""]]
                )
            else:
                sections[-1][2].append(line)
        for section_no, (level, heading, lines) in enumerate(sections):
            body = slow.convert("\n".join(lines), PREFIX)
            expected.append((page.page_id, section_no, level, heading, *body))
    assert_same_rows(pages.article_sections(spark, data_dir), expected)


def expected_categories(page):
    assignments = slow.split_categories(slow.strip_non_prose(page.wikitext or ""))[1]
    parts = (assignment.partition("|") for assignment in assignments)
    sort_keys = {
        slow.canonical_title(name): key if pipe else None for name, pipe, key in parts
    }
    return {category: key for category, key in sort_keys.items() if category}


def test_category_members(spark, data_dir, wiki):
    expected = [
        (page.page_id, category, page.title, page.ns, sort_key)
        for page in wiki
        for category, sort_key in expected_categories(page).items()
    ]
    assert_same_rows(pages.category_members(spark, data_dir), expected)


def test_category_ancestors(spark, data_dir, wiki):
    parents = slow_wiki.group_by_key(
        (page.title.removeprefix("Category:"), parent)
        for page in wiki
        if page.ns == "14" and page.title.startswith("Category:")
        for parent in expected_categories(page)
    )
    expected = [
        (category, ancestor, distance + 1)
        for category in parents
        for ancestor, distance in slow_wiki.shortest_distances(
            parents, parents[category]
        ).items()
    ]
    assert_same_rows(pages.category_ancestors(spark, data_dir), expected)


def test_template_usage(spark, data_dir, articles):
    def parse_template_name(template):
        return slow.canonical_title(re.split("[|{}]", template[2:])[0].strip())

    uses_by_template = slow_wiki.group_by_key(
        (parse_template_name(template), (page.page_id, not is_closed, len(template)))
        for page in articles
        for template, is_closed in slow.split_templates(page.wikitext)[1]
    )
    expected = []
    for template_name, uses in uses_by_template.items():
        page_ids, unclosed_flags, lengths = zip(*uses)
        counts = (len(uses), len(set(page_ids)), sum(unclosed_flags), sum(lengths))
        expected.append((template_name, *counts))
    assert_same_rows(pages.template_usage(spark, data_dir), expected)


def test_markup_audit(spark, data_dir, articles):
    expected = []
    for page in articles:
        text, raw = slow_wiki.convert_page(page)[0], page.wikitext
        unclosed_chars = sum(
            len(t) for t, is_closed in slow.split_templates(raw)[1] if not is_closed
        )
        residual_markup_count = sum(
            map(text.count, ["}}", "{|", "|}", "==", "<!--", "''"])
        )
        if not text or unclosed_chars or residual_markup_count:
            expected.append(
                (
                    page.page_id,
                    page.title,
                    len(raw),
                    len(text),
                    unclosed_chars,
                    residual_markup_count,
                )
            )
    assert_same_rows(pages.markup_audit(spark, data_dir), expected)


def test_parse_pages(spark, data_dir):
    expected = [
        (export.export_id, *vars(slow_wiki.parse_page(export.page_xml)).values())
        for export in tables.read(data_dir, "page_exports")
    ]
    assert_same_rows(pages.parse_pages(spark, data_dir), expected)


def test_exports_are_converted_or_quarantined(spark, data_dir, tmp_path):
    exports = tables.read(data_dir, "page_exports")
    exports.sort(key=lambda export: (export.received_at, export.export_id))
    parsed = [(export, slow_wiki.parse_page(export.page_xml)) for export in exports]
    latest_pages = {page.page_id: page for _, page in parsed if page.status == "ok"}
    expected = slow_wiki.resolved_corpus(latest_pages.values())
    invalid_rows = [
        (e.export_id, page.status, e.page_xml)
        for e, page in parsed
        if page.status != "ok"
    ]
    for output in ("articles", "quarantine"):
        (tmp_path / output).mkdir()
        (tmp_path / output / "part-earlier").write_text("left by an earlier run")

    result_df = pages.process_exports_with_quarantine(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, [(page_id, *article) for page_id, article in expected.items()]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), invalid_rows)


def test_refresh_articles(spark, data_dir, wiki):
    edited = slow_wiki.apply_edits(wiki, tables.read(data_dir, "page_edits"))
    old = slow_wiki.resolved_corpus(wiki)
    new = slow_wiki.resolved_corpus(edited)
    expected = [
        (page_id, "removed", None, None, None) for page_id in old.keys() - new.keys()
    ]
    for page_id, article in new.items():
        change_type = (
            "added"
            if page_id not in old
            else "same" if old[page_id] == article else "changed"
        )
        expected.append((page_id, change_type, *article))
    assert_same_rows(pages.refresh_articles(spark, data_dir), expected)


def expected_validation_result(line):
    def matches_schema(value, **field_types):
        return type(value) is dict and all(
            type(value.get(k)) is t for k, t in field_types.items()
        )

    def matches_link_schema(link):
        has_valid_types = matches_schema(link, target=str, start=int, stop=int)
        return has_valid_types and all(
            -(2**31) <= link[key] < 2**31 for key in ("start", "stop")
        )

    try:
        record = json.loads(line or "")
    except ValueError:
        record = None
    if not matches_schema(record):
        return "malformed", None, None, None
    if not matches_schema(record, title=str, text=str, links=list) or not all(
        map(matches_link_schema, record["links"])
    ):
        return "bad_schema", None, None, None
    links = [(link["target"], link["start"], link["stop"]) for link in record["links"]]
    spans = sorted(link[1:] for link in links)
    in_bounds = all(0 <= start < stop <= len(record["text"]) for start, stop in spans)
    if not in_bounds or any(left[1] > right[0] for left, right in pairwise(spans)):
        return "bad_span", None, None, None
    return "ok", record["title"], record["text"], links


def test_json_lines_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    lines = [
        (row, expected_validation_result(row.json_line))
        for row in tables.read(data_dir, "corpus_lines")
    ]
    result_df = corpus.load_corpus(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, [(row.line_id, *expected) for row, expected in lines])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            (row.line_id, status, row.json_line)
            for row, (status, *_) in lines
            if status != "ok"
        ],
    )


def test_articles_round_trip_through_json_lines(spark, data_dir):
    lines = [row.value for row in corpus.to_json_lines(spark, data_dir).collect()]
    assert not any("\n" in line for line in lines)
    expected = [
        (a.title, a.text, a.links or []) for a in tables.read(data_dir, "articles")
    ]
    assert_same_rows(map(json.loads, lines), expected)


def split_top_level(text, separator):
    parts, brace_depth, bracket_depth = [[]], 0, 0
    for char in text:
        if char == separator and not brace_depth and not bracket_depth:
            parts.append([])
        else:
            parts[-1].append(char)
        brace_depth += (char == "{") - (char == "}")
        bracket_depth += (char == "[") - (char == "]")
    return ["".join(part) for part in parts]


def test_template_fields(spark, data_dir, articles):
    expected = []
    for page in articles:
        for use_no, (template, is_closed) in enumerate(
            slow.split_templates(page.wikitext)[1]
        ):
            template_name = slow.canonical_title(
                regex.split("[|{}]", template[2:])[0].strip()
            )
            fields = split_top_level(template[2:-2], "|")[1:] * is_closed
            positional_count = 0
            for field_no, field in enumerate(fields, 1):
                name, *value_parts = split_top_level(field, "=")
                positional_count += not value_parts
                name, value = (
                    (name, "=".join(value_parts))
                    if value_parts
                    else (str(positional_count), field)
                )
                row = (
                    page.page_id,
                    use_no,
                    field_no,
                    page.title,
                    template_name,
                    name.strip(),
                )
                value = value.strip()
                expected.append((*row, value, *slow.convert(value, PREFIX)))
    assert_same_rows(pages.template_fields(spark, data_dir), expected)


def test_link_repeat_mentions(spark, data_dir):
    mentions_by_article = slow_wiki.group_by_key(
        (article_id, pair) for article_id, _, *pair in slow_wiki.mentions(data_dir)
    )
    expected = []
    for article in tables.read(data_dir, "articles"):
        text = article.text or ""
        spans = [(link["start"], link["stop"]) for link in article.links or []]
        linked_offsets = {
            offset
            for start, stop in spans
            if None not in (start, stop) and 0 <= start < stop <= len(text)
            for offset in range(start, stop)
        }
        target_by_name = {article.title.replace("_", " "): PREFIX + article.title}
        target_by_name |= dict(
            reversed(mentions_by_article.get(article.article_id, []))
        )
        patterns = (
            rf"(?<![\pL\pN]){regex.escape(name)}(?![\pL\pN])"
            for name in target_by_name
            if name
        )
        matches = [
            m
            for pattern in patterns
            for m in regex.finditer(pattern, text, overlapped=True)
        ]
        for match in sorted(matches, key=lambda match: (match.start(), -match.end())):
            if linked_offsets.isdisjoint(range(*match.span())):
                linked_offsets.update(range(*match.span()))
                expected.append(
                    (
                        article.article_id,
                        *match.span(),
                        match[0],
                        target_by_name[match[0]],
                    )
                )
    assert expected
    assert_same_rows(mentions.link_repeat_mentions(spark, data_dir), expected)

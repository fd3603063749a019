"""Test the link, redirect, anchor and template reports against hand-computed results."""

from math import log

import pytest

from linkcorpus.queries import links, mentions, pages, redirects
from linkcorpus.queries.tables import PREFIX as W
from tests.support import tables
from tests.support.comparing import assert_same_rows


def make_article(article_id, title, text, *spans):
    article_links = [
        {"target": W + target, "start": start, "stop": stop}
        for target, start, stop in spans
    ]
    return article_id, title, text, article_links


@pytest.fixture(scope="module")
def small_wiki(tmp_path_factory):
    empty_spans = [
        (target, 0, 0) for target in ("Lion#Mane", "Big_cat", "Talk:Cat", "Loop")
    ]
    redirect_pairs = [
        *(("Kitty", "Cat"), ("Kitty", "Cat"), ("Kitty", "Toy"), ("Pussy_cat", "Kitty")),
        *(("Big_cat", "Lion"), ("Loop", "Loop"), ("Pup", "Dog#Young")),
    ]
    rows = {
        "articles": [
            make_article(1, "Cat", "fears hounds", ("Dog", 6, 12), ("Lion", 0, 0)),
            make_article(
                2, "Dog", "Fears a kitty, a lot\nnext", ("Kitty", 8, 13), *empty_spans
            ),
        ],
        "redirects": [
            (W + source, W + destination) for source, destination in redirect_pairs
        ],
        "link_rows": [
            ("Dog", 0, W + "Kitty", 0, 1),
            ("Dog", 1, W + "Cat", 2, 3),
            ("Ant", 0, W + "Pussy_cat#Fur", 0, 1),
            ("Ant", 1, W + "Loop", 2, 3),
            ("Ant", 2, W + "Kitty", 4, 5),
            ("Cat", 0, W + "Pup", 0, 1),
            ("Cat", 1, "elsewhere.example", 2, 3),
        ],
        "wiki_namespaces": [("0", ""), ("1", "Talk")],
    }
    return tables.write_all_tables(tmp_path_factory.mktemp("small"), rows)


EXPECTED = {
    links.wanted_pages: [("Lion", 3, 2, "Cat")],
    links.backlink_index: [
        (W + "Cat", 0, ["Ant", "Dog"]),
        (W + "Pussy_cat#Fur", 0, ["Ant"]),
        (W + "Loop", 0, ["Ant"]),
        (W + "Dog#Young", 0, ["Cat"]),
    ],
    redirects.redirect_audit: [
        (W + "Kitty", W + "Cat", "ok", 2, True, 2),
        (W + "Kitty", W + "Toy", "no_article", 1, True, 2),
        (W + "Pussy_cat", W + "Kitty", "double", 1, False, 0),
        (W + "Big_cat", W + "Lion", "no_article", 1, False, 0),
        (W + "Loop", W + "Loop", "self", 1, False, 1),
        (W + "Pup", W + "Dog#Young", "ok", 1, False, 1),
    ],
    redirects.apply_final_redirects: [
        ("Dog", 0, W + "Cat", 0, 1, 1),
        ("Dog", 1, W + "Cat", 2, 3, 0),
        ("Ant", 0, W + "Cat#Fur", 0, 1, 2),
        ("Ant", 1, W + "Loop", 2, 3, None),
        ("Ant", 2, W + "Cat", 4, 5, 1),
        ("Cat", 0, W + "Dog", 0, 1, 1),
        ("Cat", 1, "elsewhere.example", 2, 3, 0),
    ],
    mentions.entity_aliases: [
        ("Cat", "Cat", True, False, 0),
        ("Cat", "Kitty", False, True, 0),
        ("Cat", "kitty", False, False, 1),
        ("Dog", "Dog", True, False, 0),
        ("Dog", "hounds", False, False, 1),
    ],
    mentions.entity_context_terms: [
        (W + "Cat", 1, "a", 2, 1, 2 * log(2)),
        (W + "Cat", 2, "lot", 1, 1, log(2)),
        (W + "Cat", 3, "fears", 1, 2, 0.0),
        (W + "Dog", 1, "fears", 1, 2, 0.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, small_wiki, query):
    assert_same_rows(query(spark, small_wiki), EXPECTED[query])


def test_links_repeat_mentions_of_anchors_and_title(spark, tmp_path):
    text = "New York, York; New York Yorks xYork New Town York"
    rows = {
        "articles": [
            make_article(
                1,
                "New_Town",
                text,
                ("NYC", 0, 8),
                ("York", 10, 14),
                ("Other", 46, 50),
                ("X", 9, 99),
            ),
            make_article(2, "", "no names"),
            (3, "Empty", None, None),
        ],
        "redirects": [(W + "NYC", W + "New_York"), (W + "New_Town", W + "Elsewhere")],
    }
    expected = [
        (1, 16, 24, "New York", W + "New_York"),
        (1, 37, 45, "New Town", W + "New_Town"),
    ]
    assert_same_rows(
        mentions.link_repeat_mentions(spark, tables.write_all_tables(tmp_path, rows)),
        expected,
    )


def test_extracts_template_fields(spark, tmp_path):
    markup = "{{stub}} {{ info box |a| born = [[b|c]]=d |{{t|x=y}}||=}} {{open|z"
    input_dir = tables.write_all_tables(
        tmp_path,
        {"wiki_pages": [(1, "T", "0", None, markup), (2, "U", "1", None, markup)]},
    )
    fields = [
        ("1", "a", "a", []),
        ("born", "[[b|c]]=d", "c=d", [(W + "B", 0, 1)]),
        ("2", "{{t|x=y}}", "", []),
        ("3", "", "", []),
        ("", "", "", []),
    ]
    expected = [
        (1, 1, field_no, "T", "Info_box", *field)
        for field_no, field in enumerate(fields, 1)
    ]
    assert_same_rows(pages.template_fields(spark, input_dir), expected)

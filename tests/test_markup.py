"""Test the cleaning rules and link span extraction. The malformed markup is synthetic test data."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkcorpus.operators import cleaning, links
from linkcorpus.operators.pages import convert_markup
from tests.support import slow_markup as slow
from tests.support.comparing import assert_same_rows
from tests.support.tables import MARKUP_PIECES, random_markup

W = "W/"

EXAMPLES = [
    ("x\n[[de:X]]\n[[zh-min-nan:X]]", "x", []),
    ("[[de:X]] y", "de:X y", [("W/De:X", 0, 4)]),
    ("a{{x|{{y}}}}b{{{1}}}c{d}", "abc{d}", []),
    ("a <!-- {{ --> b", "a <!--", []),
    ("{{only}}", "", []),
    ("[[File:c.jpg|thumb|200px|A [[cat]] sits]]", "A cat sits.", [("W/Cat", 2, 5)]),
    ("[[file:c.jpg|Done.]]", "Done.", []),
    ("[[Image:c.jpg|thumb]]", "thumb.", []),
    ("[[File:c.jpg]]", "File:c.jpg", [("W/File:c.jpg", 0, 10)]),
    ("[[a│b]]", "b", [("W/A", 0, 1)]),
    (
        "a<!-- c -->b<ref name=n/>c<ref>r</ref>d<math>x</math>e<nowiki>n</nowiki>f",
        "abcdef",
        [],
    ),
    ("a<ref>x<br/>y</ref>b", "ayb", []),
    ("1 < 2 and 3 > 2", "1  2", []),
    ("== History ==\ntext", "History\ntext", []),
    (
        "[[:Category:Cats]] x[[Category:Pets|k]]",
        "Category:Cats x",
        [("W/Category:Cats", 0, 13)],
    ),
    (
        "a\n{| class=t\n|-\n! H1 !! H2\n|-\n| x || style=s | y\n|}\nb",
        "a\n\n\n H1 !! H2\n\n x \n y\n\nb",
        [],
    ),
    ("'''''a''''' '''b''' ''c'' \"\"d\"\"", 'a b "c" d', []),
    ("''\"q\"''", '"q"', []),
    ("''[[it's]]''", "''it's''", [("W/It's", 2, 6)]),
    ("\n a [sic] b[] &#91;\n", "a sic b [", []),
    (
        "&amp;lt; &#233; &#x20AC; &#XE9; &apos; &bogus;",
        "&lt; é € &#XE9; &apos; &bogus;",
        [],
    ),
    ("&eacute; [[b]]", "é b", [("W/B", 2, 3)]),
    ("[[&eacute;t&eacute;]]", "été", [("W/Été", 0, 3)]),
    ("See [http://x.example/a the site].", "See  the site.", [("x.example/a", 4, 13)]),
    (
        "[[cat]]s and [[big dog|dogs]]",
        "cats and dogs",
        [("W/Cat", 0, 3), ("W/Big_dog", 9, 13)],
    ),
    ("[[a|b|c]]", "c", [("W/A|b", 0, 1)]),
    ("[[ eBook  reader#Use |x]]", "x", [("W/EBook__reader#Use", 0, 1)]),
    ("a [http://x.example] b", "a  b", []),
    ("[http://x.example] [[B]]", "B", [("W/B", 0, 1)]),
    ("[[A|x\ny]]", "x\ny", [("W/A", 0, 3)]),
    ("[[A|x [http://u y]]]", "x  y", [("u", 2, 4)]),
    ("[[a [[b]]|c]]", "c", [("W/A_b", 0, 1)]),
    ('&lt;a href="u"&gt;t&lt;/a&gt;', '<a href="u">t</a>', []),
    ("x [[File:a|cap", "x File:a|cap", []),
    (
        "[[File:a.jpg]] see [[B|c]]",
        "File:a.jpg see c",
        [("W/File:a.jpg", 0, 10), ("W/B", 15, 16)],
    ),
    (
        "&#x1F600; [[b]] &#1; &#xD800; &#x110000;",
        "😀 b &#1; &#xD800; &#x110000;",
        [("W/B", 2, 3)],
    ),
    ("\x01forged\x02link\x03", "forgedlink", []),
    ("", "", []),
    (None, None, []),
]

RULES = {
    cleaning.strip_language_links: lambda text: slow.split_language_block(text)[0],
    cleaning.strip_templates: lambda text: slow.split_templates(text)[0],
    cleaning.inline_captions: slow.inline_captions,
    cleaning.strip_non_prose: slow.strip_non_prose,
    cleaning.strip_tags: slow.strip_tags,
    cleaning.flatten_headings: slow.flatten_headings,
    cleaning.strip_categories: lambda text: slow.split_categories(text)[0],
    cleaning.flatten_tables: slow.flatten_tables,
    cleaning.flatten_emphasis: slow.flatten_emphasis,
    cleaning.tidy_text: slow.tidy_text,
    cleaning.decode_entities: slow.decode_entities,
}

LINK_RULES = {
    links.mark_external_links: slow.mark_external_links,
    links.mark_piped_links: lambda text: slow.mark_piped_links(text, W),
    links.mark_plain_links: lambda text: slow.mark_plain_links(text, W),
}

OVERSIZED_CASES = {
    "long prose": ("word é " * 300_000, 2_099_999, 0),
    "many links": ("[[a|é]] " * 60_000, 119_999, 60_000),
    "deep templates": ("a" + "{{t|" * 5_000 + "}}" * 5_000 + "b", 2, 0),
    "sibling templates": ("{{" * 9 + "}}" * 9 + "{{t}}a" * 50_000, 50_000, 0),
    "many cells": ("a\n" + "| c " * 100_000, 4, 0),
    "unclosed embed": ("[[File:a" + "|b" * 100_000, 200_006, 0),
    "unclosed embeds": ("[[File:a|[[b]]" * 40_000, 320_000, 40_000),
    "language links before prose": (
        "a" + "\n[[de:b]]" * 50_000 + " c",
        250_003,
        50_000,
    ),
    "unclosed tags": ("<" * 200_000, 200_000, 0),
    "unclosed footnotes": ("<ref <!--" * 50_000, 450_000, 0),
    "unclosed external links": ("[http://a " * 50_000, 449_999, 0),
    "unclosed quotations": ("''\"a' " * 50_000, 299_999, 0),
    "many entities": ("&amp;" * 100_000, 100_000, 0),
    "long ruler": ("a\n" + "=" * 1_000_001 + "\nb", 5, 0),
    "ruler with a shorter one in reach": ("=" * 1_000_000 + " a " + "=" * 40, 1, 0),
    "heading of two rulers": ("=" * 600_001 + " a " + "=" * 400_000, 200_003, 0),
    "spaces in a heading": ("==a" + " " * 200_000 + "b", 200_004, 0),
}


def make_text_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


@pytest.fixture(scope="module")
def scrambled():
    """Generate random markup, about half from small token subsets to cover rare combinations."""
    rng = random.Random(1)
    subset_texts = (
        "".join(rng.choices(rng.sample(MARKUP_PIECES, 7), k=14)) for _ in range(8000)
    )
    brace_texts = (
        "".join(rng.choices(["{", "{{{{", "}", "}}}", "a"], k=30)) for _ in range(500)
    )
    heading_texts = (
        "".join(rng.choices(["=" * 31, "=" * 33, *"=a \n"], k=10)) for _ in range(1500)
    )
    heading_markers = [
        "=" * length for length in (1, 2, 32, 33, 63, 64, 65, 66, 129, 130)
    ]
    separators = ["", "a", " ", "\n", " \n ", "a\n", "\na"]
    long_heading_texts = (
        "".join(rng.choice(heading_markers) + rng.choice(separators) for _ in range(5))
        for _ in range(3000)
    )
    return [
        *(random_markup(rng, 25) for _ in range(8000)),
        *subset_texts,
        *brace_texts,
        *heading_texts,
        *long_heading_texts,
    ]


def test_examples_convert_to_text_and_links(spark):
    text_df = make_text_df(spark, [example[0] for example in EXAMPLES])
    expected = [(n, text, spans) for n, (_, text, spans) in enumerate(EXAMPLES)]
    assert_same_rows(convert_markup(text_df, prefix=W), expected)
    assert_same_rows(cleaning.clean_wikitext(text_df), [row[:2] for row in expected])


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_cleaning_rule_matches_reference_on_random_markup(spark, scrambled, rule):
    cleaned_df = rule(
        make_text_df(spark, [*scrambled, None]).selectExpr("text AS raw", "text")
    )
    assert_same_rows(
        cleaned_df, [*((text, RULES[rule](text)) for text in scrambled), (None, None)]
    )


def test_removes_embeds_without_keeping_captions(spark, scrambled):
    cleaned_df = cleaning.inline_captions(
        make_text_df(spark, scrambled), keep_captions=False
    )
    assert_same_rows(
        cleaned_df, enumerate(slow.inline_captions(text, False) for text in scrambled)
    )


@pytest.mark.parametrize("rule", LINK_RULES, ids=lambda rule: rule.__name__)
def test_link_rule_matches_reference_on_random_markup(spark, scrambled, rule):
    marked_df = rule(make_text_df(spark, scrambled).selectExpr("text AS raw", "text"))
    expected = [
        (text, *slow.parse_marked_text(LINK_RULES[rule](text), W)) for text in scrambled
    ]
    assert_same_rows(links.extract_link_spans(marked_df, prefix=W), expected)


def test_full_conversion_matches_reference_on_random_markup(spark, scrambled):
    expected = []
    for text in scrambled:
        try:
            expected.append((text, *slow.convert(text, W)))
        except slow.BrokenLink:
            continue
    assert len(expected) > 0.95 * len(scrambled)
    text_df = make_text_df(spark, [row[0] for row in expected]).selectExpr(
        "text AS raw", "text"
    )
    assert_same_rows(convert_markup(text_df, prefix=W), expected)


def assert_valid_spans(spark, texts):
    raw_and_plain_df = cleaning.clean_wikitext(
        make_text_df(spark, texts).selectExpr("*", "text AS plain"), "plain"
    )
    for row in convert_markup(raw_and_plain_df, prefix=W).collect():
        offsets = [
            0,
            *(offset for link in row.links for offset in link[1:]),
            len(row.text),
        ]
        assert offsets == sorted(offsets)
        assert all(link.start < link.stop for link in row.links)
        assert row.text == row.plain
        text_and_targets = row.text + "".join(link.target for link in row.links)
        assert not set(text_and_targets) & set("\x01\x02\x03\x04\x05")


def test_spans_are_valid_when_rules_truncate_links(spark, scrambled):
    assert_valid_spans(spark, scrambled)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_PIECES) | st.text(max_size=3)).map("".join),
        min_size=30,
    )
)
def test_spans_are_valid_for_arbitrary_text(spark, texts):
    assert_valid_spans(spark, texts)


@pytest.mark.parametrize("kind", OVERSIZED_CASES)
def test_oversized_pages_are_fully_cleaned_within_time_limit(spark, kind):
    markup, length, link_count = OVERSIZED_CASES[kind]
    start_time = time.monotonic()
    sizes_df = convert_markup(make_text_df(spark, [markup])).selectExpr(
        "length(text)", "size(links)"
    )
    assert_same_rows(sizes_df, [(length, link_count)])
    assert time.monotonic() - start_time < 20


def test_titles_are_canonicalized(spark):
    expected_titles = {
        " eBook reader#Use ": "EBook_reader#Use",
        "_\xa0élan_\t": "Élan_",
        "ßx": "ßx",
        "ǅx": "ǅx",
        "\U00010428a": "\U00010400a",
        "a  b%20": "A__b%20",
        "": "",
        None: None,
    }
    canonical_df = links.canonical_titles(make_text_df(spark, expected_titles), "text")
    assert_same_rows(canonical_df, enumerate(expected_titles.values()))


def test_supports_arbitrary_prefix_and_column_name(spark):
    prefix = "https://w.example/''$1\\&amp;${x}/"
    df = spark.createDataFrame([("[[a]]", 1)], "`odd.name` string, draft int")
    converted_df = convert_markup(df, "odd.name", prefix)
    assert converted_df.columns == ["draft", "odd.name", "links"]
    assert_same_rows(converted_df, [(1, "a", [(prefix + "A", 0, 1)])])

"""Test main text extraction on synthetic web pages."""

import random
from itertools import product

import pytest

from linkcorpus.llm import html_extraction
from linkcorpus.llm.html_extraction import (
    TokenWeights,
    best_run,
    extract_main_text,
    learn_weights,
    extract_page_text,
    self_labelled_pages,
    score_tokens,
)
from linkcorpus.llm.html_features import block_features
from linkcorpus.llm.html_tokens import Page
from tests.llm.sites import SITES
from tests.llm.support import documents
from tests.support.comparing import assert_same_rows

SENTENCE = "This sentence of the story runs on for a dozen words or so."
COMMENT_TEXT = " ".join(["Readers talk at length about other things."] * 12)
STORY = f"<h1>Title</h1><p>{SENTENCE} {SENTENCE}<p>See <a href='/x'>this</a>.</p><p>End.</p>"
STORY_TEXT = f"Title\n{SENTENCE} {SENTENCE}\nSee this.\nEnd."
LINKS = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 6 + "</ul>"
ADVERT = "<div class='ad-slot'><div><p>Buy this now, says our sponsor.</p></div></div>"

LAYOUTS = [
    f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style></head>
    <body class="has-sidebar"><header><h1>Site</h1><p>{SENTENCE}</p></header><nav>{LINKS}</nav>
    <div id="cookieNotice">{COMMENT_TEXT}</div>
    <main><article>{STORY}<footer>Filed under things</footer></article>
    <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
    <aside><p>{COMMENT_TEXT}</p></aside><form><label>Mail</label><textarea>x</textarea></form>""",
    f"<div>{LINKS}</div><div><div>{STORY}</div></div><div>{LINKS}</div><div>All rights kept</div>",
    f"<div class='post-body'>{STORY.replace('<p>', ADVERT + '<p>')}</div><p class=comment>{COMMENT_TEXT}",
    f"<table><tr><td>{LINKS}<td>{STORY}</table><div class='footer'>{SENTENCE}",
    f"<form><div class='content-sidebar-wrap'><article>{STORY}</article></div></form>",
    f"<article>{STORY}<article>{COMMENT_TEXT}</article></article><article>{COMMENT_TEXT}</article>",
    f'<nav>{LINKS}</nav><article class="post comments-open">{STORY}</article>',
    f'<article class="post social-science">{STORY}</article><footer>{SENTENCE}</footer>',
    f'<main><section id="binary-search">{STORY}</section></main>',
    f"<div>{LINKS}</div><div>{STORY}</div><div><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>",
    f"<body><div>{STORY}</div><div>{COMMENT_TEXT}</div></body>",
]

# Article content whose markup resembles boilerplate but must be kept.
BOILERPLATE_LOOKALIKES = [
    '<section id="legal-history"><p>{}</p></section>',
    '<h2 id="side-effects">{}</h2>',
    '<p class="text-navy">{}</p>',
    '<pre><code><span class="hljs-comment">{}</span></code></pre>',
    '<p><a title="a hidden gem" href="/">{}</a></p>',
]

PAGES = dict.fromkeys(LAYOUTS, STORY_TEXT) | {
    "<article><header><h1>Title</h1><i>By Someone</i></header><p>One.</article>": "Title\nOne.",
    "<ARTICLE><P> a\n\t<B>b</B>c<br>d < e": "a bc\nd < e",
    "<p>&amp;amp; &#x1F600;&eacute;&nbsp;&lt;p&gt;": "&amp; 😀é <p>",
    """<p title="a > b">a<script>"</p>"</script><!-- <p>x -->b<i hidden>c</i></p></div><p""": "ab",
    f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>": "",
    LINKS: "",
    "plain text": "plain text",
    "": "",
    None: "",
    f"<article>{f'<p>{SENTENCE}' * 20_000}": "\n".join([SENTENCE] * 20_000),
    "<div>" * 20_000 + "deep" + "</p><!--" * 20_000: "deep",
    "a &#" + "9" * 5000 + ";" + "<a b='" * 20_000: "a �",
    "a &#" + "0" * 5000 + "233;": "a é",
    "<article><header><h1>T</h1><p>A lead.</p></header><p>One.</article>": "T\nA lead.\nOne.",
    f"<article><h2><a href=/>Linked title</a></h2><p>{SENTENCE}": f"Linked title\n{SENTENCE}",
    f"<article><p>{SENTENCE}</p></article><div>{f'<p>{COMMENT_TEXT}</p>' * 9}</div>": SENTENCE,
}
for part in BOILERPLATE_LOOKALIKES:
    last = f"<article>{STORY}{part.format('Kept too')}"
    PAGES[f"{last}</article>"] = f"{STORY_TEXT}\nKept too"
    PAGES[f"{last}<p>{SENTENCE}</p></article>"] = f"{STORY_TEXT}\nKept too\n{SENTENCE}"


def make_pages_df(spark, pages, *extra_columns):
    return (
        documents(spark, pages)
        .toDF("page_id", "html")
        .selectExpr("*", *(f"1 AS {c}" for c in extra_columns))
    )


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return learn_weights(
        self_labelled_pages(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    )


def test_best_run_returns_earliest_ending_maximum_subarray():
    rng = random.Random(0)
    for trial in range(500):
        scores = [rng.randint(-4, 3) for _ in range(trial % 25)]
        runs = [
            slice(start, stop)
            for stop in range(len(scores) + 1)
            for start in range(stop, -1, -1)
        ]
        assert best_run(scores) == max(runs, key=lambda run: sum(scores[run]))
    assert best_run([2, -5, 1, 1, -5, 2]) == slice(0, 1)


def test_scores_are_positive_for_words_and_negative_for_tags(weights):
    for page in map(Page, LAYOUTS):
        scores = score_tokens(page, *weights.chances(block_features(page)))
        assert max(scores[::2]) < 0 < min(scores[1::2])


def test_extracts_main_text_across_layouts(spark, weights):
    pages = [*enumerate(PAGES), (None, "plain text"), (None, "plain text")]
    actual = extract_main_text(make_pages_df(spark, pages, "text", "computed"), weights)
    assert_same_rows(
        actual.drop("html"), [(page_id, 1, PAGES[html]) for page_id, html in pages]
    )


@pytest.mark.parametrize("name", SITES)
def test_extracts_main_text_from_common_site_builders(weights, name):
    html, expected_text = SITES[name]
    assert extract_page_text(html, weights) == expected_text


def test_unseen_layouts_require_trained_weights_and_maximum_subarray_scan(
    weights, monkeypatch
):
    blurb = "<div><p>Our shop is open on Sundays.</p></div>"
    templates = [
        f"<div>{LINKS}</div><div>%s</div><div>{LINKS}</div>{blurb}",
        f"{blurb}<div>{LINKS}</div><div><div>%s</div></div>",
        f"<table><tr><td>{blurb}{LINKS}</td><td>%s</td></tr></table>",
        f"<div id=page><div class=text>%s</div><div class=related>{LINKS}</div>{blurb}</div>",
        f"<main><article>%s</article><div class=comment-thread><p>{COMMENT_TEXT}</p></div></main>",
        f"<div class=cookie-wall>{COMMENT_TEXT}</div><section>%s</section><aside><p>{COMMENT_TEXT}</p></aside>",
    ]

    def compute_accuracy(weights):
        matches = []
        for template, num_lines, separator in product(
            templates, range(2, 7), ["", ADVERT]
        ):
            lines = [f"Part {number}. {SENTENCE}" for number in range(num_lines)]
            html = template % separator.join(f"<p>{line}</p>" for line in lines)
            matches.append(extract_page_text(html, weights) == "\n".join(lines))
        return sum(matches) / len(matches)

    assert compute_accuracy(weights) >= 0.95
    assert compute_accuracy(TokenWeights()) <= 0.5
    monkeypatch.setattr(
        html_extraction, "best_run", lambda scores: slice(0, len(scores))
    )
    assert compute_accuracy(weights) <= 0.6


def test_learns_layout_without_markup_hints_from_labelled_pages(spark):
    def make_labelled_page(number):
        lines = [f"Line {n} of story {number}." for n in range(2 + number % 4)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<table><tr><td>{COMMENT_TEXT}</td></tr></table>{body}<pre>{SENTENCE}</pre>",
            "\n".join(lines),
        )

    training_rows = [*map(make_labelled_page, range(200)), (None, "a"), ("a", None)]
    weights = learn_weights(
        spark.createDataFrame(training_rows, "html string, text string").coalesce(2)
    )
    held_out = [make_labelled_page(number) for number in range(200, 220)]
    pages = make_pages_df(spark, [(0, html) for html, _ in held_out]).drop("page_id")
    assert_same_rows(extract_main_text(pages, weights), held_out)
    assert not set(extract_main_text(pages, TokenWeights()).collect()) & set(held_out)


def test_handles_empty_input(spark):
    pages = make_pages_df(spark, [])
    assert (
        extract_main_text(pages, learn_weights(self_labelled_pages(pages))).collect()
        == []
    )

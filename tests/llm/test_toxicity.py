"""Tests for fuzzy matching, context features and toxicity model training on synthetic insults."""

import random
import string
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from linkcorpus.llm.levenshtein import TermTrie
from linkcorpus.llm.toxic_terms import Lexicon, Term, learn_lexicon
from linkcorpus.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    extract_text_features,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support.comparing import assert_same_rows

INSULTS = ["nitwit", "blockhead", "dunce", "tölpel"]
HANDCRAFTED_MODEL = ToxicityModel(
    Lexicon(tuple(map(Term, INSULTS)), innocent=frozenset({"dance"}))
)

ABUSIVE = [
    "You nitwit.",
    "you are a BLOKHEAD!!",
    "What a n1tw1t, what a duuuunce, what a tölple.",
    "you *block​head*",
    "I said you are a dunce",
    'A 5" nail, you dunce.\nA 6" one.',
    "“Fine,” you nitwit, “have it your way.”",
    '"You nitwit."',
    "'You nitwit, you blockhead' and that is all there is to it",
    "> you nitwit, you dunce",
    "She said it's late, but you're a nitwit and the dogs' dunce",
]
HARMLESS = [
    'The letter read "you nitwit, you blockhead" and nothing else.',
    "Sie las „du bist ein Tölpel“ vor.",
    "> you nitwit, you dunce\nPlease stay polite.",
    "He shouted 'you nitwit, you're a dunce' and left.",
    "‘You nitwit, you blockhead,’ the caller said.",
    'The note read:\n"You nitwit,\nyou blockhead,\nyou dunce."',
    "Il a dit : « toi, nitwit, toi, dunce ».",
    "Sam wrote:\n> you nitwit\n> you dunce",
    "The word blockhead is older than the term nitwit.",
    "You dance, you dance, you dance.",
    "you knit with a block of lead",
]


@cache
def distance(a, b):
    if not (a and b):
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[1::-1] == b[:2]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


@pytest.mark.parametrize("letters", [28, 29, 40, 59])
def test_trie_matches_terms_within_max_edit_distance(letters):
    rng = random.Random(0)
    long_term = ("ab" * 30)[:letters]
    terms = sorted(
        {
            long_term,
            *("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(80)),
        }
    )
    max_edits = [2 if len(term) > 9 else rng.randrange(3) for term in terms]
    words = ["".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(500)]
    words += [
        long_term,
        long_term + "ab",
        long_term[:-2],
        long_term + "aba",
        "é" + long_term[1:],
        "a" * 99,
    ]
    expected = [
        [word_idx, term_idx, distance(word, term)]
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if distance(word, term) <= max_edits[term_idx]
    ]
    assert sorted(TermTrie(terms, max_edits).matches(words).T.tolist()) == expected
    assert TermTrie([], []).matches(words).size == 0


def test_very_long_term_requires_exact_match():
    trie = TermTrie(["ab", "x" * 500], [1, 2])
    assert trie.matches(["x" * 499, "x" * 500]).T.tolist() == [[1, 1, 0]]


def slow_features(lines):
    """Compute reference features word by word from (prefix, [(quote mark, words), ...]) lines."""
    words, quote_spans = [], []
    for line_idx, (prefix, passages) in enumerate(lines):
        line_start = len(words)
        for mark, passage_words in passages:
            if mark and not prefix:
                quote_spans.append((mark, len(words), len(words) + len(passage_words)))
            words += passage_words
        if prefix:
            start = (
                quote_spans.pop()[1]
                if line_idx and lines[line_idx - 1][0]
                else line_start
            )
            quote_spans.append((">", start, len(words)))
    quoted = {pos: (mark, a, b) for mark, a, b in quote_spans for pos in range(a, b)}

    context_totals = dict.fromkeys(["plain", "directed", "quoted", "attributed"], 0)
    unattributed = {}
    for pos, word in enumerate(words):
        before = words[max(pos - 4, 0) : pos]
        after = words[pos + 1 : pos + 5]
        context = (
            "quoted"
            if pos in quoted
            else "directed" if "you" in before + after else "plain"
        )
        if "said" in before and "you" not in before + after:
            context = "attributed"
        if pos in quoted:
            mark, start, stop = quoted[pos]
            has_reply = mark == ">" and len(words) - len(quoted) >= 3
            if (
                has_reply
                or "said" in words[max(start - 4, 0) : start] + words[stop : stop + 4]
            ):
                context = "attributed"
        strength = {"nitwit": 1, "DUNCE!!": 1, "nitwitt": 0.75}.get(word, 0)
        context_totals[context] += strength
        unattributed[pos] = strength * (context != "attributed")
    burst = max(
        (
            sum(unattributed.get(pos + step, 0) for step in range(50))
            for pos in unattributed
        ),
        default=0,
    )
    density = sum(unattributed.values()) / (1 + len(words) / 100)
    return [1, *np.log1p([*context_totals.values(), burst, density])]


def test_features_match_word_by_word_reference():
    rng = random.Random(2)
    vocabulary = ["nitwit", "nitwitt", "DUNCE!!", "dance", "you", "said", *"abcdefghé"]

    def make_passage():
        return rng.choice(["", "", '"', "'"]), rng.choices(
            vocabulary, k=rng.randint(1, 14)
        )

    def render_line(prefix, passages):
        sep = " " if prefix else rng.choice([" ", ",\n"])
        return prefix + " ".join(
            mark + sep.join(words) + mark for mark, words in passages
        )

    texts = [
        [
            (rng.choice(["", "", "> "]), [make_passage() for _ in range(1 + n % 3)])
            for _ in range(n % 7)
        ]
        for n in range(600)
    ]
    rendered = pa.array(
        "\n".join(render_line(*line) for line in lines) for lines in texts
    )
    assert np.allclose(
        extract_text_features(HANDCRAFTED_MODEL.lexicon, rendered),
        [*map(slow_features, texts)],
    )


def test_lexicon_learns_all_terms_including_rare_and_long_ones(spark):
    rng = random.Random(3)
    insults = {"".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(12_000)}
    insults |= {"nitwitdunce" * 3 + "brained", "ab" * 50}
    tokens = rng.sample([*insults] * 8, 8 * len(insults))
    rows = [
        (" ".join(tokens[pos : pos + 100]), True) for pos in range(0, len(tokens), 100)
    ]
    rows += [
        (" ".join(map("".join, product("bcdfghjklm", "aeiou", "nprstvwxyz"))), False)
    ] * 2000
    labelled_df = spark.createDataFrame(pa.table([*zip(*rows)], ["text", "toxic"]))
    assert {term.text for term in learn_lexicon(labelled_df).terms} == insults


def test_distinguishes_abuse_from_quotation(spark):
    toxic_texts = [*ABUSIVE, prose(0, 200_000) + "you nitwit, you dunce"]
    rows = [*enumerate(toxic_texts + HARMLESS), *EDGE_CASE_ROWS]
    scored = score_toxicity(
        documents(spark, rows, "Score", "computed"), HANDCRAFTED_MODEL
    ).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    expected = [
        (doc_id, text, "computed", int(text in toxic_texts)) for doc_id, text in rows
    ]
    assert_same_rows([(*row[:3], row.predicted) for row in scored], expected)


def test_trained_model_detects_unseen_misspellings_and_is_robust_to_duplicates(spark):
    rng = random.Random(1)

    def make_text(doc_id, transform=str):
        words = split_words(prose(doc_id, 80))
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(80), transform(rng.choice(INSULTS)))
        return " ".join(words)

    def misspell(word):
        pos = rng.randrange(len(word))
        return word[:pos] + rng.choice(["", "x", word[pos] * 2]) + word[pos + 1 :]

    rows = [(n, make_text(n)) for n in range(600)]
    rows += [(1000 + 5 * n, "you dunce sat on my harmonica") for n in range(300)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1)
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS, "toxic", "term"), labels
    )
    assert {term.text for term in model.lexicon.terms} == set(INSULTS)

    test_df = documents(
        spark, [(n, make_text(n, misspell) + " harmonica") for n in range(600, 900)]
    )
    is_correct = [
        row.predicted == (row.doc_id % 5 == 0)
        for row in score_toxicity(test_df, model).collect()
    ]
    assert np.mean(is_correct) >= 0.99


@pytest.mark.parametrize("rows", [[], [(1, "you nitwit"), (2, None)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"))
    )
    assert_same_rows(scored_df.drop("score"), [(*row, 0) for row in rows])

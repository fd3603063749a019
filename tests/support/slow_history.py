"""Pure-Python reference implementations of the page history jobs."""

import re
from collections import Counter
from datetime import UTC, datetime
from types import SimpleNamespace
from xml.etree import ElementTree

import regex

from tests.support import slow_wiki

NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)


def histories(page_elements):
    """Return each page's deduplicated revisions, sorted by timestamp and revision ID."""
    revisions = {}
    for page in map(ElementTree.fromstring, page_elements):
        for element in page.findall("revision"):
            text = element.find("text")
            author_id = element.findtext("contributor/id")
            revision = SimpleNamespace(
                rev_id=int(element.findtext("id")),
                page_id=int(page.findtext("id")),
                title=page.findtext("title").replace(" ", "_"),
                ns=page.findtext("ns"),
                edited_at=datetime.fromisoformat(element.findtext("timestamp")),
                author=element.findtext(
                    "contributor/username", element.findtext("contributor/ip")
                ),
                author_id=author_id and int(author_id),
                wikitext=(
                    None
                    if text is None or "deleted" in text.attrib
                    else text.text or ""
                ),
            )
            revisions[revision.edited_at, revision.rev_id] = revision
    return slow_wiki.group_by_key(
        (r.page_id, r) for _, r in sorted(revisions.items())
    ).values()


def page_revisions(pages):
    for history in pages:
        prev_length = 0
        for rev_number, r in enumerate(history, 1):
            length = None if r.wikitext is None else len(r.wikitext)
            length_delta = (
                None if None in (length, prev_length) else length - prev_length
            )
            metadata = r.edited_at, r.author, r.author_id
            yield r.rev_id, r.page_id, r.title, r.ns, rev_number, *metadata, length, length_delta
            prev_length = length


def find_reverts(pages):
    for history in pages:
        last_seen, reverts, reverted_by = {}, {}, {}
        for index, revision in enumerate(history):
            match_index = last_seen.get(revision.wikitext, index)
            if index - match_index > 1:
                reverts[index] = history[match_index].rev_id, index - match_index - 1
                for reverted_index in range(match_index + 1, index):
                    reverted_by.setdefault(reverted_index, revision.rev_id)
            if revision.wikitext is not None:
                last_seen[revision.wikitext] = index
        for index in reverts.keys() | reverted_by.keys():
            ids = history[index].rev_id, history[index].page_id
            yield *ids, *reverts.get(index, (None, 0)), reverted_by.get(index)


def corpus_as_of(pages):
    snapshot = {}
    for history in pages:
        if eligible := [
            r for r in history if r.wikitext is not None and r.edited_at <= NEW_YEAR
        ]:
            latest = snapshot[eligible[-1].page_id] = eligible[-1]
            match = re.match(
                r"[ \t\n]*#redirect[ \t\n]*:?[ \t\n]*\[\[([^][]*)]]",
                latest.wikitext,
                re.I,
            )
            latest.redirect = match and match[1].split("|")[0].removeprefix(":")
    for page_id, article in slow_wiki.resolved_corpus(list(snapshot.values())).items():
        yield page_id, snapshot[page_id].rev_id, *article


def text_authorship(pages):
    for history in pages:
        revisions = [r for r in history if r.wikitext is not None]
        tokenized = [
            regex.findall(r"[\p{L}\p{N}]+", r.wikitext) for r in revisions
        ] or [[]]
        ngram_size, first_seen = min(len(tokenized[-1]), 3), {}
        ngrams = [
            [*zip(*(tokens[i:] for i in range(ngram_size)))] for tokens in tokenized
        ]
        for rev_index, rev_ngrams in enumerate(ngrams):
            for ngram in rev_ngrams:
                first_seen.setdefault(ngram, rev_index)
        token_counts = Counter(
            min(
                first_seen[ngram]
                for ngram in ngrams[-1][max(pos - ngram_size + 1, 0) : pos + 1]
            )
            for pos in range(len(tokenized[-1]))
        )
        for rev_index, count in token_counts.items():
            r, share = revisions[rev_index], count / len(tokenized[-1])
            yield r.rev_id, r.page_id, r.title, r.edited_at, r.author, count, share

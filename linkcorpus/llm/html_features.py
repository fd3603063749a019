"""Extract features for each block of a page. Feature weights are learned during training.

Features cover the block's text statistics, the tags, classes and ids of its ancestors, and its
position relative to the *content start*: the headline, or else the first prose marked up as content.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

from linkcorpus.llm.html_tokens import CONTAINERS, HEADINGS, Block, Element, Page

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ENDS_SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)]?\s*\Z""")
_LENGTH_BUCKETS = (3, 8, 20, 60)
_MAX_ANCESTOR_FEATURES = 48

_TAG_ALIASES = {"h4": "h3", "h5": "h3", "h6": "h3", "caption": "th", "dt": "th"}
_CONTENT_TAGS = ("article", "main")
_BOILERPLATE_TAGS = ("aside", "footer", "nav")
_HEADER_TAGS = ("header", "hgroup")
_CONTAINER_TAGS = ("body", "center", "div", "form", "section", "td")


def backoff_feature(feature: str) -> str:
    """Return the fallback for a feature that was rare in training: its prefix without the value."""
    return feature.partition(" ")[0]


@lru_cache(maxsize=4096)
def _element_features(tag: str, names: tuple[str, ...]) -> tuple[str, ...]:
    """Build features from an element's tag and its class and id names.

    Single-word names share a feature across element types; words of longer names are scoped by type.
    """
    if tag in ("article", "section"):
        element_type = tag
    else:
        element_type = (
            "box" if tag in CONTAINERS else "heading" if tag in HEADINGS else "text"
        )
    features = [f"in {_TAG_ALIASES.get(tag, tag)}"]
    for name in names:
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if len(words) == 1 and (element_type, name[0]) != ("heading", "#"):
            features.append(f"named {words[0]}")
        else:
            features += (f"{element_type}{name[0]} {word}" for word in words)
    return tuple(features)


def _is_prose(block: Block) -> bool:
    return 2 * block.n_linked < block.n_words and bool(
        _ENDS_SENTENCE.search(block.text[-2:])
    )


def _classify_zones(page: Page) -> dict[Element, str]:
    """Classify elements by semantic tags as ``content``, ``margin`` (boilerplate) or ``plain``."""
    zones = {None: "plain"}
    for element in page.elements:
        zone = zones[element.parent]
        if element.tag in _BOILERPLATE_TAGS or zone == "margin":
            zone = "margin"
        elif element.tag in _CONTENT_TAGS:
            zone = "content"
        elif (
            element.tag == "header" and zone == "plain" and element.parent.tag == "body"
        ):
            zone = "margin"
        zones[element] = zone
    return zones


def _count_prose_words_after(page: Page) -> list[int]:
    """Count the prose words between each block and the next ``h1`` or link list."""
    word_counts = [0]
    for next_block, block in pairwise(reversed(page.blocks)):
        in_link_list = all(b.n_linked == b.n_words for b in (block, next_block))
        is_boundary = in_link_list or next_block.element.block.tag == "h1"
        word_counts.append(
            0
            if is_boundary
            else word_counts[-1] + next_block.n_words * _is_prose(next_block)
        )
    return word_counts[::-1]


def _find_story_headings(page: Page, zones: dict[Element, str]) -> dict[int, int]:
    """Find headings that share a container with multiple paragraphs in the ``plain`` zone.

    Returns a mapping from each heading's block index to the word count of those paragraphs.
    """
    paragraph_stats = defaultdict(lambda: (0, 0))
    prose_parent = None
    story_word_counts = {}
    for i, block in reversed([*enumerate(page.blocks)]):
        element = block.element.block
        if element.tag not in HEADINGS:
            if _is_prose(block):
                prose_parent = element.parent if zones[element] == "plain" else None
                n_paragraphs, n_words = paragraph_stats[prose_parent]
                paragraph_stats[prose_parent] = (
                    n_paragraphs + 1,
                    n_words + block.n_words,
                )
        elif prose_parent and paragraph_stats[prose_parent][0] > 1:
            container = (
                element.parent.parent
                if element.parent.tag in _HEADER_TAGS
                else element.parent
            )
            if container in (prose_parent, prose_parent.parent):
                story_word_counts[i] = paragraph_stats[prose_parent][1]
    return story_word_counts


def _find_content_start(page: Page) -> tuple[str, int] | None:
    """Return the kind and index of the block most likely to start the main text, if any."""
    zones = _classify_zones(page)
    indices_by_kind = defaultdict(list)
    for i, block in enumerate(page.blocks):
        tag = (
            block.element.block.tag if block.element.block.tag in ("h1", "h2") else "p"
        )
        if tag != "p" or block.n_linked < block.n_words:
            indices_by_kind[f"{zones[block.element]}-{tag}"].append(i)
    candidates = {
        kind: indices[0]
        for kind, indices in indices_by_kind.items()
        if kind != "plain-h1"
    }
    if indices_by_kind["plain-h1"]:
        # An h1 in the plain zone may be the site name, which is followed by little or no prose.
        prose_word_counts = _count_prose_words_after(page)
        best_idx = max(indices_by_kind["plain-h1"], key=prose_word_counts.__getitem__)
        candidates["plain-h1" if prose_word_counts[best_idx] else "lone-h1"] = best_idx
    if candidates.get("content-p", len(page.blocks)) < candidates.get("content-h2", 0):
        del candidates["content-h2"]
    # Teasers and comments often use <article> tags even when the main story does not.
    story_word_counts = (
        _find_story_headings(page, zones) if "content-h1" not in candidates else {}
    )
    if candidates.get("plain-h1") in story_word_counts:
        return "plain-h1", candidates["plain-h1"]
    if "content-p" in candidates and not {"content-h2", "plain-h1"} & candidates.keys():
        content_parent = page.blocks[candidates["content-p"]].element.block.parent
        n_content_words = sum(
            b.n_words for b in page.blocks if b.element.block.parent is content_parent
        )
        for i in indices_by_kind["plain-h2"]:
            if (
                i < candidates["content-p"]
                and story_word_counts.get(i, 0) > n_content_words
            ):
                return "plain-h2", i
    kinds_by_priority = (
        "content-h1",
        "content-h2",
        "plain-h1",
        "content-p",
        "plain-h2",
        "lone-h1",
    )
    return next(
        ((kind, candidates[kind]) for kind in kinds_by_priority if kind in candidates),
        None,
    )


def _ancestor_distances(page: Page, start_idx: int) -> dict[Element, int]:
    """Map each ancestor of the content start to its distance above the nearest prose container.

    Distances are clamped to 0-2, except that ancestors above a content tag get 3.
    """
    ancestors = [*page.blocks[start_idx].element.outwards()]
    first_prose = next(filter(_is_prose, page.blocks[start_idx + 1 :]), page.blocks[-1])
    prose_ancestors = set(first_prose.element.outwards())
    container_depth = next(
        depth
        for depth, element in enumerate(ancestors)
        if element.tag in _CONTENT_TAGS
        or element in prose_ancestors
        and element.tag in _CONTAINER_TAGS
    )
    distances, is_above_content = {}, False
    for depth, element in enumerate(ancestors):
        distances[element] = (
            3 if is_above_content else min(max(depth - container_depth, 0), 2)
        )
        is_above_content |= element.tag in _CONTENT_TAGS
    return distances


def _container_density_features(page: Page) -> dict[Element, str]:
    """Encode the text line counts of each element's container and of its densest outer container."""
    containers = {}
    for element in page.elements:
        is_container = (
            element.tag in _CONTAINER_TAGS + _CONTENT_TAGS + _BOILERPLATE_TAGS
        )
        containers[element] = element if is_container else containers[element.parent]
    text_elements = (
        block.element for block in page.blocks if 2 * block.n_linked < block.n_words
    )
    line_counts = Counter(
        containers[element]
        for element in text_elements
        if element.block.tag not in HEADINGS
    )
    max_counts = {None: 0}
    for element in page.elements:
        max_counts[element] = max(max_counts[element.parent], line_counts[element])
    return {
        e: f"{min(line_counts[container], 3)}-{min(max_counts[container.parent], 2)}"
        for e, container in containers.items()
    }


class _PathState(NamedTuple):
    """Where a DOM path diverges from the content start's, the branch tag, and accumulated features."""

    fork: str
    branch: str
    features: tuple[str, ...]


def block_features(page: Page) -> list[tuple[str, ...]]:
    """Return a tuple of features for each block of the page."""
    start_kind, start_idx = _find_content_start(page) or ("none", -1)
    distances = _ancestor_distances(page, start_idx) if start_idx >= 0 else {}
    section_parents = {
        element.parent for element in distances if element.tag == "section"
    }
    path_states = {None: _PathState("", "", ())}
    for element in page.elements:
        fork, branch, features = path_states[element.parent]
        element_features = _element_features(element.tag, element.names)
        if element in distances:
            # Ancestors of the content start are mostly layout wrappers, so weight them separately.
            element_features = [
                f"around-{start_kind}-{f}"
                for f in element_features
                if backoff_feature(f) in ("in", "named")
            ]
            tag = (
                element.tag
                if element.tag in (*_CONTENT_TAGS, *_HEADER_TAGS, "body")
                else "box"
            )
            fork, branch = f"{tag}{distances[element]}", ""
        elif not branch:
            is_sibling_section = (
                element.tag == "section" and element.parent in section_parents
            )
            branch = (
                "twin"
                if is_sibling_section
                else _TAG_ALIASES.get(element.tag, element.tag)
            )
        new_features = dict.fromkeys(
            feature for feature in element_features if feature not in features
        )
        path_states[element] = _PathState(
            fork, branch, (*new_features, *features)[:_MAX_ANCESTOR_FEATURES]
        )

    feature_rows = []
    density_features = _container_density_features(page)
    total_words = sum(block.n_words for block in page.blocks)
    for i, block in enumerate(page.blocks):
        fork, branch, features = path_states[block.element]
        position = "before" if i < start_idx else "at" if i == start_idx else "after"
        tag = block.element.block.tag
        link_bucket = -(-2 * block.n_linked // block.n_words)
        tag = _TAG_ALIASES.get(tag, tag)
        proximity = f"{position}{fork[-1:]}"
        feature_rows.append(
            (
                "bias",
                f"line {tag}",
                f"looks {link_bucket}-{bisect_right(_LENGTH_BUCKETS, block.n_words)}-{_is_prose(block)}",
                f"links-{link_bucket}-{proximity} {tag}",
                f"share-{proximity} {4 * block.n_words // total_words}",
                f"company-{proximity} {density_features[block.element]}",
                f"{proximity} {start_kind}",
                f"{position}-{start_kind} {fork}",
                f"{position}-{fork} {branch}",
                f"{position}-under {(block.element.block.parent or block.element).tag}",
                *features,
            )
        )
    return feature_rows

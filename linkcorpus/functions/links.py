"""Parse links in markup and compute their anchor offsets in the cleaned text."""

from collections.abc import Callable

from linkcorpus.functions.marks import (
    ANCHOR,
    CLOSE,
    INTERNAL,
    MARKERS,
    OPEN,
    PLACEHOLDER,
)
from linkcorpus.functions.rewriting import (
    SKIP_REPLACEMENT,
    Replace,
    RegexReplace,
    build_skip_pattern,
)
from linkcorpus.functions.sql import let, literal, scan_left
from linkcorpus.functions.text import contains_any
from linkcorpus.functions.titles import canonical_target, canonical_title, page_url


def _marked_link_replacement(target: str) -> str:
    """Build the replacement for a link pattern that captures either ``anchor`` or ``empty``.

    Links with empty anchors are removed only after their regex pass; otherwise the surrounding
    text could join up and be mistaken for a link. ``empty`` captures the closing bracket, which
    no target or anchor can contain. It is emitted at both ends for ``_EMPTY_LINKS`` to match.
    """
    return OPEN + "${empty}" + target + ANCHOR + "${anchor}${empty}" + CLOSE


_EMPTY_LINKS = RegexReplace((f"{OPEN}]",), rf"{OPEN}\][^\]]*+\]{CLOSE}")

_SCHEME = r"[\p{L}\p{N}_]++://"
_URL_AND_ANCHOR = r"(?<target>[^ \]\n]*+)(?:(?<anchor>[^\]\n]++)\]|(?<empty>\]))"

# [scheme://address label]. Skipping a line leaves empty markers, which the next rule removes.
EXTERNAL_LINKS = (
    RegexReplace(
        ("://",),
        rf"\[(?={_SCHEME})(?:{_SCHEME}{_URL_AND_ANCHOR}|{build_skip_pattern(r'\[', r'[^\n]*+')})",
        _marked_link_replacement("${target}") + SKIP_REPLACEMENT,
    ),
    Replace(OPEN + ANCHOR + CLOSE),
    _EMPTY_LINKS,
)

# [[title|label]], split at the last pipe.
PIPED_LINKS = (
    RegexReplace(
        ("[[",),
        r"\[\[:?+(?<target>(?>[^\[\]]*(?=\|)))\|(?:(?<anchor>[^\[\]]++)\]|(?<empty>\]))\]",
        _marked_link_replacement(INTERNAL + "${target}"),
    ),
    _EMPTY_LINKS,
)

# [[title]].
PLAIN_LINKS = (
    RegexReplace(
        ("[[",),
        r"\[\[:?+(?:(?<anchor>[^\[\]|]++)\]|(?<empty>\]))\]",
        _marked_link_replacement(INTERNAL + "${anchor}"),
    ),
    _EMPTY_LINKS,
)

# Cleaning runs nine link-matching passes, and each can wrap links marked by earlier ones.
_MAX_NESTING = 9


def _build_target_pattern(depth: int) -> str:
    """Build a regex for a marked target, which may contain nested marked links."""
    non_marker = f"[^{OPEN}{ANCHOR}]"
    return (
        f"{non_marker}*+"
        if depth == 1
        else f"(?:{non_marker}++|{OPEN}{_build_target_pattern(depth - 1)}{ANCHOR})*+"
    )


_TARGET = _build_target_pattern(_MAX_NESTING)

_TAGGED_LINK = '<a href="([^<>]+)">([^<>]++)</a>'


def strip_link_markers(marked_text: str) -> str:
    """Replace each marked link with its anchor text."""
    marker_pattern = literal(f"[{OPEN}-{INTERNAL}](?:(?<={OPEN}){_TARGET}{ANCHOR})?")
    return f"regexp_replace({marked_text}, {marker_pattern}, '')"


def _build_text_and_links(parts: str, normalise_target: Callable[[str], str]) -> str:
    """Build ``struct<text, links>`` from an array ordered as text, target, anchor, text, ..."""
    link_struct = f"""
        named_struct(
            'target', {let({"written": "parts[3 * i + 1]"}, normalise_target("written"))},
            'start', stops[i + 1] - length(anchor),
            'stop', stops[i + 1])"""
    return let(
        {
            "parts": parts,
            "anchors": "filter(parts, (part, i) -> i % 3 = 2)",
            "strides": "transform(anchors, (anchor, i) -> length(parts[3 * i]) + length(anchor))",
            "stops": scan_left(
                "strides", "0", lambda offset, length: f"{offset} + {length}"
            ),
        },
        f"""
        named_struct(
            'text', array_join(filter(parts, (part, i) -> i % 3 != 1), ''),
            'links', coalesce(
                filter(transform(anchors, (anchor, i) -> {link_struct}), link -> link.start < link.stop),
                array()))""",
    )


def parse_marked_links(marked_text: str, prefix: str) -> str:
    """Parse marked links into ``struct<text, links>`` with normalised targets.

    Links whose anchor is empty or contains another link are unwrapped but omitted from ``links``.
    """
    target_and_anchor = f"({_TARGET}){ANCHOR}(?:([^{MARKERS}]++){CLOSE})?"
    link_pattern = literal(f"[{OPEN}-{INTERNAL}](?:(?<={OPEN}){target_and_anchor})?")
    replacement = literal(f"{PLACEHOLDER}$1{PLACEHOLDER}$2{PLACEHOLDER}")
    parts = f"split(regexp_replace({marked_text}, {link_pattern}, {replacement}), {literal(PLACEHOLDER)})"

    def normalise_target(target: str) -> str:
        def strip_nested_markers(text: str) -> str:
            return f"IF({contains_any(target, OPEN, CLOSE)}, {strip_link_markers(text)}, {text})"

        title = strip_nested_markers(f"substring({target}, 2)")
        internal_url = page_url(canonical_title(title), prefix)
        external_url = let(
            {"url": strip_nested_markers(target)}, canonical_target("url", prefix)
        )
        return f"IF(startswith({target}, {literal(INTERNAL)}), {internal_url}, {external_url})"

    return _build_text_and_links(parts, normalise_target)


def parse_tagged_links(tagged_text: str, prefix: str) -> str:
    """Parse ``<a href="target">anchor</a>`` tags into ``struct<text, links>``."""
    link_pattern = literal(_TAGGED_LINK)
    parts = let(
        {"tagged": tagged_text},
        f"""
        flatten(zip_with(
            split(tagged, {link_pattern}),
            zip_with(regexp_extract_all(tagged, {link_pattern}, 1), regexp_extract_all(tagged, {link_pattern}, 2),
                     (target, anchor) -> array(target, anchor)),
            (gap, link) -> concat(array(gap), coalesce(link, array()))))""",
    )
    return _build_text_and_links(parts, lambda target: canonical_target(target, prefix))

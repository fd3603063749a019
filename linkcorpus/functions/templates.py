"""Find and remove ``{{templates}}`` at any nesting depth.

A template starts at ``{{`` and ends when its individual braces balance. An unclosed template
extends to the end of the text. Braces outside templates are treated as ordinary characters.
"""

from linkcorpus.functions.rewriting import SKIP_REPLACEMENT, build_skip_pattern
from linkcorpus.functions.sql import let, literal, scan_left
from linkcorpus.functions.text import contains_any, count_occurrences, trim_space
from linkcorpus.functions.titles import canonical_title

_SHALLOW_DEPTH = 8

# Matches opening braces, non-brace text and at most one closing brace. Template boundaries always
# fall between these pieces, never inside one.
_PIECE = r"\{*+[^{}]*+\}?"


def _build_balanced_pattern(depth: int) -> str:
    """Build a regex for text with balanced braces nested at most ``depth`` levels deep."""
    return (
        "[^{}]*+"
        if depth == 0
        else rf"(?:[^{{}}]++|\{{{_build_balanced_pattern(depth - 1)}\}})*+"
    )


def _depth_after(depth: str, piece: str) -> str:
    open_count = (
        f"octet_length({piece}) - octet_length(trim(LEADING '{{' FROM {piece}))"
    )
    close_count = f"int(endswith({piece}, '}}'))"
    return f"IF({depth} > 0 OR startswith({piece}, '{{{{'), {depth} + {open_count} - {close_count}, 0)"


def _bind_pieces_and_depths(text: str) -> dict[str, str]:
    """Return bindings for ``pieces`` and ``depths``, the brace depth before each piece."""
    return {
        "pieces": f"regexp_extract_all({text}, {literal(_PIECE)}, 0)",
        "depths": scan_left("pieces", "0", _depth_after),
    }


def _strip_shallow_templates(text: str) -> str:
    """Remove templates up to the first unclosed or too deeply nested one, keeping the rest."""
    pattern = rf"\{{(?=\{{)(?:{_build_balanced_pattern(_SHALLOW_DEPTH)}\}}|{build_skip_pattern(r'\{', '(?s).*')})"
    return f"regexp_replace({text}, {literal(pattern)}, {literal(SKIP_REPLACEMENT)})"


def without_templates(text: str) -> str:
    """Remove all templates, falling back to brace counting where the regex is insufficient."""
    fallback = let(
        _bind_pieces_and_depths("rest"),
        "concat_ws('', filter(pieces, (piece, i) -> depths[i] = 0 AND depths[i + 1] = 0))",
    )
    return let(
        {"rest": _strip_shallow_templates(text)},
        f"IF({contains_any('rest', '{{')}, {fallback}, rest)",
    )


def extract_outermost_templates(text: str) -> str:
    """Extract the outermost templates as ``struct<markup, is_closed>``, in order of appearance."""
    indices = "transform(pieces, (piece, i) -> i)"
    return let(
        _bind_pieces_and_depths(text),
        f"""
        zip_with(
            filter({indices}, i -> depths[i] = 0 AND depths[i + 1] > 0),
            filter({indices}, i -> depths[i] > 0 AND depths[i + 1] = 0),
            (opens, closes) -> named_struct(
                'markup',
                concat_ws('', slice(pieces, opens + 1, coalesce(closes, size(pieces)) - opens + 1)),
                'is_closed', closes IS NOT NULL))""",
    )


def unclosed_template_length(text: str) -> str:
    """Return the length of the unclosed template in ``text``, or 0 if there is none."""
    return f"""
        aggregate({extract_outermost_templates(_strip_shallow_templates(text))}, 0,
                  (total, used) -> total + IF(used.is_closed, 0, length(used.markup)))"""


def template_name(markup: str) -> str:
    """Extract the canonical template name from ``markup``."""
    return canonical_title(
        trim_space(f"regexp_extract({markup}, {literal(r'\A\{\{([^|{}]*+)')})")
    )


def _split_top_level(text: str, separator: str) -> str:
    """Split ``text`` at separators where the preceding braces and square brackets are balanced."""

    def update_balance(balance: str, part: str) -> str:
        brace_delta, bracket_delta = (
            f"{count_occurrences(part, opening)} - {count_occurrences(part, closing)}"
            for opening, closing in ("{}", "[]")
        )
        return f"{balance} + shiftleft(bigint({brace_delta}), 32) + {bracket_delta}"

    return let(
        {
            "bits": f"split({text}, '[{separator}]', -1)",
            "balances": scan_left("bits", "0L", update_balance),
            "heads": "filter(sequence(0, size(bits) - 1), i -> balances[i] = 0)",
        },
        f"""transform(heads, (head, i) -> array_join(
                slice(bits, head + 1, nvl(get(heads, i + 1), size(bits)) - head),
                '{separator}'))""",
    )


def parse_template_fields(markup: str) -> str:
    """Parse the fields of a closed template as ``struct<field_no, field_name, raw_value>``.

    Unnamed fields use their 1-based position among the unnamed fields as ``field_name``.
    """
    body = f"substring({markup}, 3, length({markup}) - 4)"
    value = (
        "IF(size(field) = 1, field[0], array_join(slice(field, 2, size(field)), '='))"
    )
    return let(
        {
            "parts": _split_top_level(body, "|"),
            "fields": f"transform(slice(parts, 2, size(parts)), p -> {_split_top_level('p', '=')})",
            "unnamed": scan_left(
                "fields", "1", lambda n, field: f"{n} + int(size({field}) = 1)"
            ),
        },
        f"""transform(fields, (field, n) -> (
                n + 1 AS field_no,
                IF(size(field) = 1, string(unnamed[n]), {trim_space("field[0]")}) AS field_name,
                {trim_space(value)} AS raw_value))""",
    )

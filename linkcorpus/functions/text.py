"""Trim, tokenise and slice plain text. Offsets are measured in code points."""

from linkcorpus.functions.sql import literal

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TOKEN = r"[\p{L}\p{N}]++"
_BLOCK_LENGTH = 1024


def trim_space(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def contains_any(text: str, *substrings: str) -> str:
    """Check a named text value for any of ``substrings``, using Spark's faster byte search."""
    return " OR ".join(
        f"contains(binary({text}), binary({literal(s)}))" for s in substrings
    )


def tokenize(text: str) -> str:
    """Extract tokens as maximal runs of letters and numbers."""
    return f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"


def count_occurrences(text: str, substring: str) -> str:
    """Count non-overlapping occurrences of ``substring`` in a named text value."""
    removed_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, {literal(substring)}))"
    )
    return f"int(({removed_bytes}) div {len(substring.encode())})"


def split_text_blocks(text: str) -> str:
    """Split ``text`` into fixed-size blocks for :func:`excerpt`.

    ``substring`` scans a UTF-8 string from the start, so extracting one excerpt per link directly
    from a long article would cost O(text length * link count).
    """
    block_pattern = literal(f"(?s).{{1,{_BLOCK_LENGTH}}}+")
    return (
        f"IF(octet_length({text}) <= {_BLOCK_LENGTH}, array({text}),"
        f" regexp_extract_all({text}, {block_pattern}, 0))"
    )


def excerpt(blocks: str, start: str, stop: str) -> str:
    """Return the text in ``[start, stop)``. Requires ``0 <= start <= stop``."""
    first_block = f"(({start}) div {_BLOCK_LENGTH})"
    last_block = f"(({stop}) div {_BLOCK_LENGTH})"
    block_text = f"concat_ws('', slice({blocks}, int({first_block} + 1), int({last_block} - {first_block} + 1)))"
    return f"substring({block_text}, ({start}) % {_BLOCK_LENGTH} + 1, ({stop}) - ({start}))"


def is_valid_span(start: str, stop: str, length: str) -> str:
    """Check that a span is non-empty and within bounds. Null arguments follow SQL null semantics."""
    return f"(0 <= {start} AND {start} < {stop} AND {stop} <= {length})"

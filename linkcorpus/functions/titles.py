"""Normalise page titles and convert between titles and URLs."""

from linkcorpus.functions.sql import let, literal
from linkcorpus.functions.text import trim_space

# Case mapping for lowercase letters with a single-character uppercase form (so not U+00DF).
# Unlike ``upper``, this is locale-independent and saves each executor seconds of ICU loading.
_LOWERCASE_LETTERS = "".join(
    c
    for c in map(chr, range(0x20000))
    if c.islower() and c.upper() != c and len(c.upper()) == 1
)
_UPPERCASE_LETTERS = _LOWERCASE_LETTERS.upper()


def canonical_title(title: str) -> str:
    """Normalise a title for matching: use underscores, trim and capitalise the first letter."""
    first_letter = f"translate(substring(name, 1, 1), {literal(_LOWERCASE_LETTERS)}, {literal(_UPPERCASE_LETTERS)})"
    trimmed = trim_space("btrim(typed, '_')")
    normalised = let({"name": trimmed}, f"concat({first_letter}, substring(name, 2))")
    # Fast path: most titles start with an uppercase ASCII letter and end with a lowercase one.
    is_canonical = (
        "typed BETWEEN 'A' AND 'Zz' AND substring(typed, -1) BETWEEN 'a' AND 'z'"
    )
    return let(
        {"typed": f"replace({title}, ' ', '_')"},
        f"IF({is_canonical}, typed, {normalised})",
    )


def canonical_target(url: str, prefix: str) -> str:
    """Normalise the page title in a named URL value, leaving external URLs unchanged."""
    normalised_url = page_url(canonical_title(page_title(url, prefix)), prefix)
    return f"IF({is_page_url(url, prefix)}, {normalised_url}, {url})"


def page_url(title: str, prefix: str) -> str:
    """Build a page URL from its title."""
    return f"concat({literal(prefix)}, {title})"


def is_page_url(url: str, prefix: str) -> str:
    """Check whether a URL starts with the wiki's prefix."""
    return f"startswith({url}, {literal(prefix)})"


def page_title(url: str, prefix: str) -> str:
    """Extract the page title from a wiki URL by removing the prefix."""
    return f"substring({url}, {len(prefix) + 1})"


def strip_fragment(url: str) -> str:
    """Remove the URL fragment, starting at the first ``#``."""
    return f"substring_index({url}, '#', 1)"

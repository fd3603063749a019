"""Decode HTML entities."""

from html.entities import name2codepoint

from linkcorpus.functions.marks import MARKERS
from linkcorpus.functions.sql import let, literal
from linkcorpus.functions.text import contains_any

# Matches an entity after its ampersand. Longer numbers would be outside the Unicode range.
_ENTITY_BODY = r"\A(#x0*[0-9A-Fa-f]{1,6}|#0*[0-9]{1,7}|[A-Za-z0-9]++);"

_HTML4_NAMES = ",".join(f"{name}:{code}" for name, code in name2codepoint.items())


def _parse_code_point(body: str) -> str:
    return f"""
        CASE WHEN startswith({body}, '#x') THEN int(conv(substring({body}, 3), 16, 10))
             WHEN startswith({body}, '#') THEN int(substring({body}, 2))
             ELSE int(try_element_at(str_to_map({literal(_HTML4_NAMES)}), {body})) END"""


def _is_decodable(code: str) -> str:
    """Check the Unicode range, excluding surrogates and markers, which authors must not inject."""
    return (
        f"{code} <= {0x10FFFF} AND {code} NOT BETWEEN {0xD800} AND {0xDFFF}"
        f" AND {code} NOT BETWEEN {ord(min(MARKERS))} AND {ord(max(MARKERS))}"
    )


def _code_point_to_char(code: str) -> str:
    """Decode a code point as UTF-32, since ``chr`` stops at 255. A leading BOM preserves U+FEFF."""
    return f"decode(unhex(concat('0000FEFF', lpad(hex({code}), 8, '0'))), 'UTF-32')"


def decoded_entities(text: str) -> str:
    """Decode HTML 4 named entities and numeric references (``&#233;``, ``&#xE9;``) in one pass.

    Any other sequence starting with an ampersand is left unchanged.
    """
    decoded_part = let(
        {
            "body": f"regexp_extract(part, {literal(_ENTITY_BODY)}, 1)",
            "code": _parse_code_point("body"),
        },
        f"""IF({_is_decodable("code")},
               concat({_code_point_to_char("code")}, substring(part, length(body) + 2)),
               concat('&', part))""",
    )
    parts = (
        f"transform(split(escaped, '&'), (part, i) -> IF(i = 0, part, {decoded_part}))"
    )
    return let(
        {"escaped": text},
        f"IF({contains_any('escaped', '&')}, concat_ws('', {parts}), escaped)",
    )

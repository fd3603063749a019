"""Detect structured PII and secrets with regular expressions."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

NUMBER_KINDS = ("card", "document", "iban", "phone", "ssn")

# Substrings of identifiers that hold secrets, and placeholder values that are not real secrets.
_SECRET_NAMES = (
    "token|secret|passw(?:or)?d|passwort|passphrase|pwd|credentials?"
    "|(?:api|access|auth|private|signing|encryption)[_-]?key"
)
_NON_SECRET_VALUES = frozenset(
    "false hidden none null optional redacted required str string true undefined unknown".split()
)
_PLACEHOLDER_OR_CODE = regex.compile(r"<|\$\{|\{\{|[a-z_.]++[(\[](?:[a-z_]*+[)\],]?$)")
# Street types follow the street name in English and German, and precede it in Romance languages.
_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Way|Court|Place|Square|Terrace"
_STREET_SUFFIXES = r"straße|strasse|str\.|weg|gasse|allee|platz"
_STREET_PREFIXES = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida|[Pp]laza"
_STREET_NAME = r"\p{Lu}[\p{L}'-]{1,30}+"
_ROMANCE_STREET = (
    rf"(?:{_STREET_PREFIXES})\ (?:(?:de|del|des|du|la|le)\ ){{0,2}}"
    rf"(?P<street>{_STREET_NAME}(?:\ {_STREET_NAME})?)"
)
_HOUSE_NUMBER = r"(?P<house>[0-9]{1,5})[A-Za-z]?\b"

# Labels that precede a phone number or an identity document number.
_PHONE_LABELS = "call|cell|fax|mobile|phone|tel|telefon|telephone|téléphone|teléfono"
_DOCUMENT_LABELS = (
    "passport|driver'?s licen[cs]e|driving licen[cs]e|national id|patient id|tax id"
)
_LABEL_SUFFIX = r"(?i:\ (?:number|no|nr))?\.?\ ?[:\#]?\ ?"

_LOCAL_PHONE = r"(?:\([0-9]{3}\)\ ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"


class Mention(NamedTuple):
    """A span of code points from ``start`` to ``stop``; ``kind`` and ``value`` identify the entity."""

    start: int
    stop: int
    kind: str
    value: str


class PrefilteredPattern(NamedTuple):
    """A regex with groups named after PII kinds, and a cheap prefilter with no false negatives."""

    trigger: str
    pattern: regex.Pattern

    def mentions(self, text: str) -> Iterator[Mention]:
        for match in self.pattern.finditer(text):
            for kind, raw_value in match.groupdict().items():
                if raw_value and (value := _normalize_value(kind, raw_value)):
                    yield Mention(*match.span(kind), kind, value)


_PATTERNS = {
    "@": r"""(?<![\w.+-])(?P<email>\w[\w.+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24})
        | ://[^\s/:@]*+:(?P<secret>[^\s/@]++)@""",
    # A plain word is treated as prose after "is", and after a colon unless it ends the line.
    f"(?i){_SECRET_NAMES}": rf"""
        (?i:{_SECRET_NAMES})(?:[_-]?(?i:key|value|hash))?["']?\ {{0,3}}
        (?: (?:=>|:=|[=:])\ {{0,3}}(?:"(?P<secret>(?:[^"\\\n]++|\\.)++)"|'(?P<secret>[^'\n]++)')
          | (?:=(?!=)|\bis\ (?=[^\s0-9]{{0,99}}+[0-9])
              |:(?!\ {{0,3}}\p{{L}}\p{{Ll}}*+(?:[ ,;.!?]|(?<!\p{{L}}{{6}})(?!\S))))
            \ {{0,3}}+["']?+(?P<secret>[^\s"']{{3,}}[^\s"',;.)]))
        | --(?i:{_SECRET_NAMES})\ ["']?+(?![-$]|[A-Z_]++\b|[a-z]++\b)(?P<secret>[^\s"']{{4,}}+)""",
    f"(?i)(?:{_PHONE_LABELS}|{_DOCUMENT_LABELS})[^\n0-9]{{0,16}}[0-9]": rf"""
        \b(?i:{_PHONE_LABELS}){_LABEL_SUFFIX}(?![0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\b)
          (?P<phone>(?:\([0-9]{{2,5}}\)\ ?)?[0-9]{{2,12}}+(?:[ ./-][0-9]{{2,8}}+){{0,4}})\b
        | \b(?i:(?-x:{_DOCUMENT_LABELS})){_LABEL_SUFFIX}
          (?P<document>[A-Z]{{0,5}}+[0-9][A-Z0-9]*+(?:-[A-Z0-9]++)*+)\b""",
    "AKIA|gh[pousr]_|xox[bp]-|sk[-_]|eyJ|Bearer|Basic|PRIVATE KEY": r"""
        \b(?:AKIA|gh[pousr]_|xox[bp]-|sk[-_](?:live_|test_)?(?![a-z_-]*+\b))(?P<secret>[\w-]{16,}+)
        | \beyJ(?P<secret>[\w-]{4,}+\.[\w-]{4,}+\.[\w-]*+)
        | \b(?:Bearer|(?<=Authorization:\ )Basic)\ (?!eyJ|[a-z]++\b)(?P<secret>[\w.~+/-]{7,}\w)
        | PRIVATE\ KEY(?:\ BLOCK)?-----(?<=BEGIN[A-Z0-9 ]{1,30}-----)\s*+
          (?P<secret>(?:[^\s-]++|\s++(?!-----)|-(?!----))++(?=\s*+-----END)
            |[\w+/=]{40,}+(?:\n[\w+/=]++)*+)""",
    "[0-9][0-9.:]|[0-9A-Fa-f]::?[0-9A-Fa-f]": rf"""
        \b(?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[0-9]{{1,3}})?)\b
        | (?<![\w.])(?P<ipv4>(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}})(?!\w|\.[0-9])
        | (?<![\w:])(?P<ipv6>(?:[0-9A-Fa-f]{{1,4}}::?){{2,7}}[0-9A-Fa-f]{{1,4}})(?![\w:])
        | (?<![\w-])(?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?![\w-])
        | (?<![\w+])(?P<card>[0-9]{{13,19}}
            |[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}})\b
        | (?<!\w)\+(?:[0-9]{{1,3}}[ .-]|[17]|[0-9]{{2}})(?P<phone>{_LOCAL_PHONE}
            |(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{1,12}}+(?:[ .-][0-9]{{2,8}}+){{0,4}})\b
        | (?<![\w.-]|[0-9]\ )(?P<phone>{_LOCAL_PHONE})(?![\w-])""",
    rf"\pL (?:{_STREET_TYPES})\b|(?:{_STREET_SUFFIXES}) [0-9]|(?:{_STREET_PREFIXES}) ": rf"""
        \b{_HOUSE_NUMBER}\ (?P<street>{_STREET_NAME}(?:\ {_STREET_NAME}){{0,2}}|[0-9]{{1,3}}(?=[a-z]))
            (?:st|nd|rd|th)?\ (?:{_STREET_TYPES})\b
        | \b(?P<street>\p{{Lu}}\p{{Ll}}{{2,30}})(?:{_STREET_SUFFIXES})\ {_HOUSE_NUMBER}
        | \b{_HOUSE_NUMBER},?\ {_ROMANCE_STREET}
        | \b{_ROMANCE_STREET},?\ {_HOUSE_NUMBER}""",
}
PII_SEARCHES = [
    PrefilteredPattern(trigger, regex.compile(pattern, regex.X))
    for trigger, pattern in _PATTERNS.items()
]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum used on payment cards, which is 0 if the check digit is valid."""
    return (
        sum(sum(divmod(int(d) << (i & 1), 10)) for i, d in enumerate(reversed(digits)))
        % 10
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _normalize_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    if kind in ("email", "street", "house"):
        return raw_value.lower()
    if kind == "secret":
        is_placeholder = (
            raw_value.lower() in _NON_SECRET_VALUES
            or _PLACEHOLDER_OR_CODE.match(raw_value)
        )
        return (
            raw_value
            if any(map(str.isalnum, raw_value)) and not is_placeholder
            else None
        )
    if kind in ("ipv4", "ipv6"):
        try:
            address = ipaddress.ip_address(raw_value)
        except ValueError:
            return None
        # Python would format the end of an IPv4-mapped address in dotted-decimal notation.
        is_mapped = address.version == 6 and address.ipv4_mapped
        return address.packed.hex(":", 2) if is_mapped else str(address)
    normalized = "".join(filter(str.isalnum, raw_value))
    if kind == "card":
        return normalized if luhn_remainder(normalized) == 0 else None
    if kind == "iban":
        return normalized if iban_remainder(normalized) == 1 else None
    return normalized if len(normalized) >= 7 else None

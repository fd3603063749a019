"""Generate keyed, deterministic surrogates that preserve entity type, gender, script and format."""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from linkcorpus.llm.name_candidates import FEMALE, MALE, NAME_KINDS, SURNAME
from linkcorpus.llm.pii_patterns import NUMBER_KINDS, iban_remainder, luhn_remainder

_ATTEMPTS_PER_WIDTH = 4


class _Script(NamedTuple):
    vowels: str
    consonants: str
    endings: dict[str, str]


# Per-script letters for synthetic names, and the suffixes that make each kind of name plausible.
_SCRIPTS = {
    "LATIN": _Script(
        "aeiou",
        "bcdfghklmnprstvz",
        {FEMALE: "a ia ina ella", MALE: "o us an ert", SURNAME: "er ton man ez"},
    ),
    "CYRILLIC": _Script(
        "аеиоу",
        "бвгдзклмнпрст",
        {FEMALE: "а ия ина", MALE: "ий ан ор", SURNAME: "ан ар ил ук"},
    ),
    "GREEK": _Script(
        "αειου",
        "βγδκλμνπρτφ",
        {FEMALE: "α ία ίνα", MALE: "ος ης ας", SURNAME: "άκη ίδη άτου"},
    ),
    "ARABIC": _Script(
        "اوي", "بتجدرسفكلمن", {FEMALE: "ة ية", MALE: "ان ود ير", SURNAME: "ي اني"}
    ),
}


class _KeyedRandom:
    """HMAC-based PRNG seeded by a secret key and labels; not reproducible without the key."""

    def __init__(self, key: bytes, *labels: object) -> None:
        self._seed = hmac.digest(key, "\0".join(map(str, labels)).encode(), "sha256")
        self._throws = count()

    def pick[T](self, options: Sequence[T]) -> T:
        digest = hmac.digest(self._seed, next(self._throws).to_bytes(8), "sha256")
        return options[int.from_bytes(digest[:8]) % len(options)]


def _detect_script(letter: str) -> _Script | None:
    return _SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])


def _get_replacement_chars(char: str) -> Sequence[str]:
    """Return the valid replacements for ``char``: digits, or letters of its script and case."""
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if script := _detect_script(char):
        is_vowel = unicodedata.normalize("NFD", char.lower())[0] in script.vowels
        letters = script.vowels if is_vowel else script.consonants
        return letters.upper() if char.isupper() else letters
    neighbours = map(chr, range(ord(char) & ~0x1F, (ord(char) | 0x1F) + 1))
    return [
        other
        for other in neighbours
        if unicodedata.category(other) == unicodedata.category(char)
    ]


def _randomize_preserving_format(rng: _KeyedRandom, value: str) -> str:
    return "".join(rng.pick(_get_replacement_chars(char)) for char in value)


def _generate_name(rng: _KeyedRandom, kind: str, value: str, extra_length: int) -> str:
    script = _detect_script(value[0])
    if script is None:
        return _randomize_preserving_format(rng, value + value[-1] * extra_length)
    suffix = rng.pick(script.consonants) + rng.pick(script.endings[kind].split())
    n_syllables = max((len(value) - len(suffix)) // 2, 1) + extra_length
    return (
        "".join(
            rng.pick(script.consonants) + rng.pick(script.vowels)
            for _ in range(n_syllables)
        )
        + suffix
    )


def _generate_ip_address(
    rng: _KeyedRandom, kind: str, value: str, extra_length: int
) -> str:
    """Generate an IP address, keeping each part's digit count unless ``extra_length`` is set."""
    base, limit, format_spec = (10, 256, "d") if kind == "ipv4" else (16, 65_536, "x")

    def randomize_part(match: re.Match) -> str:
        width = len(match[0])
        options = (
            range(1, limit)
            if extra_length
            else range(base ** (width - 1), min(base**width, limit))
        )
        return format(rng.pick(options), format_spec)

    return str(ipaddress.ip_address(re.sub(r"\w+", randomize_part, value)))


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a new candidate surrogate for each attempt, growing longer every few attempts.

    Every entity thus eventually gets a surrogate, even if its format has too few unused values.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_WIDTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, extra_length)
    if kind in ("ipv4", "ipv6"):
        return _generate_ip_address(rng, kind, value, extra_length)
    if kind == "email":
        # Seed the host from the original domain only, so addresses that share a domain still do.
        user, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        host = _randomize_preserving_format(_KeyedRandom(key, domain), host)
        return f"{_randomize_preserving_format(rng, user + '0' * extra_length)}@{host}.{tld}"
    value += "0" * extra_length
    if kind == "card":
        body = value[0] + _randomize_preserving_format(rng, value[2:])
        return f"{body}{-luhn_remainder(body + '0') % 10}"
    if kind == "iban":
        country = value[:2]
        account = _randomize_preserving_format(rng, value[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    if kind == "document":
        return _randomize_preserving_format(rng, value)
    if kind in (*NUMBER_KINDS, "house"):
        return rng.pick("2345678") + _randomize_preserving_format(rng, value[1:])
    for hex_digits in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if not value.strip(hex_digits):
            return "".join(rng.pick(hex_digits) for _ in value)
    return _randomize_preserving_format(rng, value)


def format_surrogate(surrogate: str, kind: str, mention: str) -> str:
    """Format a surrogate to match the separators and case of the original mention."""
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        return "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.capitalize()
    upper_indices = {index for index, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if index in upper_indices else char
        for index, char in enumerate(surrogate)
    )

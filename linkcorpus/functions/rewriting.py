"""Apply a list of search-and-replace rules to a text column."""

from collections.abc import Sequence
from dataclasses import dataclass

from linkcorpus.functions.sql import literal
from linkcorpus.functions.text import contains_any


@dataclass(frozen=True)
class Replace:
    """Replace a literal string, left to right."""

    search: str
    replacement: str = ""

    def apply(self, text: str) -> str:
        replaced = (
            f"replace({text}, {literal(self.search)}, {literal(self.replacement)})"
        )
        return f"IF({contains_any(text, self.search)}, {replaced}, {text})"


@dataclass(frozen=True)
class RegexReplace:
    """Replace the matches of a Java regular expression, left to right.

    Every match must contain one of the ``triggers``. Texts without any are skipped using a
    byte search, which is much cheaper than a regex pass.
    """

    triggers: tuple[str, ...]
    pattern: str
    replacement: str = ""

    def apply(self, text: str) -> str:
        replaced = f"regexp_replace({text}, {literal(self.pattern)}, {literal(self.replacement)})"
        return f"IF({contains_any(text, *self.triggers)}, {replaced}, {text})"


@dataclass(frozen=True)
class RuleGroup:
    """Ordered rules that are all no-ops on text containing none of the ``triggers``."""

    triggers: tuple[str, ...]
    rules: tuple["Rule", ...]

    def apply(self, text: str) -> str:
        return f"IF({contains_any(text, *self.triggers)}, {rewrite(text, self.rules)}, {text})"


Rule = Replace | RegexReplace | RuleGroup

SKIP_REPLACEMENT = "${opening}${skipped}"
"""Replacement fragment that restores any text matched by :func:`build_skip_pattern`."""


def build_skip_pattern(opening: str, skipped: str) -> str:
    """Build a fallback regex alternative for an unclosed, fixed-length ``opening`` delimiter.

    It consumes the ``skipped`` text to avoid rescanning it for a closing delimiter from every
    later opening. The ``skipped`` pattern must always match.
    """
    return f"(?<=(?<opening>{opening}))(?<skipped>{skipped})"


def rewrite(text: str, rules: Sequence[Rule]) -> str:
    """Apply ``rules`` in order. Null input returns null.

    Folding over rule IDs keeps the expression flat and includes each pattern only once, even
    when a rule is repeated.
    """
    rule_ids = {rule: rule_id for rule_id, rule in enumerate(dict.fromkeys(rules))}
    rule_order = ", ".join(str(rule_ids[rule]) for rule in rules)
    branches = " ".join(
        f"WHEN {rule_id} THEN {rule.apply('draft')}"
        for rule, rule_id in rule_ids.items()
    )
    return f"aggregate(array({rule_order}), {text}, (draft, rule) -> CASE rule {branches} END)"

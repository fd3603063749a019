"""Ordered cleaning rules that convert wiki markup to plain text.

Pages can be megabytes long and are often malformed, so the patterns avoid backtracking. Quantifiers
are possessive, and text after an unclosed delimiter is not rescanned from every later opening
delimiter. Patterns start with a literal where possible, which Java matches fastest.
"""

from linkcorpus.functions.entities import decoded_entities
from linkcorpus.functions.links import (
    EXTERNAL_LINKS,
    PIPED_LINKS,
    PLAIN_LINKS,
    strip_link_markers,
)
from linkcorpus.functions.marks import CLOSE, MARKERS, OPEN, PLACEHOLDER
from linkcorpus.functions.rewriting import (
    SKIP_REPLACEMENT,
    Replace,
    Rule,
    RuleGroup,
    RegexReplace,
    rewrite,
    build_skip_pattern,
)
from linkcorpus.functions.sql import literal
from linkcorpus.functions.templates import without_templates
from linkcorpus.functions.text import trim_space


def _strip_enclosed_rule(trigger: str, opening: str, closing: str) -> RegexReplace:
    """Build a rule that removes delimited spans, keeping the remaining text if one is unclosed."""
    return RegexReplace(
        (trigger,),
        f"{opening}(?s:.*?(?:{closing})|{build_skip_pattern(opening, '.*')})",
        SKIP_REPLACEMENT,
    )


_LANGUAGE_LINK = r"\[\[[a-z]{2}[\p{L}\p{N}_-]*+:[^:\]]++\]\]"
_LANGUAGE_LINKS = rf"{_LANGUAGE_LINK}(?:\n{_LANGUAGE_LINK})*+"

# Remove a block of language links only at the end of the text; leave other blocks unchanged.
LANGUAGE_BLOCK = (
    RegexReplace(
        ("\n[[",),
        rf"\n(?={_LANGUAGE_LINK})"
        rf"(?:{_LANGUAGE_LINKS}(?=\n?\z)|{build_skip_pattern(r'\n', _LANGUAGE_LINKS)})",
        SKIP_REPLACEMENT,
    ),
)

NON_PROSE = (
    _strip_enclosed_rule("<!--", "<!--", "-->"),
    *(
        _strip_enclosed_rule(f"<{tag}", f"<{tag}[> ]", f"</{tag}>|/>")
        for tag in ("ref", "nowiki", "math")
    ),
)

TAGS = (_strip_enclosed_rule("<", "<", ">"),)

# These patterns match after an initial "=". A heading is a one-line title between equal-length runs
# of "=", and the title is consumed one word or run at a time. For a short opening run, every length
# is tried. For a long one, only three lengths can match: the full run, that of the longest
# reachable run, or half the run, which makes it a ruler (a heading with an empty title).
_LONG_RUN_LOOKAHEAD = r"(?=={63})"
# Scan the line and the following run in one pass. Group 3 captures the longest run so far; empty
# groups 2 and 4 are flags for "line ended" and "run seen".
_LONGEST_CLOSABLE_OPENING = r"(?==*+(?:(?!\2)[^=\n]*+(?:\n()\s*+)?=(?:(?:(?!\4)|(?=\3=))(=*+)()|=*+))*+)(?!\3=\3)\3"
_OPENING = rf"((?!{_LONG_RUN_LOOKAHEAD})=+|{_LONG_RUN_LOOKAHEAD}(?:=++|{_LONGEST_CLOSABLE_OPENING}))"
_HEADING = (
    rf"{_OPENING}\s*+(?<title>(?:(?!\s*+=\1)(?:[^=\s]++|[^\S\n]++|=++))*+)\s*+=\1"
)
_RULER = rf"{_LONG_RUN_LOOKAHEAD}=(?:==)*+"

HEADINGS = (RegexReplace(("==",), f"=(?:{_HEADING}|{_RULER})", "${title}"),)

CATEGORY = r"\[\[Category:([^\[\]]*+)\]\]"

CATEGORIES = (RegexReplace(("[[Category:",), CATEGORY),)

# Put each cell on its own line, blank the table start, row and end lines, then strip cell formatting.
TABLES = (
    Replace("||", "\n|"),
    RegexReplace(("\n{|", "\n|"), r"\n(?:\{\||\|[-}])[^\n]*+(?=\n)", "\n"),
    RegexReplace(("\n|", "\n!"), r"\n[|!](?:[^\n|]*+\|)*+", "\n"),
)

_BRACKETS = (Replace("["), Replace("]"))


def _build_emphasis_rules(quote: str) -> tuple[Rule, ...]:
    """Build rules for bold italics, bold, italic quotations, italics and doubled quotes, in order.

    Italic text is wrapped in ``quote`` so that the last rule does not match the inserted quotes.
    """
    return (
        RegexReplace(("'''''",), "'''''([^']*+)'''''", "$1"),
        RegexReplace(("'''",), r"'''([^\n]*?)'''", "$1"),
        RegexReplace(
            ("''\"",), r"(?>((?:\G|\n)[^\n]*?)''\")([^\n]*?)\"''", f"$1{quote}$2{quote}"
        ),
        RegexReplace(("''",), "''([^']*+)''", f"{quote}$1{quote}"),
        RegexReplace(('""',), r'""([^\n]*?)""', "$1"),
    )


EMPHASIS = (*_build_emphasis_rules(PLACEHOLDER), Replace(PLACEHOLDER, '"'))


# Strip the caption markers, appending a full stop unless the caption is blank or already ends in one.
_CAPTIONS_AS_SENTENCES = (
    RegexReplace(
        (OPEN,), rf"{OPEN}(?:(?:[ \]]*+|([^{CLOSE}]*\.[ \]]*+)){CLOSE})?", "$1"
    ),
    Replace(CLOSE, "."),
)
_DROP_CAPTIONS = (RegexReplace((OPEN,), f"{OPEN}[^{CLOSE}]*+{CLOSE}"),)


def _build_namespace_embed_rules(namespace: str, keep_captions: bool) -> RuleGroup:
    """Build rules that replace a namespace's embeds with marked captions, then format or drop them.

    After an unclosed embed, every ``]]`` closes one of its inner links, so a later embed can only
    end at its own first ``]]``. The first pass therefore stops at the unclosed embed, and the
    second matches embeds without inner links in the remaining text.
    """
    triggers = (f"[[{namespace}:", f"[[{namespace.lower()}:")
    header = rf"(?:{namespace}|{namespace.lower()}):[^\[\]|\n]*+\|(?:[^\[\]|]*+\|)*+"
    caption_text = r"[^\[\]]++|\[(?!\[)|\](?!\])"
    inner_link = r"\[\[.*?\]\]"
    until_unclosed = RegexReplace(
        triggers,
        rf"(?s)\[\[(?={header})(?:{header}((?:{caption_text}|{inner_link})*+)\]\]|{build_skip_pattern(r'\[\[', '.*')})",
        f"{OPEN}$1{CLOSE}{SKIP_REPLACEMENT}",
    )
    after_unclosed = RegexReplace(
        triggers,
        rf"{OPEN}([^{CLOSE}]*+){CLOSE}|\[\[{header}((?:{caption_text})*+)\]\]",
        f"{OPEN}$1$2{CLOSE}",
    )
    caption_rules = _CAPTIONS_AS_SENTENCES if keep_captions else _DROP_CAPTIONS
    return RuleGroup(triggers, (until_unclosed, after_unclosed, *caption_rules))


def build_embed_rules(keep_captions: bool) -> tuple[Rule, ...]:
    """Build rules that remove file and then image embeds, optionally keeping captions as sentences."""
    return (
        Replace("\N{BOX DRAWINGS LIGHT VERTICAL}", "|"),
        _build_namespace_embed_rules("File", keep_captions),
        _build_namespace_embed_rules("Image", keep_captions),
    )


def extract_trailing_language_links(text: str) -> str:
    """Extract the ``code:Title`` of each link that :data:`LANGUAGE_BLOCK` would remove."""
    block_pattern = literal(rf"\n(?:({_LANGUAGE_LINKS})(?=\n?\z)|{_LANGUAGE_LINKS})")
    trailing_block = f"try_element_at(regexp_extract_all({text}, {block_pattern}), -1)"
    return f"regexp_extract_all({trailing_block}, {literal(r'\[\[([^\]]++)\]\]')})"


def strip_brackets_and_trim(text: str) -> str:
    """Remove square brackets and trim whitespace."""
    return trim_space(rewrite(text, _BRACKETS))


# These rules run three times to handle nested markup from the inside out. Grouping them makes a
# pass nearly free once no matching markup remains.
_NON_PROSE_GROUP = RuleGroup(("<",), NON_PROSE)
_NESTABLE = (
    RuleGroup(("[",), (*CATEGORIES, *EXTERNAL_LINKS, *PIPED_LINKS, *PLAIN_LINKS)),
    RuleGroup(("|", "\n!"), TABLES),
    Replace("[]"),
    RuleGroup(("''", '""'), _build_emphasis_rules("&quot;")),
)
_PASSES = (
    _NON_PROSE_GROUP,
    *TAGS,
    *HEADINGS,
    *_NESTABLE,
    _NON_PROSE_GROUP,
    *_NESTABLE,
    _NON_PROSE_GROUP,
    *_NESTABLE,
)


def marked_text(wikitext: str) -> str:
    """Apply all cleaning rules, keeping the link markers. The result depends on rule order."""
    text = rewrite(wikitext, (*map(Replace, MARKERS), *LANGUAGE_BLOCK))
    text = rewrite(
        without_templates(text),
        (*build_embed_rules(keep_captions=True), *_PASSES, *_BRACKETS),
    )
    return decoded_entities(trim_space(text))


def plain_text(wikitext: str) -> str:
    """Apply all cleaning rules and replace links with their anchor text."""
    return strip_link_markers(marked_text(wikitext))

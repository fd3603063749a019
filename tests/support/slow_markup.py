"""The cleaning rules spelt out position by position, slowly, to check the expressions against.

A rule is a function of a text and a position. It gives the end of its match and what to put in
its place, or None.
"""

from html.entities import name2codepoint
from string import ascii_lowercase, digits, hexdigits, whitespace

OPEN, ANCHOR, CLOSE = "\x01\x02\x03"


class BrokenLink(Exception):
    """A rule cut into a link, after which any reasonable result is acceptable."""


def apply_rule(text, opening, rule):
    pieces, done = [], 0
    at = text.find(opening)
    while at >= 0:
        if found := rule(text, at + len(opening)):
            pieces += [text[done:at], found[1]]
            done = found[0]
        at = text.find(opening, max(done, at + 1))
    return "".join(pieces) + text[done:]


def between(text, opening, closings, replace, forbidden=""):
    """Replace each opening through the nearest closing, unless ``replace`` gives None."""

    def rule(text, start):
        ends = [(text.find(closing, start), closing) for closing in closings]
        end, closing = min(
            (found for found in ends if found[0] >= 0), default=(None, None)
        )
        if closing is None or any(c in text[start:end] for c in forbidden):
            return None
        replacement = replace(text[start:end])
        return None if replacement is None else (end + len(closing), replacement)

    return apply_rule(text, opening, rule)


def is_word(text, extra="_"):
    return all(c.isalnum() or c in extra for c in text)


def split_language_block(text):
    """The text without its closing block, and the block's (code, title) items."""
    rest, items = text.removesuffix("\n"), []
    while rest.endswith("]]"):
        head, colon, name = rest[:-2].rpartition(":")
        before, opening, code = head.rpartition("\n[[")
        is_code = (
            len(code) > 1
            and set(code[:2]) <= set(ascii_lowercase)
            and is_word(code, "_-")
        )
        if not (colon and opening and name and is_code) or "]" in name:
            break
        rest, items = before, [(code, name), *items]
    return rest + "\n" * text.endswith("\n"), items


def split_templates(text):
    """The text without templates, and each outermost one as (markup, is_closed)."""
    templates = []

    def rule(text, start):
        end = start
        while end := text.find("}", end) + 1:
            if text.count("{", start - 2, end) == text.count("}", start, end):
                break
        templates.append((text[start - 2 : end or None], end > 0))
        return end or len(text), ""

    return apply_rule(text, "{{", rule), templates


def inline_captions(text, keep=True):
    def embed(namespace):
        def rule(text, start):
            if not text.startswith((f"{namespace}:", f"{namespace.lower()}:"), start):
                return None
            name, pipe, rest = text[start:].partition("|")
            parts = rest.split("]]")[:-1]
            last = next((n for n, part in enumerate(parts) if "[[" not in part), None)
            if not pipe or last is None or set(name) & set("[]\n"):
                return None
            body = "]]".join(parts[: last + 1])
            caption = body[body.replace("]", "[").split("[")[0].rfind("|") + 1 :]
            last_character = caption.rstrip(" ]")[-1:] if keep else ""
            sentence = {"": "", ".": caption}.get(last_character, caption + ".")
            return start + len(f"{name}|{body}]]"), sentence

        return rule

    return apply_rule(
        apply_rule(text.replace("│", "|"), "[[", embed("File")), "[[", embed("Image")
    )


def strip_non_prose(text):
    text = between(text, "<!--", ["-->"], lambda inner: "")
    for tag in ("ref", "nowiki", "math"):
        text = between(
            text,
            f"<{tag}",
            [f"</{tag}>", "/>"],
            lambda inner: {">": "", " ": ""}.get(inner[:1]),
        )
    return text


def strip_tags(text):
    return between(text, "<", [">"], lambda inner: "")


def flatten_headings(text):
    def rule(text, start):
        rest = text[start - 2 :]
        for size in range(len(rest) - len(rest.lstrip("=")), 1, -1):
            end = rest.find("=" * size, size)
            if end >= 0 and "\n" not in (title := rest[size:end].strip(whitespace)):
                return start - 2 + end + size, title
        return None

    return apply_rule(text, "==", rule)


def split_categories(text):
    """The text without category assignments, and their contents."""
    found = []
    rest = between(
        text, "[[Category:", ["]]"], lambda inner: found.append(inner) or "", "[]"
    )
    return rest, found


def flatten_tables(text):
    first, *lines = text.replace("||", "\n|").split("\n")
    lines[:-1] = ["" if line[:2] in ("{|", "|-", "|}") else line for line in lines[:-1]]
    cells = [
        line[1:].split("|")[-1] if line[:1] in ("|", "!") else line for line in lines
    ]
    return "\n".join([first, *cells])


def flatten_emphasis(text, quote="\x04"):
    for opening, forbidden, wrap in (
        ("'" * 5, "'", ""),
        ("'" * 3, "\n", ""),
        ("''\"", "\n", quote),
        ("''", "'", quote),
        ('""', "\n", ""),
    ):
        text = between(
            text, opening, [opening[::-1]], f"{wrap}{{}}{wrap}".format, forbidden
        )
    return text.replace("\x04", '"')


def tidy_text(text):
    return "".join(c for c in text if c not in "[]").strip()


def decode_entities(text):
    def character(body):
        code = name2codepoint.get(body)
        for start, alphabet, base in (("#", digits, 10), ("#x", hexdigits, 16)):
            number = body[len(start) :]
            if body.startswith(start) and number and set(number) <= set(alphabet):
                code = int(number, base)
        if (
            code is None
            or 1 <= code <= 5
            or 0xD800 <= code <= 0xDFFF
            or code > 0x10FFFF
        ):
            return None
        return chr(code)

    return between(text, "&", [";"], character)


def _format_marked_link(target, anchor):
    return f"{OPEN}{target}{ANCHOR}{anchor}{CLOSE}" if anchor else ""


def mark_external_links(text):
    def link(inner):
        scheme, slashes, rest = inner.partition("://")
        address = rest.split(" ")[0]
        is_link = scheme and slashes and is_word(scheme)
        return _format_marked_link(address, rest[len(address) :]) if is_link else None

    return between(text, "[", ["]"], link, "\n")


def mark_piped_links(text, prefix):
    def link(inner):
        name, pipe, anchor = inner.removeprefix(":").rpartition("|")
        return _format_marked_link(prefix + name, anchor) if pipe else None

    return between(text, "[[", ["]]"], link, "[]")


def mark_plain_links(text, prefix):
    def link(inner):
        return _format_marked_link(
            prefix + inner.removeprefix(":"), inner.removeprefix(":")
        )

    return between(text, "[[", ["]]"], link, "[]|")


def canonical_title(title):
    name = "_".join(title.split(" ")).strip("_").strip()
    capital = name[:1].upper()
    return capital + name[1:] if name[:1].islower() and len(capital) == 1 else name


def canonical_target(url, prefix):
    before, found, title = url.partition(prefix)
    return prefix + canonical_title(title) if found and not before else url


def parse_marked_text(marked, prefix):
    """The text and its links. Each open link is a list of parts, each a [text, links]."""
    stack = [[["", []]]]
    for character in marked:
        if character == OPEN:
            stack.append([["", []]])
        elif character == ANCHOR:
            stack[-1].append(["", []])
        elif character == CLOSE:
            if len(stack) == 1 or len(stack[-1]) != 2:
                raise BrokenLink
            (target, _), (anchor, inner) = stack.pop()
            links = inner or [(canonical_target(target, prefix), 0, len(anchor))]
            part = stack[-1][-1]
            part[1] += [
                (url, len(part[0]) + a, len(part[0]) + b) for url, a, b in links
            ]
            part[0] += anchor
        else:
            stack[-1][-1][0] += character
    if len(stack) != 1 or len(stack[0]) != 1:
        raise BrokenLink
    text, links = stack[0][0]
    return text, [link for link in links if link[1] < link[2]]


def convert(wikitext, prefix):
    """The plain text and links of some markup."""
    text = inline_captions(split_templates(split_language_block(wikitext)[0])[0])
    for extra in (lambda text: flatten_headings(strip_tags(text)), str, str):
        text = mark_external_links(split_categories(extra(strip_non_prose(text)))[0])
        text = flatten_tables(mark_plain_links(mark_piped_links(text, prefix), prefix))
        text = flatten_emphasis("".join(text.split("[]")), "&quot;")
    return parse_marked_text(decode_entities(tidy_text(text)), prefix)

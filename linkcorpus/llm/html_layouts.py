"""Generate synthetic HTML layouts around known article text to augment a small labelled dataset.

Automatically labelled pages have clean markup and often come from a single site. These layouts add
typical boilerplate around and within their text, with and without descriptive classes and ids, and
give the main content misleading names that resemble boilerplate.
"""

import random
from collections.abc import Sequence
from html import escape

# Class and id keywords found on real pages: link lists, other boilerplate, user comments, main
# content, and generic layout.
_LINK_NAMES = (
    """nav navbar navigation menu breadcrumb breadcrumbs pager pagination related
    recommended trending share sharing social tags tagcloud toolbar topbar""".split()
)
_NOTICE_NAMES = (
    """ad ads adsbygoogle advert advertisement sponsor sponsored promo banner masthead
    header footer foot contentinfo copyright legal disclaimer side sidebar aside complementary rail
    widget newsletter subscribe signup login search cookie cookies consent gdpr notice alert popup
    modal dialog byline meta""".split()
)
_COMMENT_NAMES = (
    """comment comments commentlist reply replies respond responses disqus discussion
    feedback""".split()
)
_CONTENT_NAMES = "article body content entry lead main post prose story text".split()
_LAYOUT_NAMES = (
    """area articles bar block bottom box col container inner item left links list page
    panel posts right row section site slot top wrap wrapper""".split()
)

_BOILERPLATE_NAMES = _LINK_NAMES + _NOTICE_NAMES + _COMMENT_NAMES
_MAX_LINE_LENGTH = 1000
_INLINE_TAGS = ["span", "span", "b", "code", "em", "i", "small", "strong"]
_BOILERPLATE_TAGS = ["aside", "dialog", "footer", "form", "nav"]
_PARAGRAPH_TEMPLATES = [
    *["<p{}>{}</p>"] * 12,
    *["<div>{1}</div>"] * 3,
    "<pre{}>{}</pre>",
    "<blockquote{}>{}</blockquote>",
    "<blockquote><p{}>{}</p></blockquote>",
    "<ul><li{}>{}</li></ul>",
    "<ol><li{}>{}</li></ol>",
    "<dl><dd{}>{}</dd></dl>",
    "<table><tr><td{}>{}</td></tr></table>",
    "<table><tr><th{}>{}</th></tr></table>",
    "<figure><img src=x><figcaption{}>{}</figcaption></figure>",
]


class SyntheticLayout:
    """A random page, determined by ``seed``, whose main ``text`` is sampled from the given lines.

    Boilerplate is left unmarked only where a reader could still tell it from the main content.
    """

    def __init__(self, seed: int, lines: Sequence[str]) -> None:
        self._rng = rng = random.Random(seed)
        self._lines = [
            line[:_MAX_LINE_LENGTH] for line in rng.choices(lines, k=rng.randint(1, 6))
        ]
        self._words = [word for line in self._lines for word in line.split()]
        self._tag = rng.choice(
            ["article"] * 4 + ["div"] * 3 + ["main", "section", "td", ""]
        )
        self._has_head = self._chance(0.65)
        self._has_h1 = self._has_head and self._chance(0.75)
        self._is_marked = self._tag in ("article", "main")
        self._has_edges = self._is_marked or self._has_head and bool(self._tag)
        self._named_share = rng.choice([0.0, 0.8, 1.0])
        self._main: list[str] = []
        self.html = self._fragment() if self._chance(0.04) else self._page()
        self.text = "\n".join(self._main)

    def _chance(self, prob: float) -> bool:
        return self._rng.random() < prob

    def _made_up_word(self) -> str:
        return "".join(self._rng.choices("abcdefghiklmnoprstuv", k=7))

    def _phrase(self, max_words: int, suffix: str = "") -> str:
        words = self._rng.choices(self._words, k=self._rng.randrange(max_words))
        return " ".join([*words, self._made_up_word()]) + suffix

    def _sentence(self, max_words: int) -> str:
        return self._phrase(max_words, "." * self._chance(0.7))

    def _named(self, keywords: Sequence[str], noise_prob: float = 0.15) -> str:
        """Return a class or id attribute with one of ``keywords``, possibly among other words."""
        rng = self._rng
        parts = [rng.choice(keywords)]
        if self._chance(0.5):
            parts.append(
                rng.choice(rng.choice([_LAYOUT_NAMES] * 2 + [_CONTENT_NAMES, keywords]))
            )
            rng.shuffle(parts)
        if self._chance(0.3):
            return f' id="{"-".join(parts)}"'
        parts += [self._made_up_word()] * self._chance(noise_prob)
        extra_class = rng.choice(
            ["", "", "", self._made_up_word(), rng.choice(_LAYOUT_NAMES)]
        )
        return f' class="{"-".join(parts)} {extra_class}"'

    def _topical(self, attribute: str, prob: float) -> str:
        """With probability ``prob``, return a topic or style attribute, often boilerplate-like."""
        rng = self._rng
        parts = [
            rng.choice(
                rng.choice([_BOILERPLATE_NAMES] * 3 + [_CONTENT_NAMES, _LAYOUT_NAMES])
            )
        ]
        parts = parts * self._chance(0.8) + [self._made_up_word()]
        return (
            f' {attribute}="{"-".join(rng.sample(parts, len(parts)))}"'
            * self._chance(prob)
        )

    def _links(self) -> str:
        links = [
            f"<a href=/>{escape(self._phrase(5))}</a>"
            for _ in range(self._rng.randint(1, 3))
        ]
        items = "".join(f"<li>{link}</li>" for link in links)
        return f"<ul>{items}</ul>" if self._chance(0.7) else " | ".join(links)

    def _prose(self, max_words: int) -> str:
        text = escape(self._sentence(max_words))
        return f"<p>{text}</p>" if self._chance(0.65) else text

    def _furniture(self, is_named: bool) -> str:
        rng = self._rng
        keywords = rng.choice(
            [_LINK_NAMES, _NOTICE_NAMES, _NOTICE_NAMES, _COMMENT_NAMES]
        )
        has_links = self._chance(0.6 if keywords is _LINK_NAMES else 0.1)
        content = self._links() if has_links else self._prose(rng.choice([8, 25, 100]))
        if content.startswith("<p>"):
            content *= rng.choice([1, 1, 1, 2, 3])
        if self._chance(0.15):
            tag = rng.choice(["h2"] * self._has_edges + ["h3", "h4"])
            title = rng.choice(["{}", "<a href=/>{}</a>"]).format(
                escape(self._phrase(4))
            )
            content = f"<{tag}>{title}</{tag}>{content}"
        article_tags = ["article"] * (self._tag == "article" and self._has_h1)
        if self._chance(0.3):
            tag = rng.choice(["div", *article_tags])
            content = f"<{tag}>{content}</{tag}>"
        if not is_named:
            tag = rng.choice(
                ["div", "div", "div", "div" if self._tag == "section" else "section"]
            )
            return (
                content if content.startswith("<ul>") else f"<{tag}>{content}</{tag}>"
            )
        if self._chance(0.2):
            tag = rng.choice(_BOILERPLATE_TAGS + article_tags)
            return f"<{tag}>{content}</{tag}>"
        tag = rng.choice(
            ["div"] * 4 + ["section"] + ["p", "span"] * ("<" not in content)
        )
        return f"<{tag}{self._named(keywords, 0.15 * (tag == 'div'))}>{content}</{tag}>"

    def _margin(self, max_blocks: int) -> str:
        parts = []
        for _ in range(self._rng.randint(0, max_blocks)):
            if (is_named := self._chance(self._named_share)) or self._has_edges:
                parts.append(self._furniture(is_named))
            else:
                blurb = f"<div>{self._prose(10)}</div><div>{self._links()}</div>"
                links = self._links()
                links = links if links.startswith("<ul>") else f"<div>{links}</div>"
                parts.append(links + blurb * self._chance(0.5))
        return "".join(parts)

    def _kept(self, line: str, link_prob: float = 0.0) -> str:
        self._main.append(line)
        if self._chance(link_prob * self._has_edges):
            return f"<a href=/>{escape(line)}</a>"
        if self._chance(0.2):
            tag = self._rng.choice(_INLINE_TAGS)
            return f"<{tag}{self._topical('class', 0.5)}>{escape(line)}</{tag}>"
        first, space, rest = escape(line).partition(" ")
        is_linked = rest.count(" ") and self._chance(0.2)
        return f"<a href=/>{first}</a>{space}{rest}" if is_linked else escape(line)

    def _heading(self, level: str) -> str:
        return f"<h{level}{self._topical('id', 0.4)}>{self._kept(self._phrase(7), 0.2)}</h{level}>"

    def _paragraph(self, line: str) -> str:
        if self._chance(0.5):
            line = self._sentence(self._rng.choice([3, 8, 25]))
        text = self._kept(line, 0.08)
        if self._chance(0.1):
            text += f"<br>{self._kept(self._sentence(8))}"
        return self._rng.choice(_PARAGRAPH_TEMPLATES).format(
            self._topical("class", 0.2), text
        )

    def _section(self, line: str) -> str:
        if not self._chance(0.25):
            return self._paragraph(line)
        heading = self._heading(self._rng.choice("2234")) if self._chance(0.7) else ""
        text = heading + self._paragraph(line)
        tag = self._rng.choice(["section", "div"])
        return (
            f"<{tag}{self._topical('id', 0.8)}>{text}</{tag}>"
            if self._chance(0.7)
            else text
        )

    def _head(self) -> str:
        heading = self._heading("1" if self._has_h1 else "2")
        if not (self._tag and self._chance(0.3)):
            return heading
        byline = f"<i>{escape(self._phrase(4))}</i>" * self._chance(0.5)
        lead = (
            f"<p>{self._kept(self._phrase(20, '.'))}</p>" if self._chance(0.5) else ""
        )
        return f"<header>{heading}{byline}{lead}</header>"

    def _chapters(self) -> str:
        """A story of sections side by side, of which the first has the headline."""
        levels = ["1" if self._has_h1 else "2", *"2" * len(self._lines)]
        parts = (
            self._heading(level) + self._paragraph(self._phrase(30, "."))
            for level in levels
        )
        body = "".join(
            f"<section{self._topical('id', 0.3)}>{part}</section>" for part in parts
        )
        return f"<{self._tag}>{body}</{self._tag}>" if self._tag else body

    def _story(self) -> str:
        if self._has_head and self._chance(0.06):
            return self._chapters()
        header = self._head() if self._has_head else ""
        if self._is_marked and self._chance(0.25):
            tag = self._rng.choice(["section", "div"])
            header = f"<{tag}>{header}{self._paragraph(self._phrase(20, '.'))}</{tag}>"
        boilerplate_prob = self._rng.choice([0.0, 0.5, 0.9])
        body = "".join(
            self._section(line)
            + (self._furniture(True) if self._chance(boilerplate_prob) else "")
            for line in self._lines
        )
        attrs = self._named(_CONTENT_NAMES) * self._chance(self._named_share)
        if self._tag == "main" and self._has_h1 and self._chance(0.5):
            body = f"<article>{body}</article>"
        elif self._chance(0.3):
            body, attrs = f"<div{attrs}>{body}</div>", ""
        if self._has_edges:
            attrs = self._topical(self._rng.choice(["class", "id"]), 0.3) or attrs
        return (
            f"<{self._tag}{attrs}>{header}{body}</{self._tag}>"
            if self._tag
            else header + body
        )

    def _fragment(self) -> str:
        """Generate a short text fragment with no surrounding page."""
        line = self._sentence(self._rng.choice([2, 20]))
        return self._kept(line) if self._chance(0.3) else self._paragraph(line)

    def _page(self) -> str:
        page = self._story()
        for _ in range(self._rng.randint(0, 2)):
            tag = self._rng.choice(
                ["div", "div", "div"] + ["main", "form"] * self._has_h1
            )
            attrs = self._named(_LAYOUT_NAMES) * self._chance(self._named_share)
            page = f"<{tag}{attrs}>{self._margin(1)}{page}{self._margin(1)}</{tag}>"
        cells = (self._margin(2), page, self._margin(2))
        table_html = f"<table><tr><td>{'</td><td>'.join(cells)}</td></tr></table>"
        page = table_html if self._chance(0.2) else "".join(cells)
        if self._chance(0.3):
            tag = self._rng.choice(
                ["header", "header", "div id=header", "div class=site-header"]
            )
            site_title = f"<h1>{escape(self._phrase(2))}</h1>" * self._chance(0.5)
            subhead = self._prose(15) * self._chance(
                0.5
            ) + self._links() * self._rng.choice([0, 2])
            page = f"<{tag}>{site_title}{subhead}</{tag.split()[0]}>{page}"
        return f"<html><body>{page}</body></html>" if self._chance(0.7) else page

"""Pure-Python reference implementations that compute expected job output from lists of rows."""

from collections import defaultdict
from types import SimpleNamespace
from xml.dom.minidom import parseString
from xml.parsers.expat import ExpatError

import regex

from linkcorpus.queries.tables import PREFIX
from tests.support import slow_markup, tables


def parse_page(xml):
    """Parse page XML into a record with a parse status and the page fields."""
    null_fields = dict.fromkeys(["page_id", "title", "ns", "redirect", "wikitext"])

    def find_child(element, name):
        children = element.childNodes if element else []
        return next((node for node in children if node.nodeName == name), None)

    def get_child_text(element, name):
        nodes = (
            find_child(element, name).childNodes if find_child(element, name) else []
        )
        return "".join(
            node.data for node in nodes if node.nodeName in ("#text", "#cdata-section")
        )

    try:
        root = find_child(parseString(xml or ""), "page")
    except ExpatError:
        root = None
    if root is None:
        return SimpleNamespace(status="malformed", **null_fields)
    title, ns, raw_id = (get_child_text(root, name) for name in ("title", "ns", "id"))
    if not (title and ns and regex.fullmatch(r"\s*[-+]?[0-9]{1,18}\s*", raw_id)):
        return SimpleNamespace(status="incomplete", **null_fields)
    redirect = find_child(root, "redirect")
    text = get_child_text(find_child(root, "revision"), "text")
    return SimpleNamespace(
        status="ok",
        page_id=int(raw_id),
        title="_".join(title.split(" ")),
        ns=ns,
        redirect=dict(redirect.attributes.items()).get("title") if redirect else None,
        wikitext=text if text.strip(" \t\r\n") and not redirect else None,
    )


def is_article(page):
    return page.ns == "0" and page.redirect is None and bool(page.wikitext)


def convert_page(page):
    return slow_markup.convert(page.wikitext, PREFIX)


def redirect_pairs(pages):
    redirects = (page for page in pages if page.redirect is not None)
    return [
        (PREFIX + p.title, PREFIX + slow_markup.canonical_title(p.redirect))
        for p in redirects
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def min_destinations(pairs):
    return {
        source: min(destinations)
        for source, destinations in group_by_key(pairs).items()
    }


def resolved_corpus(pages):
    """Map each article's page ID to (title, text, links), applying the redirects in ``pages``."""
    lookup = min_destinations(redirect_pairs(pages))
    corpus = {}
    for page in filter(is_article, pages):
        text, links = convert_page(page)
        corpus[page.page_id] = (
            page.title,
            text,
            [(lookup.get(t, t), a, b) for t, a, b in links],
        )
    return corpus


def dedupe_and_sort_edits(edits):
    return sorted(
        {e.rev_id: e for e in edits}.values(), key=lambda e: (e.edited_at, e.rev_id)
    )


def apply_edits(pages, edits):
    latest = {page.page_id: page for page in [*pages, *dedupe_and_sort_edits(edits)]}
    return [page for page in latest.values() if not getattr(page, "is_deleted", False)]


def link_changes(pages, edits):
    def get_targets(page):
        is_active = is_article(page) and not getattr(page, "is_deleted", False)
        return {link[0] for link in convert_page(page)[1]} if is_active else set()

    targets_by_page = {page.page_id: get_targets(page) for page in pages}
    for edit in dedupe_and_sort_edits(edits):
        before = targets_by_page.get(edit.page_id, set())
        after = get_targets(edit)
        targets_by_page[edit.page_id] = after
        for target in before ^ after:
            yield edit.rev_id, edit.page_id, target, (
                "added" if target in after else "removed"
            )


def exported_articles(exports):
    pages = ((export.export_id, parse_page(export.page_xml)) for export in exports)
    return [
        (n, p.page_id, p.title, *convert_page(p)) for n, p in pages if is_article(p)
    ]


def current_articles(edits):
    articles = filter(is_article, apply_edits([], edits))
    return [
        (page.page_id, page.rev_id, page.title, *convert_page(page))
        for page in articles
    ]


def redirect_table(pages, edits):
    groups = group_by_key(redirect_pairs(apply_edits(pages, edits)))
    return [(source, min(targets), len(targets)) for source, targets in groups.items()]


def read_redirect_lookup(data_dir):
    return min_destinations(
        (r.source, r.destination) for r in tables.read(data_dir, "redirects")
    )


def mentions(data_dir):
    """Yield (article_id, pos, anchor, entity) for each mention."""
    lookup = read_redirect_lookup(data_dir)
    for article in tables.read(data_dir, "articles"):
        for pos, link in enumerate(article.links or []):
            target, start, stop = link.values()
            if None in (target, start, stop, article.text) or not target.startswith(
                PREFIX
            ):
                continue
            if 0 <= start < stop <= len(article.text):
                yield article.article_id, pos, article.text[start:stop], lookup.get(
                    target, target
                )


def link_graph(data_dir):
    """Build an adjacency map of the form {source title: {target title: minimum link pos}}."""
    lookup = read_redirect_lookup(data_dir)
    rows = tables.read(data_dir, "link_rows")
    titles_by_url = {PREFIX + row.title: row.title for row in rows}
    graph = {title: {} for title in titles_by_url.values()}
    for row in sorted(rows, key=lambda row: row.pos):
        target_title = titles_by_url.get(lookup.get(row.target, row.target))
        if target_title not in (None, row.title):
            graph[row.title].setdefault(target_title, row.pos)
    return graph


def reversed_graph(graph):
    incoming = group_by_key((dst, src) for src in graph for dst in graph[src])
    return {node: incoming[node] for node in graph}


def undirected(graph):
    incoming = reversed_graph(graph)
    return {node: {*graph[node], *incoming[node]} for node in graph}


def shortest_distances(graph, sources, max_hops=None):
    """Return the minimum hop count from ``sources`` to each reachable node, using BFS."""
    distances, frontier, hops = {}, set(sources), 0
    while frontier and (max_hops is None or hops <= max_hops):
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            dst for node in frontier for dst in graph.get(node, ())
        } - distances.keys()
        hops += 1
    return distances

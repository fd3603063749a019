"""Read Parquet tables without Spark and generate small test datasets. All data is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from linkcorpus.queries.tables import PREFIX

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_SPAN = {"target": _TEXT, "start": _INT, "stop": _INT}
_PAGE = {"title": _TEXT, "ns": _TEXT, "redirect": _TEXT, "wikitext": _TEXT}
_EDIT = {"edited_at": _TIME, "received_at": _TIME, "is_deleted": pa.bool_()}
_LINKS = pa.list_(pa.struct(_SPAN))
_COLUMNS = {
    "wiki_pages": {"page_id": _LONG, **_PAGE},
    "page_edits": {"rev_id": _LONG, "page_id": _LONG, **_EDIT, **_PAGE},
    "page_exports": {"export_id": _LONG, "received_at": _TIME, "page_xml": _TEXT},
    "articles": {"article_id": _LONG, "title": _TEXT, "text": _TEXT, "links": _LINKS},
    "article_labels": {"article_id": _LONG, "entity_type": _TEXT},
    "redirects": {"source": _TEXT, "destination": _TEXT},
    "link_rows": {"title": _TEXT, "pos": _INT, **_SPAN},
    "corpus_lines": {"line_id": _LONG, "json_line": _TEXT},
    "tagged_texts": {"text_id": _LONG, "tagged_text": _TEXT},
    "wiki_namespaces": {"ns": _TEXT, "ns_name": _TEXT},
}

MIDNIGHT = datetime(2024, 5, 1, tzinfo=UTC)

MARKUP_PIECES = (
    *(
        "a",
        "b c",
        "é",
        "😀",
        "ß",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\xa0",
        *".:_#",
        "$1",
    ),
    *(
        "[[",
        "[[",
        "]]",
        "]]",
        "[",
        "]",
        "|",
        "|",
        "[[a]]",
        "[[b|c]]",
        "[[a|]]",
        "[[:d]]",
        "[]",
    ),
    *(
        "[http://x.example",
        "[ftp://y z]",
        "[é1://u]",
        "[//v w]",
        "[[File:",
        "[[image:p|",
        "\\",
    ),
    *(
        "[[file:f|thumb|",
        "[[Category:",
        "[[Category:c|k]]",
        "\n[[de:X]]",
        "\n[[zh-é:Y\nZ]]",
        "│",
    ),
    *("{{t}}", "{{t|{{u}}}}", "{{", "}}", "}}", "{", "}"),
    *("\n{|", "\n|-", "\n|}", "||", "\n!", "\n|"),
    *(
        "<!--",
        "-->",
        "<ref>",
        "<ref ",
        "</ref>",
        "/>",
        "<math>",
        "</math>",
        "<nowiki>",
        "<",
        ">",
    ),
    *(
        "==",
        "===",
        "=",
        "\n== H ==\n",
        "\n===a=b== ",
        "''",
        "'''",
        "'''''",
        "'",
        '"',
        '""',
        "''\"",
    ),
    *(
        "&amp;",
        "&nbsp;",
        "&#91;",
        "&#x1F600;",
        "&#1;",
        "&#0065;",
        "&#xFEFF;",
        "&bogus;",
        "&",
        ";",
    ),
)

_TITLES = (
    "Hub",
    "A",
    "B_b",
    "É",
    "😀",
    "ﬁ",
    "Category:A",
    "Talk:X",
    "",
    *"CDEFGHIJKLMN",
)
_WORDS = (
    "hub",
    "Hub",
    "the",
    "A",
    "B b",
    "É",
    "İ",
    "ΟΣ",
    "😀",
    "4²",
    ",",
    "-",
    "\n",
    "\n\n",
)


def read(data_dir, name):
    """Read a table as a list of rows with attribute access to columns."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir, query):
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def write_all_tables(data_dir, rows_by_table):
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def page_xml(page_id, title, ns="0", redirect=None, wikitext=None):
    redirect = (
        "" if redirect is None else f"    <redirect title={quoteattr(redirect)} />\n"
    )
    return (
        f"<page>\n    <title>{escape(title)}</title>\n    <ns>{ns}</ns>\n    <id>{page_id}</id>\n"
        f"{redirect}    <revision>\n      <id>99</id>\n"
        f'      <text xml:space="preserve">{escape(wikitext or "")}</text>\n'
        "    </revision>\n  </page>"
    )


def random_markup(rng, max_pieces=14):
    return "".join(rng.choices(MARKUP_PIECES, k=rng.randint(0, max_pieces)))


def make_edge_case_rows(seed=7):
    """Generate rows for every table, with skewed keys (a third identical) and many invalid values."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def gen_title():
        return "Hub" if rng.random() < 1 / 3 else rng.choice(_TITLES)

    def gen_url():
        return PREFIX + rng.choice(
            [gen_title(), gen_title(), gen_title() + "#s", f"R{rng.randrange(12)}"]
        )

    def gen_target():
        return rng.choice(
            [gen_url()] * 9 + ["X.example/a", "x.example:80", "/b", "É.example?c"]
        )

    def gen_timestamp():
        return MIDNIGHT + timedelta(minutes=30 * rng.randrange(8))

    def gen_page():
        title = gen_title()
        ns = rng.choice(["0", "0", "0", "14", "00"])
        title = f"Category:{title}" if ns == "14" else title
        markup = f"[[{gen_title()}]] [[Category:{gen_title()}]]{random_markup(rng)}"
        redirect = rng.choice([None, None, None, gen_title().lower()])
        return title, ns, redirect, maybe_null(rng.choice([markup] * 6 + ["", " "]))

    def gen_edit(rev_id):
        edited_at = gen_timestamp()
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 100_000]))
        page_id = 1 if rng.random() < 1 / 3 else rng.randrange(140)
        return (
            rev_id,
            page_id,
            edited_at,
            edited_at + delay,
            rng.random() < 0.2,
            *gen_page(),
        )

    def gen_article():
        text = " ".join(rng.choices(_WORDS, k=rng.choice([0, 5, 20, 20, 700])))
        starts = [rng.randint(-1, len(text)) for _ in range(rng.randrange(9))]
        links = [
            (gen_target(), start, start + rng.choice([0, 1, 2, 3, 7, 13]))
            for start in starts
        ]
        links = [dict(zip(_SPAN, map(maybe_null, link))) for link in links]
        return {
            "title": gen_title(),
            "text": maybe_null(text),
            "links": maybe_null(links),
        }

    def maybe_corrupt(text):
        return maybe_null(
            text[: rng.randrange(len(text))] if rng.random() < 0.1 else text
        )

    def gen_tagged_text():
        opening_tag = f'<a href="{gen_target().lower()}">'
        pieces = [opening_tag, '<a href="">', "</a>", "</a>", "😀", '"\n', "\x01"]
        return maybe_null("x".join(rng.choices(pieces, k=rng.randrange(8))))

    edits = [gen_edit(rev_id) for rev_id in range(150)]
    links = [
        (gen_title(), rng.randrange(5), gen_target(), 0, rng.randrange(3))
        for _ in range(700)
    ]
    links += [
        ("Orphan", 0, PREFIX + "End", 0, 1),
        ("End", 0, "", 0, 1),
        ("Alone", 0, "", 0, 1),
    ]
    chain = [(f"{PREFIX}R{n}", f"{PREFIX}R{n + 1}") for n in range(6)]
    redirects = [
        (PREFIX + rng.choice(["R7", "R8", "R9", "C", "D#s"]), gen_url())
        for _ in range(8)
    ]
    return {
        "wiki_pages": [(page_id, *gen_page()) for page_id in range(120)],
        "page_edits": edits + edits[::7],
        "page_exports": [
            (
                n,
                gen_timestamp(),
                maybe_corrupt(page_xml(rng.randrange(50), *gen_page())),
            )
            for n in range(90)
        ],
        "articles": [
            (article_id, *gen_article().values()) for article_id in range(-5, 90)
        ],
        "article_labels": [
            (n, rng.choice(["place", "work"])) for n in range(0, 120, 2)
        ],
        "redirects": [*chain, *chain[:2], *redirects, (PREFIX + "E", PREFIX + "E")],
        "link_rows": links + links[::9],
        "corpus_lines": [
            (n, maybe_corrupt(json.dumps(gen_article()))) for n in range(90)
        ],
        "tagged_texts": [(n, gen_tagged_text()) for n in range(90)],
        "wiki_namespaces": [("0", ""), ("1", "Talk"), ("14", "Category")],
    }

"""Tests for table cell extraction against a line-based Python parser, using synthetic markup."""

import random
import re

from linkcorpus.operators.tables import table_cells
from linkcorpus.queries import pages
from linkcorpus.queries.tables import PREFIX
from linkcorpus.schemas import PAGE
from tests.support import slow_markup, slow_wiki, tables
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan

LINES = [
    *(
        "{| class=x",
        "{|",
        "|}",
        "|} after",
        "|-",
        "|- style",
        "|+ A caption",
        "",
        "more",
        " |a",
    ),
    *(
        "|",
        "!",
        "||",
        "|||a",
        "| a || [[b|c]] ||",
        "! h !! s | i || [j|k",
        "| x !! y",
        "|w|v|u",
    ),
    *("{{t|\n|-\n}}", "<!--\n|}\n-->", "| [[d]] | e", "|a<ref>|| b</ref>", "{<!---->|"),
]


def expected_cells(wikitext):
    text = slow_markup.strip_non_prose(slow_markup.split_templates(wikitext)[0])
    parsed_tables, stack = [], []
    for line in text.split("\n"):
        if line.startswith("{|"):
            parsed_tables.append({"rows": [[]], "latest": None})
            stack.append(parsed_tables[-1])
        elif line.startswith("|}") or not stack:
            del stack[-1:]
        elif line.startswith(("|-", "|+")):
            stack[-1]["rows"] += [[]] * line.startswith("|-")
            stack[-1]["latest"] = None
        elif line.startswith(("|", "!")):
            for raw_cell in re.split(
                r"\|\||!!" if line[0] == "!" else r"\|\|", line[1:]
            ):
                before, pipe, after = raw_cell.partition("|")
                content = after if pipe and "[[" not in before else raw_cell
                stack[-1]["latest"] = [line[0] == "!", content]
                stack[-1]["rows"][-1].append(stack[-1]["latest"])
        elif stack[-1]["latest"]:
            stack[-1]["latest"][1] += "\n" + line
    for table_no, table in enumerate(parsed_tables):
        for row_no, row in enumerate(filter(None, table["rows"])):
            for cell_no, (is_header, markup) in enumerate(row):
                yield table_no, row_no, cell_no, is_header, *slow_markup.convert(
                    markup, PREFIX
                )


def test_article_table_cells_match_reference_parser(spark, data_dir):
    articles = filter(slow_wiki.is_article, tables.read(data_dir, "wiki_pages"))
    expected = [
        (page.page_id, *cell)
        for page in articles
        for cell in expected_cells(page.wikitext)
    ]
    assert_same_rows(pages.table_cells(spark, data_dir), expected)


def test_parses_nested_unclosed_and_long_tables_with_one_shuffle(spark):
    rng = random.Random(0)
    texts = ["\n".join(rng.choices(LINES, k=n % 40)) for n in range(600)]
    texts += ["{|\n|" + "||".join(map(str, range(20_000))), "{|\n|a\n" * 5000]
    wiki_pages = spark.createDataFrame(
        [(n, "T", "0", None, text) for n, text in enumerate(texts)], PAGE
    )
    cells = table_cells(wiki_pages, PREFIX)
    assert physical_plan(cells).count("Exchange") == 1
    expected = [
        (n, *cell) for n, text in enumerate(texts) for cell in expected_cells(text)
    ]
    assert_same_rows(cells, expected)

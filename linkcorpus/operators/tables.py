"""Extract individual cells from the wikitext tables that cleaning would flatten.

Table markup is line-based, and each line's meaning depends on the preceding lines. The lines of
pages with tables are therefore shuffled once, by page, and parsed with running window aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.sql import literal
from linkcorpus.operators import cleaning
from linkcorpus.operators.pages import convert_markup, select_articles
from linkcorpus.schemas import DEFAULT_PREFIX

_TABLE_KEY = ("page_id", "table_no")
_CELL_ATTRIBUTES = r"\A(?:[^|\[]++|\[(?!\[))*+\|"


def _running_aggregate_expr(aggregate: str, *partition_keys: str) -> str:
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY line_no ROWS UNBOUNDED PRECEDING"
    return f"{aggregate} OVER ({window_spec})"


def _extract_table_lines(pages: DataFrame) -> DataFrame:
    """Return each ``line`` inside a table, with the ``table_no`` of its innermost table."""
    # An unmatched closing marker lowers all later levels, so subtract the running minimum.
    depth_expr = (
        f"level - least({_running_aggregate_expr('min(level)', 'page_id')}, 0) AS depth"
    )
    opening_no_expr = f"IF(step = 1, {_running_aggregate_expr('count_if(step = 1)', 'page_id')} - 1, NULL) AS opening_no"
    return (
        select_articles(pages)
        .transform(cleaning.strip_templates)
        .transform(cleaning.strip_non_prose)
        # The generator stops predicate pushdown from duplicating the cleaning in the filter.
        .selectExpr("page_id", "explode(array(text)) AS text")
        .filter("contains(text, '{|')")
        .selectExpr("page_id", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .selectExpr(
            "*",
            "CASE left(line, 2) WHEN '{|' THEN 1 WHEN '|}' THEN -1 ELSE 0 END AS step",
        )
        .selectExpr(
            "*",
            f"{_running_aggregate_expr('sum(step)', 'page_id')} AS level",
            opening_no_expr,
        )
        .selectExpr("*", depth_expr)
        .filter("depth > 0")
        .selectExpr(
            "*",
            f"int({_running_aggregate_expr('max(opening_no)', 'page_id', 'depth')}) AS table_no",
        )
        .filter("step = 0")
    )


def _extract_cell_lines(lines: DataFrame) -> DataFrame:
    """Return lines that start cells, with ``row_mark`` and any continuation lines in ``rest``."""
    head_no_expr = "max(IF(left(line, 1) IN ('|', '!'), line_no, NULL))"
    return (
        lines.withColumn(
            "head_no", F.expr(_running_aggregate_expr(head_no_expr, *_TABLE_KEY))
        )
        .withColumn(
            "row_mark",
            F.expr(
                _running_aggregate_expr("count_if(startswith(line, '|-'))", *_TABLE_KEY)
            ),
        )
        .filter("head_no IS NOT NULL")
        .groupBy(*_TABLE_KEY, "row_mark", "head_no")
        .agg(F.expr("sort_array(collect_list((line_no, line))).line AS lines"))
        .selectExpr(
            *(*_TABLE_KEY, "row_mark", "head_no", "lines[0] AS line"),
            r"concat_ws('\n', '', slice(lines, 2, size(lines))) AS rest",
        )
        .filter("left(line, 2) NOT IN ('|-', '|+')")
    )


def table_cells(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row per table cell in the articles, as plain ``text`` with ``links``.

    Tables, including nested and unclosed ones, are numbered in opening order. Rows without cells
    are not counted, and row and column spans are ignored. Captions and cell attributes are dropped.
    Templates, comments and footnotes are stripped first, so tables inside them produce no rows.
    """
    separator_expr = rf"IF(is_header, {literal(r'\|\||!!')}, {literal(r'\|\|')})"
    content_expr = f"regexp_replace(piece, {literal(_CELL_ATTRIBUTES)}, '')"
    table_window = "PARTITION BY page_id, table_no"
    return (
        _extract_cell_lines(_extract_table_lines(pages))
        .selectExpr("*", "startswith(line, '!') AS is_header")
        .selectExpr("*", f"split(substring(line, 2), {separator_expr}) AS pieces")
        .selectExpr("*", "size(pieces) - 1 AS last_piece")
        .selectExpr("*", "posexplode_outer(pieces) AS (piece_no, piece)")
        .selectExpr(
            "*", f"concat({content_expr}, IF(piece_no = last_piece, rest, '')) AS text"
        )
        .selectExpr(
            *_TABLE_KEY,
            f"dense_rank() OVER ({table_window} ORDER BY row_mark) - 1 AS row_no",
            f"row_number() OVER ({table_window}, row_mark ORDER BY head_no, piece_no) - 1 AS cell_no",
            *("is_header", "text"),
        )
        .transform(convert_markup, prefix=prefix)
    )

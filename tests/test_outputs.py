"""Test that jobs overwrite the existing contents of their output directory."""

import pytest

from linkcorpus import cli, read_articles
from linkcorpus.queries import corpus, links
from tests.support import tables
from tests.support.comparing import assert_same_rows

WRITE_QUERIES = {
    corpus.write_articles: corpus.ARTICLE_RECORDS_SQL,
    links.backlink_index: links.BACKLINK_INDEX_SQL,
}


@pytest.mark.parametrize("query", WRITE_QUERIES, ids=lambda query: query.__name__)
def test_rerun_overwrites_previous_output(
    spark, sample_dir, awkward_dir, tmp_path, query
):
    query(spark, sample_dir, f"{tmp_path}/out")
    expected = tables.run_sql(awkward_dir, WRITE_QUERIES[query]).to_pylist()
    assert_same_rows(query(spark, awkward_dir, f"{tmp_path}/out"), expected)


def test_process_exports_keeps_latest_valid_export(spark, tmp_path):
    # The truncated page is synthetic test data.
    exports = [tables.page_xml(1, "A", wikitext=text) for text in ("old", "[[b]]")] + [
        "<page><ti"
    ]
    rows = {
        "page_exports": [(n, tables.MIDNIGHT, xml) for n, xml in enumerate(exports)]
    }
    base_dir = tables.write_all_tables(tmp_path, rows)
    paths = [
        f"{base_dir}/{name}" for name in ("page_exports.parquet", "out", "quarantine")
    ]
    cli.main(["process-exports", *paths, "--prefix", "W/"])
    assert_same_rows(read_articles(spark, paths[1]), [("A", "b", [("W/B", 0, 1)])])
    assert_same_rows(spark.read.parquet(paths[2]), [(2, "malformed", "<page><ti")])

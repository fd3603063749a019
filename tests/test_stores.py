"""Tests for incrementally updated tables: versioning, idempotency and interrupted writes."""

import shutil
from datetime import timedelta

from linkcorpus import cli, read_articles
from linkcorpus.plans.corpus_store import CorpusStore
from linkcorpus.plans.page_store import PageStore
from linkcorpus.queries.pages import MERGED_PAGES_SQL
from linkcorpus.queries.tables import PREFIX, table
from linkcorpus.sources.keyed_table import REMOVED, KeyedTable
from tests.support import slow_wiki, tables
from tests.support.comparing import assert_same_rows


def test_keyed_table_preserves_versions_after_compaction_and_partial_writes(
    spark, tmp_path
):
    def make_changes(values_sql):
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS changes(key, value, {REMOVED})"
        )

    keyed_table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_after=3
    )
    assert keyed_table.version is None and keyed_table.read().isEmpty()
    keyed_table.create(make_changes("(1, 'a', false), (2, 'b', false)"))
    keyed_table.create(make_changes("(9, 'created twice', false)"))
    keyed_table.update(make_changes("(2, 'b', true), (3, 'c', false)"))
    keyed_table.update(make_changes("(9, 'applied twice', false)"), version=1)

    make_changes("(9, 'half written', false)").write.parquet(
        f"{tmp_path}/changes-2/part=0"
    )
    assert_same_rows(keyed_table.read(), [(1, "a"), (3, "c")])

    keyed_table.update(make_changes("(2, 'B', false), (3, NULL, false)"))
    keyed_table.update(make_changes("(1, 'a', true), (8, 'never there', true)"))
    keyed_table.update(make_changes("(4, 'd', false)"))
    assert (tmp_path / "snapshot-3").exists()
    assert_same_rows(keyed_table.read(), [(2, "B"), (3, None), (4, "d")])
    assert_same_rows(keyed_table.read(2), [(1, "a"), (2, "B"), (3, None)])
    assert_same_rows(keyed_table.read(0), [(1, "a"), (2, "b")])


def test_update_reads_and_compacts_only_affected_partition(spark, tmp_path):
    def open_table(buckets):
        return KeyedTable(spark, str(tmp_path), "id bigint, n int", ["id"], 2, buckets)

    open_table(buckets=4).create(spark.range(100).selectExpr("id", "0 AS n"))
    keyed_table = open_table(buckets=7)
    key_df = spark.range(5, 6)
    for n in (1, 2, 3):
        keyed_table.update(key_df.selectExpr("id", f"{n} AS n"))
    (partition,) = {path.name for path in tmp_path.glob("changes-*/part=*")}
    assert [path.name for path in tmp_path.glob("snapshot-2/part=*")] == [partition]
    pruned_df = keyed_table.near(key_df).read()
    assert {file.split("/")[-2] for file in pruned_df.inputFiles()} == {partition}
    assert_same_rows(pruned_df.filter("id = 5"), [(5, 3)])
    assert keyed_table.near(key_df.limit(0)).read().isEmpty()

    obsolete_folders = keyed_table.obsolete_folders(oldest_version=3)
    assert obsolete_folders == [
        f"{tmp_path}/{name}/{partition}"
        for name in ("changes-1", "changes-2", "snapshot-0")
    ]
    for folder in obsolete_folders:
        shutil.rmtree(folder)
    assert_same_rows(keyed_table.read(), [(n, 3 * (n == 5)) for n in range(100)])


def test_merge_is_independent_of_batching_and_order(spark, awkward_dir, tmp_path):
    store = PageStore(spark, str(tmp_path))
    store.create(table(spark, awkward_dir, "wiki_pages"))
    edits = table(spark, awkward_dir, "page_edits")
    for predicate in (
        "is_deleted",
        "hour(edited_at) >= 2",
        "hour(edited_at) < 2",
        "is_deleted",
    ):
        store.merge(edits.filter(predicate))
    assert_same_rows(
        store.pages(), tables.run_sql(awkward_dir, MERGED_PAGES_SQL).to_pylist()
    )


def test_refresh_rewrites_only_edited_pages_and_pages_linking_to_changed_redirects(
    spark, tmp_path
):
    def make_edit(rev_id, page_id, *page_fields):
        edited_at = tables.MIDNIGHT + timedelta(hours=rev_id)
        return rev_id, page_id, edited_at, edited_at, False, *page_fields

    rows_by_table = {
        "wiki_pages": [
            (1, "User", "0", None, "[[R]]"),
            (2, "Bystander", "0", None, "[[S]]"),
            (3, "R", "0", "Old", None),
            (4, "S", "0", "Old", None),
        ],
        "page_edits": [
            make_edit(1, 3, "R", "0", "New", None),
            make_edit(2, 5, "Made", "0", None, "[[S]]"),
        ],
    }
    folder = tables.write_all_tables(tmp_path, rows_by_table)
    store = CorpusStore(spark, f"{folder}/store", "W/")
    store.create(table(spark, folder, "wiki_pages"))
    expected = [
        (1, "changed", "User", "R", [("W/New", 0, 1)]),
        (2, "same", "Bystander", "S", [("W/Old", 0, 1)]),
        (5, "added", "Made", "S", [("W/Old", 0, 1)]),
    ]
    assert_same_rows(
        store.report(store.refresh(table(spark, folder, "page_edits"))), expected
    )
    rewritten_ids = spark.read.parquet(f"{folder}/store/changes-1").select("page_id")
    assert_same_rows(rewritten_ids, [(1,), (3,), (5,)])

    store.refresh(table(spark, folder, "page_edits"))
    assert (
        spark.read.schema("page_id bigint")
        .parquet(f"{folder}/store/changes-2")
        .isEmpty()
    )
    assert_same_rows(store.articles(), [(row[0], *row[2:]) for row in expected])


def test_refresh_command_publishes_current_corpus(spark, awkward_dir, tmp_path):
    input_tables = ("wiki_pages", "page_edits")
    paths = [f"{awkward_dir}/{name}.parquet" for name in input_tables]
    cli.main(
        ["refresh", *paths, f"{tmp_path}/store", f"{tmp_path}/out", "--prefix", PREFIX]
    )
    pages = slow_wiki.apply_edits(
        *(tables.read(awkward_dir, name) for name in input_tables)
    )
    expected = slow_wiki.resolved_corpus(pages).values()
    assert_same_rows(read_articles(spark, f"{tmp_path}/out"), expected)

"""Tests that streaming jobs match their batch results despite out-of-order input and a crash."""

import random
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkcorpus.queries.tables import PREFIX, SCHEMAS, table
from linkcorpus.streaming.activity import EditActivity
from linkcorpus.streaming.articles import CurrentArticles, ExportConverter
from linkcorpus.streaming.job import read_feed
from linkcorpus.streaming.links import LinkChangeLog, TargetCounts
from linkcorpus.streaming.redirects import RedirectTable
from tests.support import slow_wiki, tables
from tests.support.comparing import assert_same_rows


@pytest.fixture
def run_with_crash(spark, awkward_dir, tmp_path, as_if_large):
    """Stream a table in random order, crash after writing the second micro-batch, then restart."""

    def run(make_job, table_name):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(len(source_table)), len(source_table)
        )
        (tmp_path / "feed").mkdir()
        for file_no in range(3):
            pq.write_table(
                source_table.take(shuffled_indices[file_no::3]),
                tmp_path / "feed" / f"{file_no}.parquet",
            )
        stream = read_feed(
            spark, f"{tmp_path}/feed", SCHEMAS[table_name], files_per_batch=1
        )

        failing_job = make_job(f"{tmp_path}/job")
        original_apply = failing_job.apply

        def apply_then_fail(batch, version):
            original_apply(batch, version)
            if version == 2:
                raise RuntimeError("stopped for the test")

        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            failing_job.catch_up(stream)
        return make_job(f"{tmp_path}/job").catch_up(stream)

    return run


@pytest.fixture
def rows(awkward_dir):
    return lambda table_name: tables.read(awkward_dir, table_name)


@pytest.fixture
def from_dump(spark, awkward_dir):
    def make_job_factory(job_class):
        def make_job(folder):
            job = job_class(spark, folder, PREFIX)
            job.create(table(spark, awkward_dir, "wiki_pages"))
            return job

        return make_job

    return make_job_factory


def test_exports_are_converted_or_quarantined(spark, tmp_path, run_with_crash, rows):
    result = run_with_crash(
        lambda folder: ExportConverter(spark, folder, PREFIX), "page_exports"
    )
    assert_same_rows(result, slow_wiki.exported_articles(rows("page_exports")))
    statuses = (
        (e, slow_wiki.parse_page(e.page_xml).status) for e in rows("page_exports")
    )
    assert_same_rows(
        ExportConverter(spark, f"{tmp_path}/job").quarantine(),
        [(e.export_id, status, e.page_xml) for e, status in statuses if status != "ok"],
    )


def test_current_articles(spark, run_with_crash, rows):
    result = run_with_crash(
        lambda folder: CurrentArticles(spark, folder, PREFIX), "page_edits"
    )
    assert_same_rows(result, slow_wiki.current_articles(rows("page_edits")))


def test_redirect_table(run_with_crash, from_dump, rows):
    result = run_with_crash(from_dump(RedirectTable), "page_edits")
    assert_same_rows(
        result, slow_wiki.redirect_table(rows("wiki_pages"), rows("page_edits"))
    )


def test_link_changes(run_with_crash, from_dump, rows):
    result = run_with_crash(from_dump(LinkChangeLog), "page_edits")
    assert_same_rows(
        result, slow_wiki.link_changes(rows("wiki_pages"), rows("page_edits"))
    )


def test_target_counts(spark, awkward_dir, run_with_crash, rows):
    redirects = table(spark, awkward_dir, "redirects")
    redirect_lookup = slow_wiki.read_redirect_lookup(awkward_dir)
    result = run_with_crash(
        lambda folder: TargetCounts(spark, folder, redirects, PREFIX), "articles"
    )
    article_ids_by_target = slow_wiki.group_by_key(
        (redirect_lookup.get(link["target"], link["target"] or ""), article.article_id)
        for article in rows("articles")
        for link in article.links or []
    )
    expected = [
        (t, len(ids), len(set(ids)))
        for t, ids in article_ids_by_target.items()
        if t.startswith(PREFIX)
    ]
    assert_same_rows(result, expected)


def test_edit_activity(spark, run_with_crash, rows):
    result = run_with_crash(lambda folder: EditActivity(spark, folder), "page_edits")
    edits = slow_wiki.dedupe_and_sort_edits(rows("page_edits"))
    expected = []
    edits_by_hour_ns = slow_wiki.group_by_key(
        ((e.edited_at.replace(minute=0), e.ns), e) for e in edits
    )
    for group_key, group_edits in edits_by_hour_ns.items():
        on_time = [
            e
            for e in group_edits
            if (e.received_at - e.edited_at).total_seconds() <= 3600
        ]
        deletion_count = sum(e.is_deleted for e in on_time)
        page_ids = {e.page_id for e in on_time}
        expected.append(
            (
                *group_key,
                len(on_time),
                deletion_count,
                len(page_ids),
                len(group_edits) - len(on_time),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job_class", [CurrentArticles, RedirectTable, LinkChangeLog, EditActivity]
)
def test_single_edit_batch_reads_only_affected_partitions(spark, tmp_path, job_class):
    def make_edits(rev_ids):
        timestamps = {n: tables.MIDNIGHT + timedelta(days=n % 8) for n in rev_ids}
        rows = [
            (n, n % 40, ts, ts, False, f"R{n % 40}", "0", f"D{n}", None)
            for n, ts in timestamps.items()
        ]
        return spark.createDataFrame(rows, SCHEMAS["page_edits"]).coalesce(1)

    job_class(spark, f"{tmp_path}/job").apply(make_edits(range(40)), 1)
    shutil.copytree(tmp_path / "job", tmp_path / "spoilt")
    job_class(spark, f"{tmp_path}/job").apply(make_edits([40]), 2)

    affected_partitions = {
        (path.parts[-3], path.name) for path in tmp_path.glob("job/*/changes-2/part=*")
    }
    files = tmp_path.glob("spoilt/*/changes-1/part=*/*.parquet")
    unaffected_files = [
        file
        for file in files
        if (file.parts[-4], file.parts[-2]) not in affected_partitions
    ]
    assert len(unaffected_files) > 4 * len(affected_partitions)
    for file in unaffected_files:
        file.write_text("spoilt for the test: reading this would fail")
    job_class(spark, f"{tmp_path}/spoilt").apply(make_edits([40]), 2)


def test_follow_processes_new_files_as_they_arrive(spark, awkward_dir, tmp_path, rows):
    edits = pq.read_table(f"{awkward_dir}/page_edits.parquet")
    (tmp_path / "feed").mkdir()
    job = CurrentArticles(spark, f"{tmp_path}/job", PREFIX)
    query = job.follow(
        read_feed(spark, f"{tmp_path}/feed", SCHEMAS["page_edits"], 1), "0 seconds"
    )
    try:
        for start, stop in ((0, 60), (60, len(edits))):
            pq.write_table(edits[start:stop], tmp_path / "arriving")
            (tmp_path / "arriving").rename(tmp_path / "feed" / f"{start}.parquet")
            query.processAllAvailable()
            assert_same_rows(
                job.result(), slow_wiki.current_articles(rows("page_edits")[:stop])
            )
    finally:
        query.stop()

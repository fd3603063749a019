"""Test skew handling, scratch tables and the query plans of the main jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkcorpus import apply_redirects, build_articles, explode_links, scan_dump
from linkcorpus.operators.links import attach_links
from linkcorpus.queries import redirects
from linkcorpus.runtime.scratch import (
    ScratchTable,
    materialize,
    scratch_path,
    scratch_scope,
)
from linkcorpus.runtime.session import settings
from linkcorpus.runtime.skew import top_n_per_group, add_group_row_numbers, skew_join
from tests.support.comparing import assert_same_rows
from tests.support.sessions import job_count, physical_plan


@pytest.fixture
def lopsided(spark, as_if_large):
    """Yield a DataFrame where half the rows share one key, with AQE partition coalescing off."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(40_000, numPartitions=16)
        yield df.selectExpr("IF(id % 2 = 0, 0, id % 999) AS key", "id")


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, lopsided, how):
    right_df = spark.range(700).selectExpr("int(id % 500) AS key", "id AS value")
    assert_same_rows(
        skew_join(lopsided, right_df, "key", how), lopsided.join(right_df, "key", how)
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, lopsided):
    duplicates_df = lopsided.select("key")
    right_df = spark.range(999).selectExpr("id + 0 AS key")
    assert largest_task_share(duplicates_df.join(right_df, "key")) > 0.5
    assert largest_task_share(skew_join(duplicates_df, right_df, "key")) < 0.3


def test_broadcast_hint_applies_only_to_materialized_tables(spark):
    links_expr = "array_repeat(named_struct('target', 'a', 'start', 0, 'stop', 1), 2000) AS links"
    articles_df = materialize(
        spark.range(1000).selectExpr("string(id) AS title", "'t' AS text", links_expr),
        "a",
    )
    redirects_df = materialize(
        spark.sql("SELECT 'a' AS source, 'b' AS destination"), "redirects"
    )
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in articles_df.inputFiles()
        )
        < 1 << 20
    )
    joined_df = apply_redirects(articles_df, redirects_df)
    assert (
        joined_df._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("strategy=broadcast")
        == 1
    )
    for subplan in physical_plan(joined_df).split("BroadcastExchange")[1:]:
        assert "Generate" not in subplan.partition("FileScan")[0]


def test_unique_join_key_skips_skew_detection(spark, awkward_dir, as_if_large):
    articles_df = spark.read.parquet(f"{awkward_dir}/articles.parquet")
    with job_count(spark) as get_job_count:
        attach_links(
            articles_df,
            articles_df.select("article_id", "links"),
            "article_id",
            key_is_unique=True,
        )
    assert get_job_count() == 0


def test_row_numbering_splits_skewed_group_across_partitions(lopsided):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    numbered_df = add_group_row_numbers(lopsided, "key", [F.desc("id")], "place")
    assert_same_rows(numbered_df, lopsided.withColumn("place", row_number))
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.4


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    plan = physical_plan(top_n_per_group(lopsided, ["key"], ["id"], 10, "place"))
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_scratch_table_uses_checkpoint_dir_and_deletes_old_versions(spark):
    with ScratchTable("numbers") as table:
        first_df = table.save(spark.range(5))
        old_files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
        second_df = table.save(first_df.filter("id > 1"), total=F.sum("id"))
        new_files = [Path(urlparse(file).path) for file in second_df.inputFiles()]
        assert table.metrics == {"total": 9}
        assert not any(file.exists() for file in old_files)
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert all(
            file.exists() and file.is_relative_to(urlparse(checkpoint_dir).path)
            for file in new_files
        )
    assert not any(file.exists() for file in new_files)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(file).path)
            for file in materialize(outer_df, "inside").inputFiles()
        ]
        assert all(file.exists() for file in scoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_redirect_lookup_prunes_text_column(spark, awkward_dir, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(redirects.apply_redirects(spark, awkward_dir))
    assert plan.count("text:string") == 1

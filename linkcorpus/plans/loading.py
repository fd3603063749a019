"""Load dump shards and stored JSON lines into Parquet tables."""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.operators.pages import IS_ARTICLE
from linkcorpus.runtime.files import require_disjoint_paths
from linkcorpus.runtime.scratch import materialize, scratch_scope, write_and_read
from linkcorpus.schemas import PAGE
from linkcorpus.sources.corpus import OK, validate_json_lines
from linkcorpus.sources.dump import DEFAULT_WIKI, Shard, list_shards, scan_dump
from linkcorpus.sources.keyed_table import KeyedTable
from linkcorpus.sources.page_xml import parse_pages

_SHARD_REPORT_SCHEMA = (
    "file_name string, dump_date string, first_id bigint, last_id bigint, "
    "page_count bigint, article_count bigint, redirect_count bigint, out_of_range bigint"
)


def read_loaded_pages(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the pages written by :func:`load_dump_pages`, partitioned by dump date and shard."""
    schema = f"{PAGE}, is_article boolean, dump_date string, file_name string"
    return spark.read.schema(schema).parquet(f"{table_path}/pages")


def _load_shards(
    spark: SparkSession, shards: tuple[Shard, ...], table_path: str
) -> DataFrame:
    """Overwrite the partitions for these shards and return per-shard counts from the table."""
    # One row per shard in the batch, so the size is bounded by ``shards_per_commit``.
    shard_metadata = spark.createDataFrame(
        pa.Table.from_pylist([s._asdict() for s in shards])
    ).drop("path")
    (
        parse_pages(scan_dump(spark, [shard.path for shard in shards]))
        .join(F.broadcast(shard_metadata.select("file_name", "dump_date")), "file_name")
        .withColumn("is_article", F.expr(f"({IS_ARTICLE}) IS TRUE"))
        .drop("page_xml", "status")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(
            f"{table_path}/pages",
            mode="overwrite",
            partitionBy=["dump_date", "file_name"],
        )
    )
    counts = (
        read_loaded_pages(spark, table_path)
        .filter(F.col("file_name").isin([shard.file_name for shard in shards]))
        .join(F.broadcast(shard_metadata.drop("dump_date")), "file_name")
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count_if(is_article) AS article_count"),
            F.expr("count(redirect) AS redirect_count"),
            F.expr(
                "count_if(page_id NOT BETWEEN first_id AND last_id) AS out_of_range"
            ),
        )
    )
    return shard_metadata.join(counts, "file_name", "left").fillna(0)


def load_dump_pages(
    spark: SparkSession,
    dump_dir: str,
    table_path: str,
    wiki: str = DEFAULT_WIKI,
    shards_per_commit: int = 256,
) -> DataFrame:
    """Load the shards of every dump date into a page table and return per-shard statistics.

    Shards are loaded in batches, and each batch is checkpointed after its pages are written.
    A rerun skips checkpointed shards and overwrites any partial output from an interrupted run.
    A malformed page fails the job.
    """
    checkpoint = KeyedTable(
        spark, f"{table_path}/shards", _SHARD_REPORT_SCHEMA, ["file_name"]
    )
    loaded_files = set()
    if checkpoint.version is not None:
        # Collects only one name per file, like the directory listing it is compared against.
        loaded_files = {
            row.file_name for row in checkpoint.read().select("file_name").collect()
        }
    pending_shards = [
        s for s in list_shards(spark, dump_dir, wiki) if s.file_name not in loaded_files
    ]
    for shards in batched(pending_shards, shards_per_commit):
        checkpoint.update(_load_shards(spark, shards, table_path))
    return checkpoint.read()


def load_corpus(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load valid JSON lines into an article table and quarantine the invalid ones.

    Both outputs are overwritten. The quarantine stores ``line_id, status, json_line``. Returns the
    status of every line and the article for each valid line, read back from the two outputs.
    """
    require_disjoint_paths(lines.sparkSession, table_path, quarantine_path)
    validated = validate_json_lines(lines).withColumn(
        "json_line", F.expr(f"IF(status = '{OK}', NULL, json_line)")
    )
    with scratch_scope(lines.sparkSession):
        validated = materialize(validated, "checked-lines")
        valid_lines = validated.filter(f"status = '{OK}'").select(
            "line_id", "title", "text", "links"
        )
        invalid_lines = validated.filter(f"status != '{OK}'").select(
            "line_id", "status", "json_line"
        )
        articles = write_and_read(valid_lines, table_path)
        quarantine = write_and_read(invalid_lines, quarantine_path)
    loaded = articles.selectExpr(
        "line_id", f"'{OK}' AS status", "title", "text", "links"
    )
    return loaded.unionByName(quarantine.drop("json_line"), allowMissingColumns=True)

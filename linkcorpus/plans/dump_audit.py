"""Check a download directory for data quality issues before spending hours converting it."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.skew import skew_join
from linkcorpus.sources.dump import scan_dump
from linkcorpus.sources.dump_files import file_name, list_dump_files
from linkcorpus.sources.page_xml import parse_pages


def audit_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Summarize every non-empty file, including truncated files and those with no valid pages.

    Reports ``page_count`` and ``damaged_count`` (pages that are malformed, truncated or missing a
    title, namespace or ID). For valid pages, also reports ``first_id``, ``last_id``,
    ``repeated_count`` (pages duplicating an earlier ID in the file) and ``shared_count`` (IDs that
    also appear in another file).

    The missing part of a truncated bzip2 file counts as one damaged page; other decompression
    errors still fail the job. Files with the same name in different directories are treated as one.
    The dump is read once, and no text is stored or shuffled.
    """
    file_names = sorted({*map(file_name, list_dump_files(spark, path))})
    files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    pages = parse_pages(scan_dump(spark, path, salvage=True), strict=False)
    id_counts = materialize(pages.groupBy("file_name", "page_id").count(), "page-ids")
    shared_flags = (
        id_counts.dropna().groupBy("page_id").agg(F.expr("count(*) > 1 AS is_shared"))
    )
    summaries = (
        skew_join(id_counts, shared_flags.filter("is_shared"), "page_id", "left")
        .groupBy("file_name")
        .agg(
            F.expr("sum(count) AS page_count"),
            F.expr("sum(IF(page_id IS NULL, count, 0)) AS damaged_count"),
            F.expr("min(page_id) AS first_id"),
            F.expr("max(page_id) AS last_id"),
            F.expr("sum(IF(page_id IS NULL, 0, count - 1)) AS repeated_count"),
            F.expr("count(is_shared) AS shared_count"),
        )
    )
    count_columns = [name for name in summaries.columns if name.endswith("_count")]
    return files.join(summaries, "file_name", "left").fillna(0, count_columns)

"""Compare two dumps of the same wiki."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators.audits import dump_diff
from linkcorpus.sources.dump import DEFAULT_WIKI, scan_shards
from linkcorpus.sources.page_xml import parse_pages


def compare_dumps(
    spark: SparkSession,
    dump_dir: str,
    old_date: str,
    new_date: str,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Return the pages that differ between two dump dates in ``dump_dir``; see ``dump_diff``."""
    old_pages = parse_pages(scan_shards(spark, dump_dir, old_date, wiki))
    new_pages = parse_pages(scan_shards(spark, dump_dir, new_date, wiki))
    return dump_diff(old_pages, new_pages)

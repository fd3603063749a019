"""Convert page XML from a dump or an export service into a published corpus."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.operators.pages import build_articles, convert_pages, select_redirects
from linkcorpus.operators.redirects import apply_redirects, retarget_articles
from linkcorpus.operators.revisions import pages_as_of
from linkcorpus.runtime.files import exists, require_disjoint_paths
from linkcorpus.runtime.scratch import materialize, scratch_scope
from linkcorpus.schemas import DEFAULT_PREFIX, RECORD
from linkcorpus.sources.corpus import write_articles, write_json_lines
from linkcorpus.sources.dump import DEFAULT_WIKI, require_shards, scan_dump, scan_shards
from linkcorpus.sources.history import read_last_revisions
from linkcorpus.sources.page_xml import OK, damaged_exports, parse_exports, parse_pages

EXPORTED_ARTICLE_SCHEMA = f"page_id bigint, {RECORD}"
HISTORICAL_ARTICLE_SCHEMA = f"page_id bigint, rev_id bigint, {RECORD}"


def process_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    redirect_links: bool = True,
    *,
    prefix: str = DEFAULT_PREFIX,
    date: str | None = None,
    wiki: str = DEFAULT_WIKI,
    keep_linkless: bool = False,
    allow_empty: bool = False,
) -> None:
    """Convert an XML dump to gzipped JSON Lines of ``title, text, links``, overwriting the output.

    ``dump_path`` is a file, directory or glob. If ``date`` is set, it is a download directory and
    only that date's shards are read.

    A malformed page fails the job. Unless ``allow_empty`` is set, the job also fails if the date
    has no shards, or if a dump with no articles would overwrite a corpus. Existing output is not
    modified until the whole dump has been converted.

    If ``redirect_links`` is false, the job has no shuffle. Otherwise, link targets are resolved one
    hop through the dump's redirects, and articles without links are dropped unless
    ``keep_linkless`` is set. The dump is still decompressed, parsed and cleaned only once.
    """
    require_disjoint_paths(spark, dump_path, output_path)
    if date is not None and not allow_empty:
        require_shards(spark, dump_path, date, wiki)
    xml = (
        scan_dump(spark, dump_path)
        if date is None
        else scan_shards(spark, dump_path, date, wiki)
    )
    pages = parse_pages(xml).select("title", "ns", "redirect", "wikitext")
    output_exists = exists(spark, output_path)
    if not redirect_links and not output_exists:
        write_articles(build_articles(pages, prefix), output_path)
        return
    with scratch_scope(spark):
        converted = materialize(convert_pages(pages, prefix), "converted-pages")
        articles = converted.filter("text IS NOT NULL").select("title", "text", "links")
        if output_exists and not allow_empty and articles.isEmpty():
            raise FileNotFoundError(
                f"{dump_path} has no articles to replace {output_path} with"
            )
        if redirect_links:
            articles = apply_redirects(
                articles, select_redirects(converted, prefix), keep_linkless
            )
        write_articles(articles, output_path)


def process_exports(
    exports: DataFrame,
    output_path: str,
    quarantine_path: str,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Validate, deduplicate and convert exported pages, overwriting both outputs.

    Invalid exports are quarantined in Parquet as ``export_id, status, page_xml``. The most recently
    received valid export of each page is kept. Articles, including those without links, are written
    as gzipped JSON Lines with their ``page_id`` and with redirects applied.
    """
    require_disjoint_paths(exports.sparkSession, output_path, quarantine_path)
    parsed = parse_exports(exports)
    with scratch_scope(exports.sparkSession):
        converted = materialize(convert_pages(parsed, prefix), "converted-exports")
        damaged_exports(converted).write.parquet(quarantine_path, mode="overwrite")

        # Deduplicate using three narrow columns to avoid shuffling text in this step.
        latest = converted.filter(f"status = '{OK}'").groupBy("page_id")
        latest = latest.agg(
            F.expr("max((received_at, export_id)).export_id AS export_id")
        )
        pages = converted.join(latest, "export_id", "left_semi")
        articles = pages.filter("text IS NOT NULL").select(
            "export_id", "page_id", "title", "text", "links"
        )
        retargeted = retarget_articles(
            articles, select_redirects(pages, prefix), "export_id"
        )
        write_json_lines(retargeted.drop("export_id"), output_path)


def process_history(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    as_of: datetime,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Publish a corpus snapshot at ``as_of`` from a full-history dump, overwriting the output.

    Links are resolved using the redirects in effect at that time, and every article is kept with
    its ``page_id`` and ``rev_id``. Superseded texts are dropped on read, and only one revision per
    page is cleaned.
    """
    require_disjoint_paths(spark, history_path, output_path)
    with scratch_scope(spark):
        pages = pages_as_of(read_last_revisions(spark, history_path, as_of), as_of)
        converted = materialize(convert_pages(pages, prefix), "converted-pages")
        articles = converted.filter("text IS NOT NULL").drop("ns", "redirect")
        retargeted = retarget_articles(
            articles, select_redirects(converted, prefix), "page_id"
        )
        write_json_lines(retargeted, output_path)

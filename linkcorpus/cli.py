"""Command-line interface: ``python -m linkcorpus COMMAND ...``."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from linkcorpus import schemas
from linkcorpus.plans.comparison import compare_dumps
from linkcorpus.plans.conversion import process_dump, process_exports, process_history
from linkcorpus.plans.corpus_store import CorpusStore
from linkcorpus.plans.dump_audit import audit_dump_files
from linkcorpus.plans.loading import load_dump_pages
from linkcorpus.runtime.files import require_disjoint_paths
from linkcorpus.runtime.session import build_session
from linkcorpus.sources.corpus import write_articles
from linkcorpus.sources.dump import DEFAULT_WIKI, require_shards


def _run_process_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert an XML dump to gzip JSON lines of article text and link spans."""
    process_dump(
        spark,
        args.dump,
        args.output,
        args.redirect_links,
        prefix=args.prefix,
        date=args.date,
        wiki=args.wiki,
        keep_linkless=args.keep_linkless,
    )


def _run_process_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a Parquet table of page exports, setting the damaged ones aside."""
    require_disjoint_paths(spark, args.exports, args.output, args.quarantine)
    exports = spark.read.schema(schemas.PAGE_EXPORT).parquet(args.exports)
    process_exports(exports, args.output, args.quarantine, args.prefix)


def _run_process_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a full-history dump to the corpus as it stood at a past instant."""
    as_of = datetime.fromisoformat(args.as_of)
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    process_history(spark, args.dump, args.output, as_of, args.prefix)


def _run_audit_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each dump file's counts of damaged, repeated and all pages as a Parquet table."""
    require_disjoint_paths(spark, args.dump, args.output)
    audit_dump_files(spark, args.dump).write.parquet(args.output, mode="overwrite")


def _run_load_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the shards of a download folder into a page table; a rerun loads only new ones."""
    shards = load_dump_pages(spark, args.dump, args.table, args.wiki)
    shards.groupBy("dump_date").sum(
        "page_count", "article_count", "redirect_count"
    ).show()


def _run_diff_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the pages that differ between two dump dates as a Parquet table."""
    require_disjoint_paths(spark, args.dump, args.output)
    for date in (args.old_date, args.new_date):
        require_shards(spark, args.dump, date, args.wiki)
    changes = compare_dumps(spark, args.dump, args.old_date, args.new_date, args.wiki)
    changes.write.parquet(args.output, mode="overwrite")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a stored corpus from a Parquet table of page edits, and publish it."""
    require_disjoint_paths(spark, args.pages, args.edits, args.store, args.output)
    store = CorpusStore(spark, args.store, args.prefix)
    store.create(spark.read.schema(schemas.PAGE).parquet(args.pages))
    store.refresh(spark.read.schema(schemas.PAGE_EDIT).parquet(args.edits))
    write_articles(store.articles(), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkcorpus")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    prefix_parser = argparse.ArgumentParser(add_help=False)
    prefix_parser.add_argument(
        "--prefix", default=schemas.DEFAULT_PREFIX, help="URL prefix of wiki pages"
    )
    wiki_parser = argparse.ArgumentParser(add_help=False)
    wiki_parser.add_argument(
        "--wiki", default=DEFAULT_WIKI, help="what the names of shards start with"
    )

    def add_command(name, handler, parents, **positionals) -> argparse.ArgumentParser:
        description = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    output_help = "folder to write; what it holds is replaced"
    process_dump_parser = add_command(
        "process-dump",
        _run_process_dump,
        [prefix_parser, wiki_parser],
        dump="file, folder or glob",
        output=output_help,
    )
    process_dump_parser.add_argument(
        "--date", help="read only the shards of this date from the folder"
    )
    process_dump_parser.add_argument(
        "--no-redirect",
        dest="redirect_links",
        action="store_false",
        help="leave targets as linked",
    )
    process_dump_parser.add_argument(
        "--keep-linkless",
        action="store_true",
        help="keep articles without links when redirecting",
    )
    add_command(
        "process-exports",
        _run_process_exports,
        [prefix_parser],
        exports="table of export_id, received_at, page_xml",
        output=output_help,
        quarantine=output_help,
    )
    add_command(
        "process-history",
        _run_process_history,
        [prefix_parser],
        dump="file, folder or glob",
        as_of="such as 2023-01-01 or 2023-01-01T12:00+01:00; UTC unless it names a zone",
        output=output_help,
    )
    add_command(
        "audit-dump",
        _run_audit_dump,
        [],
        dump="file, folder or glob",
        output=output_help,
    )
    add_command(
        "load-dump",
        _run_load_dump,
        [wiki_parser],
        dump="download folder",
        table="folder of the table",
    )
    add_command(
        "diff-dumps",
        _run_diff_dumps,
        [wiki_parser],
        dump="download folder",
        old_date="eight digits or 'latest'",
        new_date="eight digits or 'latest'",
        output=output_help,
    )
    add_command(
        "refresh",
        _run_refresh,
        [prefix_parser],
        pages="table of parsed pages, converted on the first run only",
        edits="table of page edits",
        store="folder of the stored corpus",
        output=output_help,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except FileNotFoundError as error:
        raise SystemExit(f"missing input: {error}") from error
    except EOFError as error:
        raise SystemExit(f"damaged input: {error}") from error

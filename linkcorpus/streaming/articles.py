"""Convert pages to articles as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame

from linkcorpus.operators.edits import (
    VERSION_SCHEMA,
    clear_deleted_content,
    get_latest_edits,
)
from linkcorpus.operators.pages import build_articles, convert_pages
from linkcorpus.runtime.files import list_matching_paths
from linkcorpus.runtime.sizes import spread
from linkcorpus.schemas import RECORD
from linkcorpus.sources.corpus import read_articles, write_json_lines
from linkcorpus.sources.keyed_table import KeyedTable
from linkcorpus.sources.page_xml import damaged_exports, parse_exports
from linkcorpus.streaming.job import StreamingJob


class ExportConverter(StreamingJob):
    """Append the article of every page export as gzip JSON lines; quarantine invalid exports."""

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = parse_exports(spread(batch)).persist()
        try:
            articles = build_articles(parsed, self._prefix)
            write_json_lines(
                articles.select("export_id", "page_id", "title", "text", "links"),
                f"{self._folder}/articles/batch-{version}",
            )
            quarantine_path = f"{self._folder}/quarantine/batch-{version}"
            damaged_exports(parsed).write.parquet(quarantine_path, mode="overwrite")
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        schema = f"export_id bigint, page_id bigint, {RECORD}"
        return read_articles(self._spark, self._batches("articles"), schema)

    def quarantine(self) -> DataFrame:
        """Return the exports that failed to parse, with their status and raw XML."""
        reader = self._spark.read.schema(
            "export_id bigint, status string, page_xml string"
        )
        return reader.parquet(*self._batches("quarantine"))

    def _batches(self, output_name: str) -> list[str]:
        return list_matching_paths(self._spark, f"{self._folder}/{output_name}/batch-*")


class CurrentArticles(StreamingJob):
    """Maintain the plain text and links of every edited article from a stream of page edits.

    Only a page's latest edit in a batch is cleaned, and only if it supersedes the stored version.
    """

    @cached_property
    def _pages(self) -> KeyedTable:
        return self._table("pages", f"{VERSION_SCHEMA}, {RECORD}", "page_id")

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        return (self._pages,)

    def apply(self, batch: DataFrame, version: int) -> None:
        edits = clear_deleted_content(
            get_latest_edits(batch, self._pages.near(batch).written(version - 1))
        )
        self._pages.update(convert_pages(edits, self._prefix), version)

    def result(self) -> DataFrame:
        articles = self._pages.read().filter("text IS NOT NULL")
        return articles.select("page_id", "rev_id", "title", "text", "links")

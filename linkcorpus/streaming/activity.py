"""Aggregate a stream of page edits into hourly counts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.sources.keyed_table import KeyedTable
from linkcorpus.streaming.job import StreamingJob

_SECONDS_PER_HOUR = 3600
_DAY_EXPR = "coalesce(floor(hour / 24), 0)"

_GROUP_KEY_SCHEMA = "hour bigint, ns string"
_EDIT_SCHEMA = f"{_GROUP_KEY_SCHEMA}, rev_id bigint, page_id bigint, is_deleted boolean, is_late boolean"
_COUNTS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, edit_count bigint, deletion_count bigint, page_count bigint, late_count bigint"


class EditActivity(StreamingJob):
    """Maintain exact counts of edits, deletions and edited pages per UTC hour and namespace.

    An edit received more than an hour after it was made is counted only as late. Edits are
    upserted by ``rev_id``, which deduplicates redeliveries. Each batch recomputes only the
    affected hours and reads only their daily partitions.
    """

    @cached_property
    def _edits(self) -> KeyedTable:
        return self._table(
            "edits", _EDIT_SCHEMA, "hour", "ns", "rev_id", part_by=_DAY_EXPR
        )

    @cached_property
    def _counts(self) -> KeyedTable:
        return self._table("counts", _COUNTS_SCHEMA, "hour", "ns", part_by=_DAY_EXPR)

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        return self._edits, self._counts

    def apply(self, batch: DataFrame, version: int) -> None:
        edits = batch.selectExpr(
            f"floor(unix_seconds(edited_at) / {_SECONDS_PER_HOUR}) AS hour",
            "ns",
            "rev_id",
            "page_id",
            "is_deleted",
            "received_at > edited_at + INTERVAL 1 HOUR AS is_late",
        )
        self._edits.update(edits.distinct(), version)

        # Safe to collect: the size is bounded by the time range, not by the number of edits.
        hours = [row.hour for row in edits.select("hour").distinct().collect()]
        counts = (
            self._edits.near(edits)
            .read(version)
            .filter(F.col("hour").isin(hours))
            .groupBy("hour", "ns")
            .agg(
                F.expr("count_if(NOT is_late) AS edit_count"),
                F.expr("count_if(NOT is_late AND is_deleted) AS deletion_count"),
                F.expr("count(DISTINCT IF(is_late, NULL, page_id)) AS page_count"),
                F.expr("count_if(is_late) AS late_count"),
            )
        )
        self._counts.update(counts, version)

    def result(self) -> DataFrame:
        hour_start = f"timestamp_seconds(hour * {_SECONDS_PER_HOUR}) AS hour_start"
        return self._counts.read().selectExpr(hour_start, "* EXCEPT (hour)")

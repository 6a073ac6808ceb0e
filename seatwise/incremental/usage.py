"""An incrementally maintained table of deduplicated usage events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from seatwise.incremental.loads import IncrementalTables
from seatwise.models.staging import (
    USAGE_EVENT_KEY,
    USAGE_RECORDED_ORDER,
    deduplicate_usage_with_prefilter,
)
from seatwise.models.usage import (
    UNPAID_ACCESS_FLAG,
    USAGE_FACT_COLUMNS,
    get_entitlements,
    flag_unpaid_access,
    with_usage_calendar,
)
from seatwise.operators.joins import null_safe_join, prefilter_by_keys
from seatwise.operators.picks import nulls_last_sort_key
from seatwise.operators.sieve import BloomFilter, bloom_anti_join
from seatwise.operators.skew import HotKeys
from seatwise.results import create_summary_df
from seatwise.session import cached, checkpoint
from seatwise.sources.tables import Partition, Table

RowCountsByMonth = Mapping[Partition, int]


class DeduplicatedUsageTable(IncrementalTables):
    """One row per usage event, partitioned by ``usage_month`` and built from batches of cleaned usage rows.

    All duplicates of an event fall in one month, so a batch is compared only with the partitions it
    touches. New events are appended. A partition is rewritten only if a batch has an earlier record of
    an event that is already stored. Hashes identify events that may be retries or already stored, so all
    other rows are shuffled only for the write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="usage_month")

    @property
    def _tables(self) -> list[Table]:
        return [self.table]

    def _merge(self, usage_df: DataFrame, batch_id: int, metadata: dict) -> None:
        if self.table.has_batch(batch_id):
            return
        input_counts = self.table.count_by_partition(with_usage_calendar(usage_df))
        self.table.compact(among=input_counts)
        events_df = self._events_of(usage_df)
        overlap_counts = {
            month: input_counts[month]
            for month in self.table.partitions() & input_counts.keys()
        }
        if not overlap_counts:
            self._store(events_df, batch_id, metadata, input_counts, {})
            return

        with cached(self._already_stored(usage_df, overlap_counts)) as matched_df:
            replaced_counts = self.table.count_by_partition(
                matched_df.filter("is_earlier")
            )
            upserts_df = bloom_anti_join(
                events_df, matched_df.filter(~col("is_earlier")), USAGE_EVENT_KEY
            )
            unchanged_df = bloom_anti_join(
                self.table.read(replaced_counts),
                matched_df.filter("is_earlier"),
                USAGE_EVENT_KEY,
            )
            self._store(
                upserts_df.unionByName(unchanged_df),
                batch_id,
                metadata,
                input_counts,
                replaced_counts,
            )

    def report(self, batch_id: int) -> DataFrame:
        """Return input, inserted, replaced, discarded and final row counts per month for an applied batch.

        This reads the table versions before and after the batch, so their folders must still be retained.
        """
        commit = self.table.commit_of(batch_id)
        batch_counts_df = create_summary_df(
            self.table.spark,
            commit.note["months"],
            "month string, rows_in bigint, replaced bigint",
        )
        after_df = self.table.read_folders(commit.folders).withColumn(
            "is_after", lit(True)
        )
        before_df = self.table.read_folders(
            self.table.folders_before(commit)
        ).withColumn("is_after", lit(False))
        table_counts_df = (
            after_df.unionByName(before_df)
            .groupBy("usage_month")
            .agg(
                count_if("is_after").alias("rows_after"),
                count_if(~col("is_after")).alias("rows_before"),
            )
            .withColumn("month", col("usage_month").cast("string"))
        )
        return null_safe_join(
            batch_counts_df, table_counts_df, ["month"], "inner"
        ).selectExpr(
            "to_date(usage_month) AS usage_month",
            "rows_in",
            "rows_after - rows_before AS inserted",
            "replaced",
            "rows_in - (rows_after - rows_before) - replaced AS discarded",
            "rows_after",
        )

    def read(self) -> DataFrame:
        """Return the earliest record of every event loaded so far."""
        return self.table.read().drop("usage_date", "usage_month")

    def _events_of(self, usage_df: DataFrame) -> DataFrame:
        """Deduplicate a batch and add calendar columns, without checking against stored rows."""
        return with_usage_calendar(deduplicate_usage_with_prefilter(usage_df))

    def _already_stored(
        self, usage_df: DataFrame, overlap_counts: RowCountsByMonth
    ) -> DataFrame:
        """Find the batch's events that are already stored, and flag whether the incoming row ``is_earlier``.

        ``overlap_counts`` is the batch's row count per existing partition. Only key and ordering columns are read.
        """
        sort_key = struct(*nulls_last_sort_key(USAGE_RECORDED_ORDER))
        incoming_df = with_usage_calendar(usage_df).filter(
            self.table.belongs_in(overlap_counts)
        )
        candidates_df = prefilter_by_keys(
            self.table.read(overlap_counts),
            incoming_df,
            USAGE_EVENT_KEY,
            sum(overlap_counts.values()),
        )
        bloom_filter = BloomFilter.of_shared(
            candidates_df, incoming_df, USAGE_EVENT_KEY
        )
        earliest_incoming_df = (
            bloom_filter.passing(incoming_df)
            .groupBy(*USAGE_EVENT_KEY)
            .agg(F.min(sort_key).alias("best_rank"))
        )
        matched_df = null_safe_join(
            bloom_filter.passing(candidates_df),
            earliest_incoming_df,
            USAGE_EVENT_KEY,
            "inner",
        )
        return matched_df.select(
            *USAGE_EVENT_KEY,
            "usage_month",
            (col("best_rank") < sort_key).alias("is_earlier"),
        )

    def _store(
        self,
        df: DataFrame,
        batch_id: int,
        metadata: dict,
        input_counts: RowCountsByMonth,
        replaced_counts: RowCountsByMonth,
    ) -> None:
        monthly_stats = [
            [month, count, replaced_counts.get(month, 0)]
            for month, count in input_counts.items()
        ]
        self.table.append(
            df,
            batch_id,
            metadata | {"months": monthly_stats},
            replacing=replaced_counts,
        )


class UsageFactTable(DeduplicatedUsageTable):
    """The incrementally maintained usage fact table.

    Rows are flagged for unpaid access at load time, using the subscription log in ``events``.
    ``reflag`` updates previously stored rows to match that log.
    """

    def __init__(self, spark: SparkSession, output_dir: str, events: DataFrame):
        super().__init__(spark, f"{output_dir}/incremental_usage_fact")
        self._rights = checkpoint(get_entitlements(events))

    def read(self) -> DataFrame:
        """Return the ``fct_usage_events`` rows for all batches loaded so far."""
        return self.table.read().select(*USAGE_FACT_COLUMNS)

    def catch_up(self, batches: Mapping[int, DataFrame]) -> None:
        table_existed = self.table.exists
        super().catch_up(batches)
        if table_existed:
            self.reflag()

    def reflag(self) -> None:
        """Rewrite partitions whose unpaid access flags are stale due to a late-arriving trial or conversion."""
        existing_df = self.table.read().withColumnRenamed(
            UNPAID_ACCESS_FLAG, "stored_flag"
        )
        is_stale = ~col("stored_flag").eqNullSafe(col(UNPAID_ACCESS_FLAG))
        stale_months = self.table.count_by_partition(
            flag_unpaid_access(existing_df, self._rights).filter(is_stale)
        )
        if stale_months:
            unflagged_df = self.table.read(stale_months).drop(UNPAID_ACCESS_FLAG)
            self.table.append(
                flag_unpaid_access(unflagged_df, self._rights), replacing=stale_months
            )

    def _events_of(self, usage_df: DataFrame) -> DataFrame:
        return flag_unpaid_access(
            super()._events_of(usage_df),
            self._rights,
            HotKeys.of(usage_df, ["company_id"]),
        )

from __future__ import annotations

from seatwise.analytics import activity
from seatwise.analytics.queries import usage_rollup
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import USAGE
from seatwise.specifications import get_job_sql
from tests.comparison import assert_matches_sql


def test_partitions_scale_with_event_count_and_split_company_is_counted_once(
    spark, awkward_dir, split_small_groups, monkeypatch, capsys
):
    event_count = read_parquet(spark, awkward_dir, USAGE).count()
    events_per_task = max(event_count // (3 * spark.sparkContext.defaultParallelism), 1)
    monkeypatch.setattr(activity, "ROLLUP_EVENTS_PER_TASK", events_per_task)
    rollup_df = usage_rollup(spark, awkward_dir)
    rollup_df.explain()
    assert (
        capsys.readouterr().out.count(
            f", {event_count // events_per_task + 1}), REPARTITION_BY_NUM"
        )
        == 2
    )
    assert_matches_sql(rollup_df, get_job_sql("usage_rollup"), awkward_dir)

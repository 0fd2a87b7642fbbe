"""Tests for load cycle partitioning and parallelism."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from shopwire.maintenance import redrive
from shopwire.maintenance.daily_revenue import DailyRevenue
from shopwire.maintenance.load_cycle import run_load_cycle
from shopwire.model import ORDERS
from shopwire.operators.validation import judge_messages
from shopwire.streaming import ingest
from tests.builders import make_messages_df


def test_single_partition_backlog_and_rejects_are_classified_on_all_cores(
    spark, workspace, monkeypatch
):
    partition_sizes_per_call = []
    num_cores = spark.sparkContext.defaultParallelism

    def classify_spy(df, *args):
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        partition_sizes_per_call.append([count for _, count in partition_counts])
        return judge_messages(df, *args)

    for module in (ingest, redrive):
        monkeypatch.setattr(module, "judge_messages", classify_spy)
    # Synthetic orders; every other one has an incorrectly cased event type.
    event_types = enumerate(["order", "ORDER"] * 2000)
    backlog_df = make_messages_df(
        spark,
        *(
            f'{{"event_type":"{event_type}","order_id":"{n}"}}'
            for n, event_type in event_types
        ),
    )
    revenue = DailyRevenue(spark, f"{workspace.folder}/revenue")
    run_load_cycle(backlog_df.coalesce(1), workspace.warehouse, revenue)

    assert list(map(sum, partition_sizes_per_call)) == [4000, 2000]
    for sizes in partition_sizes_per_call:
        assert len(sizes) == num_cores and max(sizes) < 2 * sum(sizes) / num_cores
    stored_orders = workspace.warehouse.table(ORDERS).read().collect()
    assert sorted(int(row.order_id) for row in stored_orders) == list(range(4000))

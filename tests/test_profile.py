"""Tests for partitioning and parallelism in table profiling."""

from __future__ import annotations

import re
from unittest import mock

from shopwire.model import INVENTORY
from shopwire.quality import tables
from tests.builders import make_events_df
from tests.comparing import get_physical_plan


def test_profiling_scales_partitions_with_table_size_and_avoids_expand(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "_VALUES_PER_TASK", 100)
    original_conf = spark.conf.getAll
    for row_count, num_partitions in ((200, 16), (600, 48)):
        rows = (
            {"inventory_id": str(n), "reason": "" if n % 2 else None}
            for n in range(row_count)
        )
        with mock.patch.object(
            tables, "materialize", wraps=tables.materialize
        ) as materialize_spy:
            profile_df = tables.profile_tables(
                {INVENTORY: make_events_df(spark, INVENTORY, *rows)}
            )

        stats_by_field = {row.field: row[2:] for row in profile_df.collect()}
        assert stats_by_field["inventory_id"] == (row_count, 0, 0, row_count)
        assert stats_by_field["reason"] == (
            row_count,
            row_count // 2,
            row_count // 2,
            1,
        )
        assert stats_by_field["timestamp"] == (row_count, row_count, 0, 0)
        plan = get_physical_plan(materialize_spy.call_args.args[0])
        assert "Expand" not in plan
        assert re.search(
            rf"hashpartitioning\(id#\d+, string#[^)]*, {num_partitions}\)", plan
        )
    assert spark.conf.getAll == original_conf

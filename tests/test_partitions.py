"""Large point tables are cut into more partitions, so that no task has to sort much at once."""

from __future__ import annotations

import pytest

from rallyframe.plans import checks, publish, reports, staging, streaks
from rallyframe.sources import tables
from tests.conftest import rows_of, table_dir

QUERIES = [
    streaks.longest_streaks,
    checks.quality_report,
    publish.model_refresh,
    reports.serve_hold_record,
    reports.match_box_score,
    checks.check_winners_agree,
    reports.player_head_to_head_points,
    streaks.set_score_check,
    reports.match_point_totals,
]


def test_partitions_grow_with_the_table(spark, monkeypatch):
    batches = tables.point_batches(spark, table_dir("sf0.001"))
    before = rows_of(staging.active_point_rows(batches))
    monkeypatch.setattr(tables, "TASK_BYTES", 1 << 10)
    size = tables.size_of(spark, tables.table_path(table_dir("sf0.001"), "point_batches"))
    assert staging.active_point_rows(batches).rdd.getNumPartitions() == size >> 10 > 16
    assert rows_of(staging.active_point_rows(batches)) == before


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_a_large_table_keeps_its_partitions(spark, monkeypatch, capsys, query):
    monkeypatch.setattr(tables, "TASK_BYTES", 1 << 10)
    query(spark, table_dir("sf0.001")).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out

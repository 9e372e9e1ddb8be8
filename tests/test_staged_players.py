"""The staged players hold the gender and the columns of their three parts, which are compared with SQL elsewhere."""

from __future__ import annotations

from rallyframe.plans import staging
from rallyframe.sources import tables
from tests.conftest import rows_of, table_dir


def test_staged_players_hold_all_parts(spark):
    folder = table_dir("sf0.001")
    whole = staging.staged_players(spark, folder).cache()
    assert whole.count() > 0
    seen = set()
    for part in (staging.staged_player_ranks, staging.staged_player_text, staging.staged_player_facts):
        found = part(spark, folder)
        assert rows_of(whole.select(found.columns)) == rows_of(found)
        seen |= set(found.columns)
    assert set(whole.columns) == seen | {"player_gender"}
    history = staging.player_history(tables.player_batches(spark, folder))
    assert rows_of(whole.select("player_url", "player_gender")) == rows_of(history.select("player_url", "player_gender"))
    whole.unpersist()

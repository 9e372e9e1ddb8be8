"""Following several runs by windows gives what following them row by row gives, without gathering a key's rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from rallyframe.operators import history as hist
from tests.conftest import rows_of

START = datetime(2024, 1, 1)


@pytest.mark.parametrize(("deletes", "failed"), [(False, None), (False, ["a", "b"]), (True, None), (True, ["a", "b"])])
def test_windows_follow_the_rules_of_the_fold(spark, deletes, failed):
    dice = random.Random(7)
    rows = [
        (key, dice.choice(["x", None]), dice.choice(["y", "z", None]), run, None if dice.random() < 0.2 else START + timedelta(days=run))
        for run in range(3, 11) for key in [None, *range(40)] if dice.random() < 0.6
    ]
    batch = spark.createDataFrame(rows, "k int, a string, b string, run_id long, loaded_at timestamp_ntz")
    schema = hist.history_schema(batch.schema, ["k"], ["a", "b"])
    known = [(key, "x", "y", True, "update", START, None, START, None, None, 2) for key in range(20, 50)]
    active = spark.createDataFrame(known, schema)

    def changes(lacking: list[str]):
        runs = [(run, str(START + timedelta(days=run)), lacking) for run in range(3, 11)]
        return hist.apply_runs(active, batch, runs, ["k"], ["a", "b"], delete_missing=deletes, failed_columns=failed)

    # Runs that lack a column the history doesn't compare are followed row by row.
    by_windows, by_fold = changes([]), changes(["other"])
    assert rows_of(by_windows) == rows_of(by_fold)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (by_windows, by_fold)]
    assert ["collect_list" in plan for plan in plans] == [False, True]

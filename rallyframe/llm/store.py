"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rallyframe.sources.tables import shared_work_dir


def keep(df: DataFrame) -> DataFrame:
    """Write the rows to the shared folder that spark.checkpoint.dir names, and go on from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint()

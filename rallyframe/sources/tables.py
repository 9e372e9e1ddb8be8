"""Reading the landed tables and curated seeds, and writing landed batches.

Every reader is lazy: it returns a DataFrame whose scan Catalyst prunes to the
columns and rows the caller's plan needs (Parquet column pruning and filter
pushdown).  Paths always come from the caller.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Landed match records: one row per extracted match per ingest run.
MATCH_KEY = ["match_url"]
MATCH_PAYLOAD = [
    "match_date",
    "match_gender",
    "match_tournament",
    "match_round",
    "match_player_one",
    "match_player_two",
    "match_title",
    "match_result",
]

# Landed point-log rows: one row per charted point per ingest run.
POINT_KEY = ["match_url", "point_number"]
POINT_PAYLOAD = ["server", "sets", "games", "points", "point_description"]

# The 29 JavaScript variables a player profile page defines, in page order.
PLAYER_PROFILE_VARS = [
    "nameparam", "fullname", "lastname", "currentrank", "peakrank", "peakfirst",
    "peaklast", "dob", "ht", "hand", "backhand", "country", "shortlist", "careerjs",
    "active", "lastdate", "twitter", "current_dubs", "peak_dubs", "peakfirst_dubs",
    "liverank", "chartagg", "photog", "photog_credit", "photog_link", "itf_id",
    "atp_id", "dc_id", "wiki_id",
]
PLAYER_KEY = ["player_url"]
PLAYER_PAYLOAD = ["player_gender"] + PLAYER_PROFILE_VARS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scans one Parquet table; Catalyst pushes later filters and projections into it."""
    return spark.read.parquet(table_path(base_dir, name))


def match_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_batches")


def point_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "point_batches")


def player_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_batches")


#: Bytes of Parquet whose rows one task can sort several times over in little memory.
TASK_BYTES = 4 << 20

#: Partitions up to which Spark chooses their number.
FEW_TASKS = 16


def by_match(points: DataFrame) -> DataFrame:
    """The rows partitioned by match, in more partitions the larger their files are.

    For small tables Spark chooses the number. Beyond that it is given, since Spark would join partitions again
    until each holds much more than a task can sort without spilling.
    """
    spark = points.sparkSession
    wanted = sum(size_of(spark, unquote(path)) for path in points.inputFiles()) // TASK_BYTES
    if wanted < FEW_TASKS:
        return points.repartition("match_url")
    return points.repartition(max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions"))), "match_url")


def load_seed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a headed CSV seed whose quoted fields may contain commas, quotes and line breaks.

    The schema is explicit so that no inference pass runs over the file.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_seed(rows: DataFrame, path: str) -> str:
    """Writes a table as headed CSV for curators to edit, so that ``load_seed`` reads back the same text; returns the path."""
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.csv(path, **options)
    return path


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def land_batch(batch: DataFrame, path: str) -> DataFrame:
    """Writes a batch as an all-text landing table and returns the landed rows.

    NaN becomes NULL and every column is stored as a string, as landed
    records are untyped text.  The batch keeps its schema even when it is
    empty, so merging an empty landing is a no-op.
    """
    cols = [
        _nan_to_null(F.col(f.name), f.dataType).cast("string").alias(f.name)
        for f in batch.schema.fields
    ]
    landed = batch.select(*cols)
    landed.write.mode("errorifexists").parquet(path)
    return landed.sparkSession.read.parquet(path)


def publish_views(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Registers each DataFrame as a temporary view so SQL users can query it by name."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    Jobs that cut lineage or write working tables put them here, never in a
    machine-local temporary folder.  The setting must be present.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder name under the shared work dir."""
    return f"{shared_work_dir(spark)}/rallyframe/{label}-{uuid.uuid4().hex}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows to a new folder under the shared work dir and goes on from there."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _locate(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path in its terms."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    system, where = _locate(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    system, where = _locate(spark, path)
    return system.exists(where) and system.getFileStatus(where).isDirectory()


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (0 if it does not exist)."""
    system, where = _locate(spark, path)
    return system.getContentSummary(where).getLength() if system.exists(where) else 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file, which must not exist."""
    system, where = _locate(spark, path)
    out = system.create(where, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    system, where = _locate(spark, path)
    found = system.open(where)
    text = bytes(found.readAllBytes()).decode()
    found.close()
    return text


def mark(spark: SparkSession, path: str) -> None:
    """Creates an empty file, which must not exist."""
    system, where = _locate(spark, path)
    system.create(where, False).close()

"""A versioned history kept in a folder: every run writes only what it changes, and can arrive late or be taken back.

``load_history`` keeps the landed rows and applies the runs that are due in ascending order (see ``history`` for the
rules). Runs that are due together are worked out in one pass over their rows, so that a backlog of many runs takes no
longer than its rows do; each of them still has a folder of its own. The target holds, each written once:

``landed=...``
    the new rows of one delivery;
``run=...``
    what the runs of one pass changed: new versions (``is_active=true``) and closed ones (``is_active=false``), in a
    folder for each run. New versions that a run of the same pass closed name it in ``closed_by``. The file ``_runs``
    lists the runs with the (average) bytes of both;
``active=...``
    all active versions after a run, written when the changes since the last such folder have grown about as large as
    the active versions themselves, so that reading them costs at most about twice their size;
``whole=...``
    the whole history after a run whose columns differ from those of the history before;
``committed``
    one empty file for each complete folder above. Its one listing tells what there is.

A late delivery, and taking a run back, count as events: whatever was applied before the event and holds a run that it
concerns, or a later one, is applied again. Nothing is ever changed or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyframe.operators import history as hist
from rallyframe.sources import tables

#: Runs after which all active versions are written in any case, so that few folders are read.
MOST_RUNS = 100
#: Runs to apply in one pass: so many, or as many as the history has. A stopped load repeats at most the last pass.
RUNS_AT_ONCE = 1000
#: Bytes of changes that are always read one by one.
FEW_BYTES = 64 << 20


@dataclass(frozen=True, order=True)
class Folder:
    """A committed folder: its first and last run, the events known when it was written, and the bytes of its parts."""

    first: int
    last: int
    event: int
    opened: int
    closed: int
    kind: str
    name: str

    @classmethod
    def named(cls, name: str) -> Folder:
        kind, rest = name.split("=")
        first, last, event, opened, closed, _ = rest.split("-")
        return cls(int(first), int(last), int(event), int(opened), int(closed), kind, name)


class Contents:
    """What a history's folder holds, by one listing."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        found = [Folder.named(n) for n in tables.list_dir(spark, f"{target}/committed")]
        found = sorted(each for f in found for each in (self._each_run(f) if f.kind == "run" else [f]))
        self.landed = [f for f in found if f.kind == "landed"]
        self.undone = [f for f in found if f.kind == "undone"]
        events = self.landed + self.undone
        self.events = len(events)
        counts = [f for f in found if not any(e.event > f.event and e.first <= f.last for e in events)]
        self.runs = {f.last: f for f in counts if f.kind in ("run", "whole")}
        self.whole = max((f for f in counts if f.kind == "whole"), default=None)
        started = self.whole.last if self.whole else -1
        self.active = max((f for f in counts if f.kind == "active" and f.last > started), default=None)

    def _each_run(self, written: Folder) -> list[Folder]:
        """The runs of one pass, which can cease to count one by one."""
        if written.first == written.last:
            return [written]
        runs = json.loads(tables.read_text(self.spark, f"{self.target}/run={_token(written)}/_runs"))
        return [replace(written, first=run, last=run, opened=opened, closed=closed) for run, opened, closed in runs]

    def since(self, start: Folder | None) -> list[Folder]:
        """The runs applied after the folder was written."""
        return [f for run, f in sorted(self.runs.items()) if f.kind == "run" and (start is None or run > start.last)]

    def is_undone(self, run: int) -> bool:
        return any(f.first == run for f in self.undone)


@dataclass(frozen=True)
class Due:
    """A run to apply: its id, its time as text, and its columns where the history follows them."""

    run: int
    time: str | None
    columns: T.StructType | None


def commit(spark: SparkSession, target: str, df: DataFrame | None, kind: str, first: int, last: int, event: int) -> None:
    """Writes the rows to a new folder and then marks it complete."""
    token = uuid.uuid4().hex
    if df is not None:
        df.write.mode("errorifexists").parquet(f"{target}/{kind}={token}")
    tables.mark(spark, f"{target}/committed/{kind}={first}-{last}-{event}-0-0-{token}")


def commit_runs(spark: SparkSession, target: str, changes: DataFrame, runs: Sequence[int], event: int) -> None:
    """Writes what each run changed to a folder of its own, and then marks the runs complete."""
    token = uuid.uuid4().hex
    path = f"{target}/run={token}"
    # Rows of one folder come together in few files, also if one run changed most of them.
    changes = changes.hint("rebalance", F.col("is_active"), F.col("by_run"))
    changes.write.mode("errorifexists").partitionBy("is_active", "by_run").parquet(path)
    bytes_, each = [], []
    for part in ("true", "false"):
        folder = f"{path}/is_active={part}"
        written = {int(name.partition("=")[2]) for name in tables.list_dir(spark, folder)}
        bytes_.append(tables.size_of(spark, folder))
        each.append({run: max(1, bytes_[-1] // len(written)) for run in written})
    tables.write_text(spark, f"{path}/_runs", json.dumps([(run, *(sizes.get(run, 0) for sizes in each)) for run in runs]))
    tables.mark(spark, f"{target}/committed/run={runs[0]}-{runs[-1]}-{event}-{bytes_[0]}-{bytes_[1]}-{token}")


def _token(folder: Folder) -> str:
    return folder.name.rsplit("-", 1)[1]


def _path(contents: Contents, folder: Folder) -> str:
    return f"{contents.target}/{folder.kind}={_token(folder)}"


def _passes(folders: list[Folder]) -> list[list[Folder]]:
    """The runs by the pass that wrote them."""
    found: dict[str, list[Folder]] = {}
    for f in folders:
        found.setdefault(_token(f), []).append(f)
    return list(found.values())


def _closed(contents: Contents, folders: list[Folder], schema: T.StructType) -> DataFrame:
    """The versions that runs closed."""
    body = T.StructType([f for f in schema if f.name != "is_active"])
    paths = [f"{_path(contents, f)}/is_active=false/by_run={f.last}" for f in folders if f.closed]
    found = contents.spark.read.schema(body).parquet(*paths) if paths else contents.spark.createDataFrame([], body)
    return found.withColumn("is_active", F.lit(False)).select(*schema.fieldNames())


def _opened(contents: Contents, folders: list[Folder], schema: T.StructType) -> DataFrame:
    """The versions that runs opened, without those that another run of the same pass closed."""
    body = T.StructType([*(f for f in schema if f.name != "is_active"), T.StructField("closed_by", T.LongType())])
    passes = _passes(folders)
    alone = [f for some in passes if len(some) == 1 for f in some]
    found = contents.spark.createDataFrame([], body)
    for some in [alone, *(some for some in passes if len(some) > 1)]:
        paths = [f"{_path(contents, f)}/is_active=true/by_run={f.last}" for f in some if f.opened]
        if paths:
            rows = contents.spark.read.schema(body).parquet(*paths)
            # A run after the last that still counts closes nothing.
            found = found.unionByName(rows if some is alone else rows.where(F.col("closed_by").isNull() | (F.col("closed_by") > some[-1].last)))
    return found.withColumn("is_active", F.lit(True)).select(*schema.fieldNames())


def _read_whole(contents: Contents, folder: Folder | None, schema: T.StructType) -> DataFrame:
    if folder is None:
        return contents.spark.createDataFrame([], schema)
    return contents.spark.read.schema(schema).parquet(_path(contents, folder))


def _active(contents: Contents, schema: T.StructType) -> DataFrame:
    """The active versions: those written together last, and those opened since, without those closed since."""
    start = contents.active or contents.whole
    since = contents.since(start)
    found = _read_whole(contents, start, schema).where("is_active").unionByName(_opened(contents, since, schema))
    # The first pass on an empty history can only close versions of its own.
    closing = [f for f in since if f.closed and (start or _token(f) != _token(since[0]))]
    if not closing:
        return found
    version = [f.name for f in schema if f.metadata.get("key")] + ["run_id"]
    closed = _closed(contents, closing, schema).select(*[F.col(c).alias(f"_{c}") for c in version])
    return found.join(closed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version], "left_anti")


def read_history(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The history under ``target`` (empty if there is none); ``schema`` is that of ``history.history_schema``."""
    contents = Contents(spark, target)
    closed = _closed(contents, contents.since(contents.whole), schema)
    if contents.whole:
        closed = closed.unionByName(_read_whole(contents, contents.whole, schema).where("NOT is_active"))
    return closed.unionByName(_active(contents, schema))


def applied_runs(spark: SparkSession, target: str) -> list[int]:
    """Ids of the runs that the history under ``target`` has taken in."""
    return sorted(Contents(spark, target).runs)


def _deliveries(contents: Contents, first: int | None = None, last: int | None = None, schema: T.StructType | None = None) -> list[DataFrame]:
    """The landed rows of each delivery that may hold runs of a range; of all together if they have one ``schema``."""
    some = [f for f in contents.landed if (last is None or f.first <= last) and (first is None or f.last >= first)]
    paths = [_path(contents, f) for f in sorted(some, key=lambda f: f.event)]
    if schema is not None:
        return [contents.spark.read.schema(schema).parquet(*paths)] if paths else []
    return [contents.spark.read.parquet(p) for p in paths]


def _united(deliveries: list[DataFrame]) -> DataFrame | None:
    """All rows of some deliveries, with the types of the latest that has a column."""
    types = {f.name: f.dataType for d in deliveries for f in d.schema}
    same = [d.select(*[hist.converted(f.name, f.dataType, types[f.name]) for f in d.schema]) for d in deliveries]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same) if same else None


def landed_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows ever delivered to the history under ``target``; None before the first."""
    return _united(_deliveries(Contents(spark, target)))


def land_rows(spark: SparkSession, batches: DataFrame, target: str, run_col: str = "run_id") -> None:
    """Keeps the delivered rows that are new; only runs delivered before are compared with what they brought."""
    batches = batches.where(F.col(run_col).isNotNull())
    # One row per run.
    runs = {r[0] for r in batches.select(run_col).distinct().collect()}
    contents = Contents(spark, target)
    known = _united(_deliveries(contents, min(runs), max(runs))) if runs else None
    if known is not None and set(batches.columns) <= set(known.columns):
        again = [r[0] for r in known.select(run_col).distinct().collect() if r[0] in runs]
        if again:
            old = F.col(run_col).isin(again)
            types = {f.name: f.dataType for f in batches.schema}
            known = known.where(old).select(*[hist.converted(f.name, f.dataType, types[f.name]) for f in known.schema if f.name in types])
            batches = batches.where(~old).unionByName(batches.where(old).subtract(known.select(*batches.columns)))
            runs = {r[0] for r in batches.select(run_col).distinct().collect()}
    if runs:
        commit(spark, target, batches, "landed", min(runs), max(runs), contents.events + 1)


def load_history(
    spark: SparkSession,
    batches: DataFrame,
    target: str,
    keys: Sequence[str],
    payload: Sequence[str] | None,
    delete_missing: bool = False,
    failed_columns: Sequence[str] | None = None,
    run_col: str = "run_id",
    time_col: str = "loaded_at",
    stop_after: int | None = None,
) -> DataFrame:
    """Merges the runs of ``batches`` into the history under ``target`` and returns the history.

    Late runs, runs that come in parts, runs delivered again and restarts all give the history of one full load.
    ``stop_after`` limits how many runs this call applies.

    Without a ``payload`` the history follows the columns of each run: new ones are added (NULL in older versions),
    those of another type are converted in all versions, and missing ones are not compared and NULL in new versions.
    """
    land_rows(spark, batches, target, run_col)
    return apply_due(spark, target, keys, payload, batches.schema, delete_missing, failed_columns, run_col, time_col, stop_after)


def apply_due(
    spark: SparkSession, target: str, keys: Sequence[str], payload: Sequence[str] | None, batch_schema: T.StructType,
    delete_missing: bool = False, failed_columns: Sequence[str] | None = None, run_col: str = "run_id",
    time_col: str = "loaded_at", stop_after: int | None = None,
) -> DataFrame:
    """Applies every landed run that is due, each with a write of its own, and returns the history."""
    contents = Contents(spark, target)
    same = batch_schema if payload is not None else None
    schema = hist.history_schema(batch_schema, keys, payload, time_col) if payload is not None else _own_schema(contents)
    options = {"delete_missing": delete_missing, "failed_columns": failed_columns, "time_col": time_col}
    due = _due(contents, same, run_col, time_col)[:stop_after]
    while due:
        if payload is None and schema != (wanted := _followed(schema, due[0].columns, keys, run_col, time_col)):
            run, rows = due[0].run, _united([d.where(F.col(run_col) == F.lit(due[0].run)) for d in _holding(contents, due[0], run_col)])
            found = _found(rows.schema, keys, run_col, time_col)
            before = spark.createDataFrame([], wanted)
            if schema is not None:
                before = hist.align_history(read_history(spark, target, schema), rows.drop(run_col, time_col).schema, keys)
            time = F.lit(due[0].time).cast(wanted["start_at"].dataType)
            after = hist.merge_run(before.select(*wanted.fieldNames()), rows, keys, found, run, time, **options)
            commit(spark, target, spark.createDataFrame([], wanted).unionByName(after), "whole", run, run, contents.events)
            contents, schema, due = Contents(spark, target), wanted, due[1:]
            continue
        some = due[: max(RUNS_AT_ONCE, len(contents.runs))]
        if payload is None:
            some = list(takewhile(lambda d: _followed(schema, d.columns, keys, run_col, time_col) == schema, some))
        columns = payload if payload is not None else _found(schema, keys, run_col, time_col)
        runs = [(d.run, d.time, [c for c in columns if d.columns and c not in d.columns.names]) for d in some]
        rows = _rows_of(contents, some, schema, same, [*keys, *columns], run_col, time_col)
        changes = hist.apply_runs(_active(contents, schema), rows, runs, keys, columns, run_col=run_col, **options)
        commit_runs(spark, target, changes, [d.run for d in some], contents.events)
        contents, due = Contents(spark, target), due[len(some) :]
        since = contents.since(contents.active or contents.whole)
        opened, closed, passes = sum(f.opened for f in since), sum(f.closed for f in since), len(_passes(since))
        grown = (contents.active or contents.whole or passes > 1) and closed > FEW_BYTES and 2 * closed > opened + _size(contents)
        if passes >= MOST_RUNS or len(since) >= MOST_RUNS and passes > 1 or grown:
            commit(spark, target, _active(contents, schema), "active", some[-1].run, some[-1].run, contents.events)
            contents = Contents(spark, target)
    if schema is None:
        schema = hist.history_schema(batch_schema, keys, [], time_col)
    return read_history(spark, target, schema)


def _due(contents: Contents, same: T.StructType | None, run_col: str, time_col: str) -> list[Due]:
    """The landed runs to apply, in order."""
    done = max(contents.runs, default=None)
    deliveries = _deliveries(contents, None if done is None else done + 1, schema=same)
    if not deliveries:
        return []
    times = reduce(DataFrame.unionByName, [d.select(run_col, time_col, F.lit(n).alias("_n")) for n, d in enumerate(deliveries)])
    times = times if done is None else times.where(F.col(run_col) > F.lit(done))
    # One row per run: the list of runs is small.
    found = times.groupBy(run_col).agg(F.min(time_col).cast("string").alias("t"), F.sort_array(F.collect_set("_n")).alias("n")).orderBy(run_col).collect()

    def columns(numbers: list[int]) -> T.StructType:
        types = {f.name: f.dataType for n in numbers for f in deliveries[n].schema}
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])

    return [Due(r[run_col], r["t"], columns(r["n"]) if same is None else None) for r in found if not contents.is_undone(r[run_col])]


def _holding(contents: Contents, due: Due, run_col: str) -> list[DataFrame]:
    """The deliveries that have rows of a run."""
    return [d for d in _deliveries(contents, due.run, due.run) if not d.where(F.col(run_col) == F.lit(due.run)).isEmpty()]


def _found(columns: T.StructType, keys: Sequence[str], run_col: str, time_col: str) -> list[str]:
    return [c for c in columns.names if c not in (*keys, run_col, time_col, *hist.AUDIT_COLUMNS)]


def _rows_of(
    contents: Contents, due: list[Due], schema: T.StructType, same: T.StructType | None, columns: Sequence[str], run_col: str, time_col: str
) -> DataFrame:
    """The landed rows of some runs, with the history's columns."""
    first, last = due[0].run, due[-1].run
    undone = [f.first for f in contents.undone if first < f.first < last]
    parts = []
    for d in _deliveries(contents, first, last, same):
        d = d.where(F.col(run_col).between(first, last) & ~F.col(run_col).isin(undone))
        if same is None:
            types = {f.name: f.dataType for f in d.schema}
            lacking = {c: F.lit(None).cast(schema[c].dataType).alias(c) for c in columns if c not in types}
            d = d.select(run_col, time_col, *[lacking[c] if c in lacking else hist.converted(c, types[c], schema[c].dataType) for c in columns])
        parts.append(d)
    return reduce(DataFrame.unionByName, parts)


def _size(contents: Contents) -> int:
    start = contents.active or contents.whole
    return tables.size_of(contents.spark, _path(contents, start)) if start else 0


def _own_schema(contents: Contents) -> T.StructType | None:
    """The columns that the history itself has; None before the first run."""
    return contents.spark.read.parquet(_path(contents, contents.whole)).schema if contents.whole else None


def _followed(schema: T.StructType | None, batch: T.StructType, keys: Sequence[str], run_col: str, time_col: str) -> T.StructType:
    """The history's columns once it has followed a run."""
    wanted = hist.history_schema(batch, keys, _found(batch, keys, run_col, time_col), time_col)
    if schema is None:
        return wanted
    new = {f.name: f for f in wanted if f.name not in hist.AUDIT_COLUMNS}
    kept = [f if f.metadata.get("key") else new.pop(f.name, f) for f in schema if f.name not in hist.AUDIT_COLUMNS]
    names = {f.name for f in kept}
    return T.StructType([*kept, *(f for n, f in new.items() if n not in names), *(f for f in schema if f.name in hist.AUDIT_COLUMNS)])


def undo_run(spark: SparkSession, target: str, run: int) -> None:
    """Takes a landed run back, for good: the next ``apply_due`` gives the history as if it had never been landed."""
    contents = Contents(spark, target)
    if not contents.is_undone(run) and any(not d.where(F.col("run_id") == F.lit(run)).isEmpty() for d in _deliveries(contents, run, run)):
        commit(spark, target, None, "undone", run, run, contents.events + 1)

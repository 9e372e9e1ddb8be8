"""Versioned (type-2) history for any table and key list.

A history holds one row per version of a business key: the key, the payload
columns, and eight audit columns::

    is_active, record_type, start_at, end_at, inserted_at, updated_at,
    deleted_at, run_id

Landed batches arrive as runs (``run_id``, ``loaded_at``).  Applying a run at
time ``t``:

* a key with no active version gets a new version, ``record_type='insert'``;
* an active key whose payload differs (column by column, NULL equal to NULL)
  has its active version closed (``is_active`` false, ``end_at`` and
  ``updated_at`` t) and gets a new ``'update'`` version;
* with ``delete_missing``, an active key absent from the run is closed as
  ``'delete'`` (``end_at`` and ``deleted_at`` t); no row is added;
* every other row is untouched.

Of the rows of one key in one run, the latest counts; equal rows count once, and
different rows of the same time fail the job.  With ``failed_columns``, a row whose listed columns are
all NULL (a failed page) is ignored when its key already has an active version.

Four forms share these rules:

``merge_run``
    one run applied to a history; a pure function returning the next history.
``apply_runs``
    several runs applied to the active versions in one pass, telling what each run changes.
``replay_history``
    all runs of a landed table at once, as one shuffle by key and windows over
    each key's runs.  This is the fast path for a full rebuild: the window
    partitions hold one row per run of a key, whatever the data volume.
``history_store.load_history``
    keeps the landed rows and applies the pending runs, each of which gets a
    folder with only what it changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyframe.sources import tables

AUDIT_COLUMNS = [
    "is_active",
    "record_type",
    "start_at",
    "end_at",
    "inserted_at",
    "updated_at",
    "deleted_at",
    "run_id",
]


AUDIT_TIMES = ["start_at", "end_at", "inserted_at", "updated_at", "deleted_at"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cols(names: Sequence[str], prefix: str = "") -> list[str]:
    return [f"{prefix}{_q(n)}" + (f" AS {_q(n)}" if prefix else "") for n in names]


def _struct(names: Sequence[str], prefix: str = "") -> str:
    return "struct(" + ", ".join(f"{prefix}{_q(n)} AS {_q(n)}" for n in names) + ")"


def _all_null(names: Sequence[str], prefix: str = "") -> str:
    return " AND ".join(f"{prefix}{_q(n)} IS NULL" for n in names) if names else "false"


def _time_type(batch_schema: T.StructType, time_col: str) -> T.DataType:
    by_name = {f.name: f.dataType for f in batch_schema.fields}
    return by_name.get(time_col, T.TimestampType())


def history_schema(
    batch_schema: T.StructType, keys: Sequence[str], payload: Sequence[str], time_col: str = "loaded_at"
) -> T.StructType:
    """Schema of a history built from batches of ``batch_schema``.

    Audit times take the type of the batches' clock column, so a clock
    without time zone stays without one.  The fields of the keys carry the
    metadata ``key``.
    """
    by_name = {f.name: f for f in batch_schema.fields}
    tt = _time_type(batch_schema, time_col)
    fields = [T.StructField(c, by_name[c].dataType, metadata={"key": True} if c in keys else None) for c in [*keys, *payload]]
    audit = [
        T.StructField("is_active", T.BooleanType()),
        T.StructField("record_type", T.StringType()),
        *[T.StructField(c, tt) for c in AUDIT_TIMES],
        T.StructField("run_id", T.LongType()),
    ]
    return T.StructType(fields + audit)


def empty_history(spark: SparkSession, batch_schema: T.StructType, keys, payload, time_col="loaded_at") -> DataFrame:
    """First load: a history with the batch's columns and the audit columns, no rows."""
    return spark.createDataFrame([], history_schema(batch_schema, keys, payload, time_col))


def row_hash(fields: Sequence[str]) -> str:
    """SQL for a hash of some columns; where the NULLs stand counts too, as ``xxhash64`` itself skips them."""
    return f"xxhash64({', '.join([*_cols(fields), *(f'isnull({_q(c)})' for c in fields)])})"


def _latest_row(rows: DataFrame, group: Sequence[str], fields: Sequence[str], time_col: str) -> DataFrame:
    """Per group the latest row (``_row``), and whether different rows share its time (``_mixed``).

    The largest hash and the largest complement of a hash at the latest time belong to one row exactly if all rows
    of that time are equal, so only one copy of a row is kept and shuffled.
    """
    row, hashed = _struct(fields), row_hash(fields)
    time = _q(time_col) if time_col in fields else "0"
    found = rows.groupBy(*group).agg(
        F.expr(f"max(struct({time} AS t, {hashed} AS h, {row} AS r))").alias("_top"),
        F.expr(f"max(struct({time} AS t, ~{hashed} AS h))").alias("_low"),
    )
    return found.selectExpr(*_cols(group), "_top.r AS _row", "_top.h <> ~_low.h AS _mixed")


def collapse_run_rows(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    group_extra: Sequence[str] = (),
    conflicts: str = "fail",
    time_col: str = "loaded_at",
) -> DataFrame:
    """One row per key (and ``group_extra``): the latest; equal rows collapse, different ones of one time fail.

    Returns the key columns, ``group_extra`` and ``_row``, a struct of
    ``fields``.  One aggregate with map-side partial aggregation, so copies
    of a row are combined before the shuffle however many there are.  With
    ``conflicts="keep"`` a group whose rows differ gives one of them instead of
    failing the job (for reports that count such groups, see
    ``conflicting_runs``); equal input always gives the same one.
    """
    if conflicts not in ("fail", "keep"):
        raise ValueError(f"conflicts must be 'fail' or 'keep', not {conflicts!r}")
    group = list(keys) + list(group_extra)
    agg = _latest_row(rows, group, fields, time_col)
    if conflicts == "keep":
        return agg.drop("_mixed")
    where = f"to_json(struct({', '.join(_q(k) for k in group)}))"
    return agg.selectExpr(
        *_cols(group),
        "CASE WHEN NOT _mixed THEN _row ELSE raise_error(concat("
        f"'two different rows for one key in one run: ', {where})) END AS _row",
    )


def conflicting_runs(
    batches: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    run_col: str = "run_id",
    time_col: str = "loaded_at",
) -> DataFrame:
    """The (key, run) groups of landed rows whose latest time holds two or more different rows.

    These are the groups a load refuses.  The same partial-aggregated
    grouping as the load's collapse, so a report costs one pass.
    """
    group = list(keys) + [run_col]
    return _latest_row(batches, group, fields, time_col).where("_mixed").selectExpr(*_cols(group))


# --------------------------------------------------------------------------
# one run at a time


def converted(name: str, old: T.DataType, new: T.DataType) -> Column:
    """A column in a new type; text becomes a whole number only if it is all digits. What doesn't fit is NULL."""
    c = F.col(_q(name))
    if old == new:
        return c
    if isinstance(old, T.StringType) and isinstance(new, T.IntegralType):
        c = F.when(c.rlike(r"^[0-9]+\z"), c)
    return c.try_cast(new).alias(name)


def align_history(
    history: DataFrame,
    batch_schema: T.StructType,
    keys: Sequence[str],
    drop_missing: bool = False,
) -> DataFrame:
    """Reshapes a history to a batch's columns before merging.

    Columns the batch adds appear as NULLs of the batch's type; columns whose
    type changed are converted to the batch's type (see ``converted``); with ``drop_missing``, payload
    columns the batch no longer has are dropped.  Key and audit columns are
    never dropped.  The result keeps the history's column order, with added
    columns after the existing payload.
    """
    batch_types = {f.name: f.dataType for f in batch_schema.fields}
    hist_fields = [f for f in history.schema.fields if f.name not in AUDIT_COLUMNS]
    protected = set(keys)
    out = []
    for f in hist_fields:
        if f.name in batch_types:
            out.append(converted(f.name, f.dataType, batch_types[f.name]))
        elif drop_missing and f.name not in protected:
            continue
        else:
            out.append(F.col(f.name))
    present = {f.name for f in hist_fields}
    for name, dtype in batch_types.items():
        if name not in present and name not in AUDIT_COLUMNS and name not in ("loaded_at",):
            out.append(F.lit(None).cast(dtype).alias(name))
    return history.select(*out, *AUDIT_COLUMNS)


def apply_run(
    active: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    run_id: int,
    as_of,
    delete_missing: bool = False,
    failed_columns: Sequence[str] | None = None,
    time_col: str = "loaded_at",
) -> DataFrame:
    """The active versions before a run, closed where the run changes them, plus its new versions.

    Only active rows take part: closed versions never change again.  One full
    outer join of the run's collapsed rows with the active rows decides, per
    key, insert, update, soft delete or nothing.  A new version, and the
    closing of the version it replaces, take the batch row's own time
    (``time_col``) when the batch has one, else ``as_of``; soft deletes take
    ``as_of``, the run's time.  Nothing here reads the clock or collects.
    """
    keys = list(keys)
    payload = [c for c in payload if c in batch.columns]
    hist_types = {f.name: f.dataType for f in active.schema.fields}
    tt = hist_types.get("start_at", T.TimestampType()).simpleString()
    has_time = time_col in batch.columns
    fields = ([time_col] if has_time else []) + payload
    failed = [c for c in (failed_columns or []) if c in payload]
    others = [c for c in active.columns if c not in keys]

    incoming = collapse_run_rows(batch, keys, fields, time_col=time_col).selectExpr(
        *_cols(keys),
        _struct(payload, "_row.") + " AS _p",
        (f"_row.{_q(time_col)}" if has_time else f"CAST(NULL AS {tt})") + " AS _t",
        f"({_all_null(failed, '_row.')}) AS _failed",
    )
    # The active side's keys take other names, so a batch and a history
    # derived from one source still join without ambiguity.
    current = active.selectExpr(
        *[f"{_q(k)} AS _k{i}" for i, k in enumerate(keys)], _struct(payload) + " AS _a", _struct(others) + " AS _h"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = incoming.join(current, cond, "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"_k{i}")).alias(k) for i, k in enumerate(keys)],
        "_p", "_t", "_failed", "_a", "_h",
    )
    change = (
        "CASE WHEN _p IS NOT NULL AND _a IS NULL THEN 'insert' "
        "WHEN _p IS NOT NULL AND NOT _failed AND NOT (_p <=> _a) THEN 'update' "
        + ("WHEN _p IS NULL AND _a IS NOT NULL THEN 'delete' " if delete_missing else "")
        + "END"
    )
    decided = joined.withColumn("_run_t", F.lit(as_of).cast(tt)).selectExpr(
        *_cols(keys), "_p", "_h", f"CAST(coalesce(_t, _run_t) AS {tt}) AS _t", f"{change} AS _change",
    )
    closes = "_change IS NOT NULL"
    kept = decided.where("_h IS NOT NULL").selectExpr(
        *_cols(keys),
        *[f"_h.{_q(c)} AS {_q(c)}" for c in others if c not in AUDIT_COLUMNS],
        f"CASE WHEN {closes} THEN false ELSE _h.is_active END AS is_active",
        "CASE WHEN _change = 'delete' THEN 'delete' ELSE _h.record_type END AS record_type",
        "_h.start_at AS start_at",
        f"CASE WHEN {closes} THEN _t ELSE _h.end_at END AS end_at",
        "_h.inserted_at AS inserted_at",
        "CASE WHEN _change = 'update' THEN _t ELSE _h.updated_at END AS updated_at",
        "CASE WHEN _change = 'delete' THEN _t ELSE _h.deleted_at END AS deleted_at",
        "_h.run_id AS run_id",
    )
    new_versions = decided.where("_change IN ('insert', 'update')").selectExpr(
        *_cols(keys),
        *[f"_p.{_q(c)} AS {_q(c)}" for c in payload],
        "true AS is_active",
        "_change AS record_type",
        "_t AS start_at",
        f"CAST(NULL AS {tt}) AS end_at",
        "_t AS inserted_at",
        f"CAST(NULL AS {tt}) AS updated_at",
        f"CAST(NULL AS {tt}) AS deleted_at",
        f"CAST({int(run_id)} AS BIGINT) AS run_id",
    )
    return kept.unionByName(new_versions, allowMissingColumns=True)


def merge_run(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    run_id: int,
    as_of,
    delete_missing: bool = False,
    failed_columns: Sequence[str] | None = None,
    time_col: str = "loaded_at",
) -> DataFrame:
    """Applies one landed run to ``history`` and returns the next history.

    ``payload`` lists the columns compared and stored from the batch; a history
    column absent from the batch is not compared and is NULL in a new version.
    Closed versions pass through untouched (no shuffle); see ``apply_run``.
    """
    changed = apply_run(
        history.where("is_active"), batch, keys, payload, run_id, as_of,
        delete_missing=delete_missing, failed_columns=failed_columns, time_col=time_col,
    )
    return history.where("NOT is_active").unionByName(changed, allowMissingColumns=True)


# --------------------------------------------------------------------------
# several runs on a history


def apply_runs(
    active: DataFrame,
    batch: DataFrame,
    runs: Sequence[tuple[int, str | None, list[str]]],
    keys: Sequence[str],
    payload: Sequence[str],
    delete_missing: bool = False,
    failed_columns: Sequence[str] | None = None,
    run_col: str = "run_id",
    time_col: str = "loaded_at",
) -> DataFrame:
    """What each of several runs changes when they are applied in ascending order to the active versions.

    ``runs`` names each run of ``batch`` in order, with its time as text and the payload columns it lacks.

    Returns the versions each run opens (``is_active``) and those it closes, with the run in ``by_run``. An opened
    version that one of these runs closes has that run in ``closed_by``. One shuffle brings a key's rows together, one
    for each run that has it, and the rules are followed from row to row.
    """
    keys, payload = list(keys), list(payload)
    tt = _time_type(active.schema, "start_at").simpleString()
    # A table with one row per run, known to be small, so that Spark can broadcast it.
    ids, times, missing = zip(*runs, strict=True)
    clock = active.sparkSession.createDataFrame(pa.table({
        "_run": pa.array(ids, pa.int64()), "_time": pa.array(times, pa.string()), "_next": pa.array([*ids[1:], None], pa.int64()),
        "_next_time": pa.array([*times[1:], None], pa.string()), "_missing": pa.array(missing, pa.list_(pa.string())),
    }))
    landed = collapse_run_rows(batch, keys, [time_col, *payload], [run_col], time_col=time_col).join(clock, F.col(run_col) == F.col("_run"))
    follow = _versions_by_fold if any(missing) else _versions_by_windows
    versions = follow(active, landed, runs[0], keys, payload, delete_missing, failed_columns, time_col)
    writes = versions.selectExpr(*_cols(keys), "_v", (
        "explode(array_compact(array(CASE WHEN NOT _v.known THEN struct(_v.run AS run, true AS opens) END, "
        "CASE WHEN _v.end_run IS NOT NULL THEN struct(_v.end_run AS run, false AS opens) END))) AS _w"
    ))
    return writes.selectExpr(
        *_cols(keys),
        *[f"_v.p.{_q(c)} AS {_q(c)}" for c in payload],
        "_w.opens AS is_active",
        "CASE WHEN NOT _w.opens AND _v.deleted THEN 'delete' ELSE _v.type END AS record_type",
        "_v.t AS start_at",
        "CASE WHEN NOT _w.opens THEN _v.end_t END AS end_at",
        "_v.t AS inserted_at",
        "CASE WHEN NOT _w.opens AND NOT _v.deleted THEN _v.end_t END AS updated_at",
        "CASE WHEN NOT _w.opens AND _v.deleted THEN _v.end_t END AS deleted_at",
        "CAST(_v.run AS BIGINT) AS run_id",
        "_w.run AS by_run",
        "CASE WHEN _w.opens THEN _v.end_run END AS closed_by",
    )


def _versions_by_windows(
    active: DataFrame, landed: DataFrame, first: tuple, keys: list[str], payload: list[str],
    delete_missing: bool, failed_columns: Sequence[str] | None, time_col: str,
) -> DataFrame:
    """The versions of each key (``_v``), known and new, where every run has all columns.

    Then a row that equals the one before it belongs to the same version, so windows over a key's runs find the changes
    and no key's rows are gathered in one value.
    """
    tt = _time_type(active.schema, "start_at").simpleString()
    new = landed.selectExpr(
        *_cols(keys), "_run", "_run AS _seen", f"CAST(coalesce(CAST(_row.{_q(time_col)} AS {tt}), CAST(_time AS {tt})) AS {tt}) AS _t",
        "_next", f"CAST(_next_time AS {tt}) AS _next_t", "'insert' AS _type", f"({_all_null(failed_columns or [], '_row.')}) AS _failed",
        _struct(payload, "_row.") + " AS _p",
    )
    # The known version comes before all runs.
    old = active.selectExpr(
        *_cols(keys), "run_id AS _run", "CAST(NULL AS BIGINT) AS _seen", "start_at AS _t", f"CAST({first[0]} AS BIGINT) AS _next",
        f"CAST({repr(first[1]) if first[1] else 'NULL'} AS {tt}) AS _next_t", "record_type AS _type", "false AS _failed", _struct(payload) + " AS _p",
    )
    by_run = f"PARTITION BY {', '.join(_cols(keys))} ORDER BY _seen"
    found = old.unionByName(new).selectExpr("*", f"lag(struct(_next, _next_t)) OVER ({by_run}) AS _before")
    gone = "_before._next IS DISTINCT FROM _seen" if delete_missing else "false"
    found = found.selectExpr("*", "_before IS NULL AS _first", f"_before IS NOT NULL AND {gone} AS _gone")
    if failed_columns:
        found = found.selectExpr("*", "_failed AND NOT _first AND NOT _gone AS _ignored")
        last = f"last(CASE WHEN NOT _ignored THEN _p END, true) OVER ({by_run} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    else:
        found, last = found.withColumn("_ignored", F.lit(False)), f"lag(_p) OVER ({by_run})"
    end = "struct({run} AS run, {t} AS t, {deleted} AS deleted)"
    gone_end = end.format(run="_before._next", t="_before._next_t", deleted="true")
    found = found.selectExpr(
        "*", f"_first OR _gone OR NOT _ignored AND NOT (_p <=> {last}) AS _new",
        f"CASE WHEN _gone THEN {gone_end} ELSE {end.format(run='_seen', t='_t', deleted='false')} END AS _ends",
        (f"last(struct(_next, _next_t)) OVER ({by_run} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)" if delete_missing
         else f"struct(CAST(NULL AS BIGINT) AS _next, CAST(NULL AS {tt}) AS _next_t)") + " AS _last",
    ).where("_new")
    at_last = end.format(run="_last._next", t="_last._next_t", deleted="_last._next IS NOT NULL")
    found = found.selectExpr("*", f"coalesce(lead(_ends) OVER ({by_run}), {at_last}) AS _end")
    return found.selectExpr(*_cols(keys), (
        "struct(_run AS run, _t AS t, CASE WHEN _first OR _gone THEN _type ELSE 'update' END AS type, _seen IS NULL AS known, "
        "_end.run AS end_run, _end.t AS end_t, _end.deleted AS deleted, _p AS p) AS _v"
    ))


def _versions_by_fold(
    active: DataFrame, landed: DataFrame, first: tuple, keys: list[str], payload: list[str],
    delete_missing: bool, failed_columns: Sequence[str] | None, time_col: str,
) -> DataFrame:
    """As ``_versions_by_windows``, where runs lack columns: what they lack isn't compared, so each row needs the version so far."""
    tt = _time_type(active.schema, "start_at").simpleString()
    version = (
        "struct({run} AS run, {t} AS t, {next} AS next_run, {next_t} AS next_t, {missing} AS missing, {failed} AS failed, "
        f"{{type}} AS type, {{known}} AS known, CAST(NULL AS BIGINT) AS end_run, CAST(NULL AS {tt}) AS end_t, false AS deleted, "
        "{row} AS p) AS _v"
    )
    new = landed.selectExpr(*_cols(keys), version.format(
        run="_run", t=f"CAST(coalesce(CAST(_row.{_q(time_col)} AS {tt}), CAST(_time AS {tt})) AS {tt})", next="_next",
        next_t=f"CAST(_next_time AS {tt})", missing="_missing", failed=f"({_all_null(failed_columns or [], '_row.')})",
        type="'insert'", known="false", row=_struct(payload, "_row."),
    ))
    old = active.selectExpr(*_cols(keys), version.format(
        run="run_id", t="start_at", next=f"CAST({first[0]} AS BIGINT)",
        next_t=f"CAST({repr(first[1]) if first[1] else 'NULL'} AS {tt})", missing="CAST(array() AS ARRAY<STRING>)",
        failed="false", type="record_type", known="true", row=_struct(payload),
    ))
    rows = old.unionByName(new).groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_rows"))

    def closed(v: Column, run: Column, t: Column, deleted: bool) -> Column:
        return v.withField("end_run", run).withField("end_t", t).withField("deleted", F.lit(deleted))

    def followed(so_far: Column, new: Column) -> Column:
        done, last = so_far["done"], so_far["last"]
        same = reduce(and_, [
            new["p"][c].eqNullSafe(last["p"][c]) | F.array_contains(new["missing"], c) for c in payload
        ], F.lit(True))
        gone = last["next_run"] != new["run"] if delete_missing else F.lit(False)

        def step(done: Column, last: Column) -> Column:
            return F.struct(done.alias("done"), last.alias("last"))

        return (
            F.when(gone, step(F.concat(done, F.array(closed(last, last["next_run"], last["next_t"], True))), new))
            .when(new["failed"] | same, step(done, last.withField("next_run", new["next_run"]).withField("next_t", new["next_t"])))
            .otherwise(step(F.concat(done, F.array(closed(last, new["run"], new["t"], False))), new.withField("type", F.lit("update"))))
        )

    def finished(so_far: Column) -> Column:
        last = so_far["last"]
        if delete_missing:
            last = F.when(last["next_run"].isNotNull(), closed(last, last["next_run"], last["next_t"], True)).otherwise(last)
        return F.concat(so_far["done"], F.array(last))

    kind = rows.schema["_rows"].dataType
    start = F.struct(F.array().cast(kind).alias("done"), F.col("_rows")[0].alias("last"))
    later = F.slice("_rows", F.lit(2), F.size("_rows"))
    return rows.select(*[F.col(_q(k)) for k in keys], F.explode(F.aggregate(later, start, followed, finished)).alias("_v"))


# --------------------------------------------------------------------------
# all runs at once


def run_clock(batches: DataFrame, run_col: str = "run_id", time_col: str = "loaded_at") -> DataFrame:
    """One row per run: its id, its time (earliest ``loaded_at``) and the next run's time.

    The table has one row per ingest run, so ordering it globally is cheap; its
    size follows the number of runs, not the data volume.
    """
    runs = batches.groupBy(run_col).agg(F.min(time_col).alias("_t"))
    order = Window.orderBy(run_col)
    return runs.select(
        F.col(run_col),
        F.row_number().over(order).alias("_run_seq"),
        F.lead("_t").over(order).alias("_next_run_t"),
    )


def replay_history(
    batches: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    delete_missing: bool = False,
    failed_columns: Sequence[str] | None = None,
    run_col: str = "run_id",
    time_col: str = "loaded_at",
    conflicts: str = "fail",
) -> DataFrame:
    """The history that applying every run of ``batches`` in ascending run order produces.

    Equal to folding ``merge_run`` over the runs, computed in one pass: rows
    collapse per (key, run) with partial aggregation, then windows over each
    key's runs (one row per run, so no window partition grows with the data)
    find where the payload changes.
    """
    keys = list(keys)
    payload = list(payload)
    kq = ", ".join(_q(k) for k in keys)
    rq = _q(run_col)
    per_run = collapse_run_rows(batches, keys, [time_col, *payload], [run_col], conflicts, time_col).selectExpr(
        *_cols(keys), rq, f"_row.{_q(time_col)} AS _t", _struct(payload, "_row.") + " AS _p",
        f"({_all_null(failed_columns or [], '_row.')}) AS _failed",
    )
    if delete_missing:
        clock = run_clock(batches, run_col, time_col)
        per_run = per_run.join(clock, run_col)
    w = f"OVER (PARTITION BY {kq} ORDER BY {rq})"
    gap = f"coalesce(_run_seq - lag(_run_seq) {w} > 1, false)" if delete_missing else "false"
    marked = per_run.selectExpr("*", f"lag({rq}) {w} IS NULL AS _first", f"{gap} AS _gap")
    marked = marked.selectExpr(
        "*", "NOT _first AND NOT _gap AND _failed AS _ignored"
    ).selectExpr("*", "CASE WHEN NOT _ignored THEN _p END AS _eff")
    marked = marked.selectExpr(
        "*",
        f"last(_eff, true) OVER (PARTITION BY {kq} ORDER BY {rq} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev",
    ).selectExpr(
        "*",
        "_first OR _gap OR (NOT _ignored AND NOT (_p <=> _prev)) AS _new",
        "CASE WHEN _first OR _gap THEN 'insert' ELSE 'update' END AS _type",
    )
    expand = [f"_p.{_q(c)} AS {_q(c)}" for c in payload]

    if not delete_missing:
        nxt = f"lead(_t) {w}"
        return marked.where("_new").selectExpr(
            *_cols(keys), *expand,
            f"{nxt} IS NULL AS is_active", "_type AS record_type", "_t AS start_at",
            f"{nxt} AS end_at", "_t AS inserted_at", f"{nxt} AS updated_at",
            "CAST(NULL AS " + _time_type(batches.schema, time_col).simpleString() + ") AS deleted_at",
            f"CAST({rq} AS BIGINT) AS run_id",
        )

    # With deletes, a version ends at the next appearance if that one is an
    # update, or is deleted by the run right after its last appearance.
    marked = marked.selectExpr(
        "*",
        f"sum(CAST(_new AS INT)) {w} AS _version_no",
        f"coalesce(lead(_new) {w}, true) AS _ends",
        f"lead(_type) {w} AS _next_type",
        f"lead(_t) {w} AS _next_t",
    ).selectExpr(
        "*",
        "_ends AND _next_t IS NOT NULL AND _next_type = 'update' AS _by_update",
    ).selectExpr(
        "*",
        "CASE WHEN _by_update THEN _next_t END AS _upd_t",
        "CASE WHEN _ends AND NOT _by_update AND _next_run_t IS NOT NULL THEN _next_run_t END AS _del_t",
    )
    versions = marked.groupBy(*keys, "_version_no").agg(
        F.expr(f"min_by(struct(_t, {rq} AS _run, _type, _p), {rq})").alias("_s"),
        F.expr(f"max_by(struct(_upd_t, _del_t), {rq})").alias("_e"),
    )
    return versions.selectExpr(
        *_cols(keys),
        *[f"_s._p.{_q(c)} AS {_q(c)}" for c in payload],
        "_e._upd_t IS NULL AND _e._del_t IS NULL AS is_active",
        "CASE WHEN _e._del_t IS NOT NULL THEN 'delete' ELSE _s._type END AS record_type",
        "_s._t AS start_at",
        "coalesce(_e._upd_t, _e._del_t) AS end_at",
        "_s._t AS inserted_at",
        "_e._upd_t AS updated_at",
        "_e._del_t AS deleted_at",
        "CAST(_s._run AS BIGINT) AS run_id",
    )


def active_rows(history: DataFrame) -> DataFrame:
    """The current version of each key."""
    return history.where(F.col("is_active"))


def as_of(history: DataFrame, ts) -> DataFrame:
    """Versions current at ``ts``: started at or before it and not ended by then."""
    tt = dict((f.name, f.dataType) for f in history.schema.fields).get("start_at", T.TimestampType())
    t = F.lit(ts).cast(tt)
    return history.where(
        (F.col("start_at") <= t) & (F.col("end_at").isNull() | (F.col("end_at") > t))
    )


def latest_payload(
    batches: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    failed_columns: Sequence[str] | None = None,
    run_col: str = "run_id",
    time_col: str = "loaded_at",
    conflicts: str = "fail",
) -> DataFrame:
    """Keys and payload of the active versions a full replay would leave (no deletes).

    Without deletes the active version of a key carries the payload of its
    latest run (failed pages aside), so this is one partial-aggregated
    ``max_by`` per key rather than a replay.  Conflicting rows within a run
    still fail, as they fail the load, unless ``conflicts="keep"``.
    """
    keys = list(keys)
    payload = list(payload)
    rq = _q(run_col)
    fields = [time_col, *payload] if time_col in batches.columns else payload
    per_run = collapse_run_rows(batches, keys, fields, [run_col], conflicts, time_col).selectExpr(
        *_cols(keys), rq, _struct(payload, "_row.") + " AS _p",
        f"({_all_null(failed_columns or [], '_row.')}) AS _failed",
    )
    if failed_columns:
        chosen = "coalesce(max_by(_p, CASE WHEN NOT _failed THEN " + rq + " END), min_by(_p, " + rq + "))"
    else:
        chosen = f"max_by(_p, {rq})"
    agg = per_run.groupBy(*keys).agg(F.expr(chosen).alias("_p"))
    return agg.selectExpr(*_cols(keys), *[f"_p.{_q(c)} AS {_q(c)}" for c in payload])

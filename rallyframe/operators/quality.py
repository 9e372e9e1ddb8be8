"""Data-quality checks: each returns the violations of one rule as a DataFrame.

* ``check_not_null``: rows where a column is NULL;
* ``check_unique``: non-NULL values that occur more than once;
* ``check_unique_combination``: column tuples that occur more than once,
  NULLs grouping together;
* ``check_accepted_values``: non-NULL values outside an accepted list, with
  their counts (NULL always passes, so a NULL in the list is ignored).

``failure_counts`` evaluates every rule of one model in a single pass (window
counts for the uniqueness rules) and returns ``(model, check, failures)``
rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _accepted(values: Iterable) -> list:
    return [v for v in values if v is not None]


def outside_accepted(column: Column, values: Iterable) -> Column:
    """True for a non-NULL value outside ``values``."""
    return column.isNotNull() & ~column.isin(_accepted(values))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    c = F.col(column)
    return (
        df.where(outside_accepted(c, values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def accepted_value_violations(checks: Sequence[tuple[DataFrame, str, Iterable]]) -> DataFrame:
    """``check_accepted_values`` over several (frame, column, values), labelled by column.

    Checks of one frame share one pass: rows with any value outside its list
    are kept, each failing (column, value) pair is inlined, and one grouping
    with partial aggregation counts them, so a frame is derived once however
    many of its columns are checked.
    """
    frames: dict[int, tuple[DataFrame, list[tuple[str, Iterable]]]] = {}
    for df, column, values in checks:
        frames.setdefault(id(df), (df, []))[1].append((column, values))
    out = None
    for df, cols in frames.values():
        bad = [outside_accepted(F.col(c), values) for c, values in cols]
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), b.alias("_bad"))
            for (c, _), b in zip(cols, bad)
        ])
        v = (
            df.where(any_bad)
            .select(F.inline(pairs))
            .where(F.col("_bad"))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        out = v if out is None else out.unionByName(v)
    return out


@dataclass
class ModelChecks:
    """The declared checks of one model."""

    model: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    unique_combination: list[list[str]] = field(default_factory=list)
    accepted_values: dict[str, list] = field(default_factory=dict)
    # Further row-level rules: name -> a boolean column true for a failing row.
    row_rules: dict[str, Column] = field(default_factory=dict)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def failure_counts(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """Failures per declared check of one model: ``(model, check, failures)``.

    Every rule is counted in one pass over the model.  Row-level rules (not
    NULL, accepted values, further rules) are conditional counts; a
    uniqueness rule counts, per row, the rows sharing its columns (a window
    partitioned by them) and counts the offending tuples once each.  A model
    that is already partitioned by those columns (the point model by match,
    a history by its key) needs no further shuffle for it, and the model is
    never computed twice.  Every check gives a row, zero included.
    """
    names, exprs = [], []
    for c in checks.not_null:
        names.append(f"not_null({c})")
        exprs.append(f"count_if({_q(c)} IS NULL)")
    for c, values in checks.accepted_values.items():
        listed = ", ".join(_sql_literal(v) for v in _accepted(values))
        names.append(f"accepted_values({c})")
        exprs.append(f"count_if({_q(c)} IS NOT NULL AND {_q(c)} NOT IN ({listed}))")
    extra = []
    for i, (name, rule) in enumerate(checks.row_rules.items()):
        extra.append(F.coalesce(rule, F.lit(False)).alias(f"_rule{i}"))
        names.append(name)
        exprs.append(f"count_if(_rule{i})")
    groups = [([c], f"unique({c})", f"{_q(c)} IS NOT NULL AND ") for c in checks.unique]
    groups += [
        (list(cols), f"unique_combination({', '.join(cols)})", "") for cols in checks.unique_combination
    ]
    for j, (cols, label, guard) in enumerate(groups):
        part = ", ".join(_q(c) for c in cols)
        # One ordered spec for both, so they share one window operator and sort.
        spec = f"PARTITION BY {part} ORDER BY {part}"
        extra.append(
            F.expr(f"count(1) OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)").alias(f"_n{j}")
        )
        extra.append(F.expr(f"row_number() OVER ({spec})").alias(f"_r{j}"))
        names.append(label)
        exprs.append(f"count_if({guard}_n{j} > 1 AND _r{j} = 1)")
    frame = df.select("*", *extra) if extra else df
    agg = frame.selectExpr(*[f"{e} AS c{i}" for i, e in enumerate(exprs)])
    stack = ", ".join(f"{_sql_literal(n)}, c{i}" for i, n in enumerate(names))
    return agg.selectExpr(
        f"{_sql_literal(checks.model)} AS model",
        f"stack({len(names)}, {stack}) AS (check, failures)",
    ).selectExpr("model", "check", "CAST(failures AS BIGINT) AS failures")

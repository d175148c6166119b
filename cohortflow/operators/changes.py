"""Merge a change feed (insert / update / delete) into keyed rows, order-free.

Per key, the result of applying changes in (changed_at, change_id) order is:

* the last insert or delete decides presence and the base values -- the
  starting rows count as inserts that come before every change;
* each field then takes the last non-NULL update value that comes after that
  base, if there is one.

Both are maxima over (order, value) structs, so the whole merge is one
grouped aggregation with a partial step on every task. Maxima are
associative and commutative: late or repeated changes give the same answer
whatever their arrival order, which lets the streaming version keep the
summaries as running state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPS = ("insert", "update", "delete")


def normalized_op(op: str | Column = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(c))


def ordered_changes(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Changes of any op as events: key, ord, op, fields (ord sorts after starting rows)."""
    ord_ = F.struct(F.lit(1).alias("stage"), F.col("changed_at").alias("at"), F.col("change_id").alias("id"))
    return changes.select(key, ord_.alias("ord"), normalized_op().alias("op"), *fields)


def change_events(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """The events of known ops."""
    return ordered_changes(changes, key, fields).where(F.col("op").isin(*OPS))


def starting_events(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Existing rows as inserts that precede every change."""
    ord_ = F.struct(F.lit(0).alias("stage"), F.lit(None).cast("timestamp_ntz").alias("at"),
                    F.lit(None).cast("long").alias("id"))
    return rows.select(key, ord_.alias("ord"), F.lit("insert").alias("op"), *fields)


def summary_maxima(fields: Sequence[str]) -> dict[str, Column]:
    """Maxima giving, per key, the base event and each field's last update, by name."""
    op = F.col("op")
    base = F.max(F.when(op.isin("insert", "delete"), F.struct("ord", "op", *fields)))
    lasts = {f"last_{f}": F.max(F.when((op == "update") & F.col(f).isNotNull(),
                                       F.struct(F.col("ord"), F.col(f).alias("v"))))
             for f in fields}
    return {"base": base, **lasts}


def summary_columns(fields: Sequence[str]) -> list[Column]:
    return [maximum.alias(name) for name, maximum in summary_maxima(fields).items()]


def summarize(events: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    return events.groupBy(key).agg(*summary_columns(fields))


def combine_summaries(a: DataFrame, b: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Merges two summary tables: the field-wise maximum of their structs."""
    names = ["base", *[f"last_{f}" for f in fields]]
    joined = a.alias("a").join(b.alias("b"), key, "full")
    return joined.select(key, *[F.greatest(F.col(f"a.{n}"), F.col(f"b.{n}")).alias(n) for n in names])


def resolve(summary: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Every summarized key with ``present`` and its values after all changes.

    A key is present when its last insert or delete is an insert; its values
    are the base values overwritten by later non-NULL updates.
    """
    present = F.coalesce(F.col("base").isNotNull() & (F.col("base.op") != "delete"), F.lit(False))
    values = []
    for f in fields:
        last = F.col(f"last_{f}")
        values.append(F.when(last.isNotNull() & (last.getField("ord") > F.col("base.ord")),
                             last.getField("v")).otherwise(F.col(f"base.{f}")).alias(f))
    return summary.select(key, *values, present.alias("present"))


def finalize(summary: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Rows present after every change: base values overwritten by later updates."""
    return resolve(summary, key, fields).where(F.col("present")).drop("present")


def merge_changes(rows: DataFrame, changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Applies every known-op change to ``rows``; unknown ops are ignored here."""
    events = starting_events(rows, key, fields).unionByName(change_events(changes, key, fields))
    return finalize(summarize(events, key, fields), key, fields)


def trace_changes(rows: DataFrame, changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Every change with its key's row just before and just after it.

    Columns: key, ord (``ord.at`` and ``ord.id`` name the change), op, existed_before, old_* and
    exists_after, new_* for each field; values are NULL without a row. Changes of other ops, and
    updates or deletes without a row, are listed and change nothing. Each ``change_id`` must be
    there once.

    Events are sorted into ranges, so that a key with very many changes is spread over several tasks.
    """
    changed = rows.join(changes.select(key).distinct(), key, "left_semi")
    events = starting_events(changed, key, fields).unionByName(ordered_changes(changes, key, fields))
    traced = _with_running(events, key, "ord", summary_maxima(fields)).where("ord.stage = 1")
    return traced.select(key, "ord", "op", *_state("_before", fields, "existed_before", "old_"),
                         *_state("_after", fields, "exists_after", "new_"))


def state_periods(events: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """The unbroken periods in which a key has a row with the same values.

    Columns: key, valid_from, valid_to (exclusive, NULL if the row is still there) and the fields.
    ``events`` have the columns key, ord, op and the fields; ``ord`` begins with the time ``at``,
    and only the state after all events of one time counts. Events without a time are left out.

    A key's events shrink to one summary per time before they are sorted into ranges, and a key
    with very many times is spread over several tasks.
    """
    names = list(summary_maxima(fields))
    moments = events.where("ord.at is not null").groupBy(key, F.col("ord.at").alias("at")).agg(*summary_columns(fields))
    running = _with_running(moments, key, "at", {n: F.max(n) for n in names})
    states = running.select("_range", key, "at", F.struct(*_state("_before", fields, "present", "")).alias("old"),
                            F.struct(*_state("_after", fields, "present", "")).alias("new"))
    changed = states.where(F.col("old") != F.col("new"))
    later = Window.partitionBy(key).orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    firsts = changed.groupBy("_range", key).agg(F.min("at").alias("first")).select(
        "_range", key, F.min("first").over(later).alias("_next_range"))
    following = F.lead("at").over(Window.partitionBy("_range", key).orderBy("at"))
    periods = changed.withColumn("_next", following).join(firsts, ["_range", key]).where("new.present")
    return periods.select(key, F.col("at").alias("valid_from"), F.coalesce("_next", "_next_range").alias("valid_to"),
                          *[F.col("new")[f].alias(f) for f in fields])


def _with_running(rows: DataFrame, key: str, order: str, maxima: dict[str, Column]) -> DataFrame:
    """Adds to every row its key's summaries before it and after it, and the number of its range.

    Rows are sorted into ranges. Each range keeps running summaries, to which those of the key's
    earlier ranges are added.
    """
    ranges = rows.orderBy(key, order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("_range", key).agg(*[m.alias(n) for n, m in maxima.items()]).select(
        "_range", key, *[F.max(n).over(earlier).alias(f"_carried_{n}") for n in maxima])
    running = Window.partitionBy("_range", key).orderBy(order)
    frames = {"_before": running.rowsBetween(Window.unboundedPreceding, -1),
              "_after": running.rowsBetween(Window.unboundedPreceding, Window.currentRow)}
    return ranges.select("*", *[maximum.over(frame).alias(f"{side}_{n}") for side, frame in frames.items()
                                for n, maximum in maxima.items()]).join(carried, ["_range", key])


def _state(side: str, fields: Sequence[str], exists: str, prefix: str) -> list[Column]:
    """Whether the key has a row on that side of an event, and its values there."""
    base, *lasts = (F.greatest(f"{side}_{n}", f"_carried_{n}") for n in summary_maxima(fields))
    present = F.coalesce(base["op"] == "insert", F.lit(False))
    return [present.alias(exists),
            *[F.when(present, F.when(last["ord"] > base["ord"], last["v"]).otherwise(base[f])).alias(prefix + f)
              for f, last in zip(fields, lasts, strict=True)]]

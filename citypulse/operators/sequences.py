"""Ordered per-entity sequences that stay split across many tasks.

Trips are built from each entity's records in time order (a card's taps, a
taxi's fixes).  A plain window partitioned by entity would send all records of
a busy entity to one task.  Here the records are hash-partitioned once by
entity *and* a time bucket (one hour by default); windows run per (entity,
bucket), and the few facts that cross a bucket edge (the last record of the
previous bucket, the latest segment start so far) are carried over through a
small per-bucket summary: one row per entity and bucket.  Work per task is then
bounded by what one entity records in one bucket, which the feeds' physical
rates cap, not by the size of the data.

Exact copies of a record are folded first, with map-side partial
aggregation, so a flood of copies never reaches one task.  Every later step
(the windows, the per-bucket summaries and the join of the summary back to the
records) groups by a superset of (entity, bucket), so the planner keeps that
one partitioning, and branches that read it share that exchange.  Callers list
every record column in the order (after the columns that make it total), so
no branch prunes a column the others keep and the exchanges stay identical.

A record whose entity key or time is null has no place in a sequence and is
left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Default bucket width.
BUCKET_HOURS = 1


def time_bucket(time_col: str = "time", hours: int = BUCKET_HOURS) -> Column:
    """Bucket number of a TIMESTAMP_NTZ: whole `hours` since 1970-01-01."""
    t = F.col(time_col)
    h = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)
    return F.floor(h / F.lit(hours))


def bucketed(df: DataFrame, keys: Sequence[str], time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Records with a bucket column, hash-partitioned by (keys, bucket).

    Callers that fold or aggregate records before ordering them start here, so
    that folding and ordering share one shuffle.  A frame that already carries
    the bucket column is returned unchanged.
    """
    keys = list(keys)
    if BUCKET in df.columns:
        return df
    present = F.col(time_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).withColumn(BUCKET, time_bucket(time_col, hours)).repartition(*keys, BUCKET)


def fold_copies(df: DataFrame, keys: Sequence[str], columns: Sequence[str], count_col: str | None = "m",
                time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Exact copies of a record folded into one row, hash-partitioned by (keys, bucket).

    Copies are counted by an aggregation whose partial step runs inside each
    input task, so even a flood of copies of one record is reduced before it
    is shuffled.  The folded rows are then partitioned by (keys, bucket) for
    the ordering windows.  count_col (None for none) holds the number of
    copies.  Records with a null key or time are left out.
    """
    keys = list(keys)
    present = F.col(time_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    b = df.where(present).withColumn(BUCKET, time_bucket(time_col, hours))
    cols = [*keys, BUCKET, *[c for c in columns if c not in keys]]
    if count_col:
        folded = b.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    else:
        folded = b.select(*cols).distinct()
    return folded.repartition(*keys, BUCKET)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _finish(d: DataFrame, had_bucket: bool, temp: Sequence[str]) -> DataFrame:
    return d.drop(*temp) if had_bucket else d.drop(*temp, BUCKET)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Add prev_<v> for each value column: the value on the entity's previous record.

    `order` must start with the time column and make the order total up to
    exact copies of a record.  The first record of an entity gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    had_bucket = BUCKET in df.columns
    d = bucketed(df, keys, time_col, hours)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = d.withColumns({"_rn": F.row_number().over(w), **{"prev_" + v: F.lag(v).over(w) for v in values}})
    last = d.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*values), _order_struct(order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last.select(*keys, BUCKET, F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, [*keys, BUCKET], "left")
    d = d.withColumns({
        "prev_" + v: F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col("prev_" + v)) for v in values
    })
    return _finish(d, had_bucket, ["_rn", "_carry"])


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Add next_<v> for each value column: the value on the entity's next record.

    The mirror image of with_previous; the last record of an entity gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    had_bucket = BUCKET in df.columns
    d = bucketed(df, keys, time_col, hours)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = d.withColumn("_next", F.lead(F.struct(*values)).over(w))
    first = d.groupBy(*keys, BUCKET).agg(F.min_by(F.struct(*values), _order_struct(order)).alias("_first"))
    carry = first.select(*keys, BUCKET, F.lead("_first").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    d = d.join(carry, [*keys, BUCKET], "left").withColumn("_next", F.coalesce("_next", "_carry"))
    return _finish(d.withColumns({"next_" + v: F.col("_next")[v] for v in values}), had_bucket, ["_next", "_carry"])


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 segments: dict[str, Column] | None = None, sums: dict[str, str] | None = None,
                 highs: dict[str, str] | None = None, time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Add several running quantities over each entity's ordered records in one pass.

    segments maps an output column to a condition: a segment opens at every
    record where the condition holds and at the entity's first record; the
    column holds the order key (a struct of the order columns) of the record
    that opened the record's segment.  sums maps an output column to a value
    column: the sum of that value over the entity's records up to and
    including this one.  highs maps an output column to a value column: the
    greatest value among the entity's records before this one, null for its
    first record.  All quantities share one per-bucket summary and one
    join of it back to the records.
    """
    keys, order = list(keys), list(order)
    segments, sums, highs = dict(segments or {}), dict(sums or {}), dict(highs or {})
    had_bucket = BUCKET in df.columns
    key = _order_struct(order)
    d = bucketed(df, keys, time_col, hours)
    d = d.withColumns({f"_start_{i}": F.when(c, key) for i, c in enumerate(segments.values())})
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({
        **{f"_open_{i}": F.max(f"_start_{i}").over(w) for i in range(len(segments))},
        **{f"_run_{j}": F.sum(v).over(w) for j, v in enumerate(sums.values())},
        **{f"_high_{k}": F.max(v).over(w.rowsBetween(Window.unboundedPreceding, -1)) for k, v in enumerate(highs.values())},
    })
    summary = d.groupBy(*keys, BUCKET).agg(
        F.min(key).alias("_bfirst"),
        *[F.max(f"_start_{i}").alias(f"_bstart_{i}") for i in range(len(segments))],
        *[F.sum(v).alias(f"_bsum_{j}") for j, v in enumerate(sums.values())],
        *[F.max(v).alias(f"_bhigh_{k}") for k, v in enumerate(highs.values())],
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        BUCKET,
        F.first("_bfirst").over(wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_efirst"),
        *[F.max(f"_bstart_{i}").over(before).alias(f"_carry_{i}") for i in range(len(segments))],
        *[F.coalesce(F.sum(f"_bsum_{j}").over(before), F.lit(0)).alias(f"_carrysum_{j}") for j in range(len(sums))],
        *[F.max(f"_bhigh_{k}").over(before).alias(f"_carryhigh_{k}") for k in range(len(highs))],
    )
    d = d.join(carry, [*keys, BUCKET], "left")
    d = d.withColumns({
        **{name: F.coalesce(f"_open_{i}", f"_carry_{i}", "_efirst") for i, name in enumerate(segments)},
        **{name: F.col(f"_run_{j}") + F.col(f"_carrysum_{j}") for j, name in enumerate(sums)},
        **{name: F.greatest(f"_high_{k}", f"_carryhigh_{k}") for k, name in enumerate(highs)},
    })
    temp = ["_efirst"]
    for i in range(len(segments)):
        temp += [f"_start_{i}", f"_open_{i}", f"_carry_{i}"]
    for j in range(len(sums)):
        temp += [f"_run_{j}", f"_carrysum_{j}"]
    for k in range(len(highs)):
        temp += [f"_high_{k}", f"_carryhigh_{k}"]
    return _finish(d, had_bucket, temp)


def with_segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], starts: Column,
                 time_col: str = "time", hours: int = BUCKET_HOURS, seg_col: str = "seg") -> DataFrame:
    """Add seg_col = order key of the record that opened the record's segment.

    A segment opens at every record where `starts` holds and at the entity's
    first record; every other record belongs to the latest segment opened at or
    before it.  Records of one segment share the same seg_col value.
    """
    return with_running(df, keys, order, segments={seg_col: starts}, time_col=time_col, hours=hours)


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                     time_col: str = "time", hours: int = BUCKET_HOURS) -> DataFrame:
    """Add out = sum of `value` over the entity's records up to and including this one."""
    return with_running(df, keys, order, sums={out: value}, time_col=time_col, hours=hours)

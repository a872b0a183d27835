"""Positions, ranks and tiles over a total order without one-task windows.

A window with no PARTITION BY, or partitioned by a key that can hold a large share
of all rows, sorts that whole group in one task. These helpers instead
range-partition on the full sort key (Spark samples the boundaries, so a hot key is
split over many tasks), number rows within each sorted partition, and add the row
counts of earlier partitions from a table with one row per partition. That table's
size is bounded by the partition count, so broadcasting it is safe.

The numbered rows are checkpointed before their partition counts are taken, so the
numbers stay fixed if a task is retried or the data is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import checkpoint_dir

_LOCAL_BITS = 33


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(df: DataFrame, order: list, out: str = "_pos",
                   total: str | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); sort expressions
    such as ``F.desc('x')`` are allowed. With ``total`` set, also add the row count.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_col(c) for c in order]
    numbered = (df.repartitionByRange(n_parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = (numbered
                .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # One row per partition: a bounded table, safe to sort in one task and broadcast.
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part")
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    result = numbered.join(F.broadcast(offsets), "_part")
    result = result.withColumn(out, F.col("_off") + F.col("_local") + F.lit(1))
    if total:
        result = result.withColumn(total, F.col("_all"))
    return result.drop("_mid", "_part", "_local", "_off", "_all")


def ntile_of(pos, total, k: int) -> Column:
    """ntile(k) of the row at 1-based ``pos`` among ``total`` rows.

    Runs differ in size by at most one, larger runs first, as SQL's ntile.
    """
    i, n = _col(pos), _col(total)
    q = F.floor(n / k)
    e = n - q * k
    big = e * (q + 1)
    return F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1) \
        .otherwise(e + F.floor((i - 1 - big) / q) + 1).cast("int")


def rank_within(df: DataFrame, group: list[str], by: list[tuple[str, bool]],
                tiebreak: list[str], out: str = "rank",
                row_number: str | None = None) -> DataFrame:
    """SQL ``rank()`` within ``group`` ordered by ``by``: ties share a rank, the next skips.

    ``by`` lists ``(column, descending)`` pairs of non-null columns; ``tiebreak``
    columns make the order total.
    With ``row_number`` set, also add the 1-based row number in that total order.
    """
    names = [name for name, _ in by]
    sort = [F.desc(name) if descending else F.asc(name) for name, descending in by]
    pos = with_positions(df, [*group, *sort, *tiebreak], out="_gpos")
    tie_start = pos.groupBy(*group, *names).agg(F.min("_gpos").alias("_tstart"))
    if group:
        group_start = pos.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
        ranked = pos.join(group_start, group, "left")
    else:
        ranked = pos.withColumn("_gstart", F.lit(1).cast("long"))
    ranked = (ranked.join(tie_start, [*group, *names], "left")
              .withColumn(out, (F.col("_tstart") - F.col("_gstart") + 1).cast("int")))
    if row_number:
        ranked = ranked.withColumn(row_number, (F.col("_gpos") - F.col("_gstart") + 1).cast("int"))
    return ranked.drop("_gpos", "_gstart", "_tstart")


def running_before(df: DataFrame, group: list[str], seq: str, values: dict[str, tuple[str, str]],
                   chunk: int = 1_000_000) -> DataFrame:
    """For each row, aggregates of columns over the earlier rows of its group.

    ``values`` maps an output name to ``(column, "sum" | "max")``; sums of no rows
    are 0 and maxima of no rows are null. ``seq`` is a dense 1-based position (see
    :func:`with_positions`), unique within a group. Rows are cut into chunks of
    ``chunk`` consecutive positions: a window runs inside each (group, chunk), and the
    aggregates of earlier chunks come from a table with one row per (group, chunk).
    Neither step holds more than ``chunk`` rows, or ``N / chunk`` chunk totals, of one
    group in a task.
    """
    agg = {"sum": F.sum, "max": F.max}
    cut = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    keys = [*group, "_chunk"]
    inside = Window.partitionBy(*keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.select("*", *[agg[op](col).over(inside).alias(f"_l_{out}") for out, (col, op) in values.items()])
    totals = cut.groupBy(*keys).agg(*[agg[op](col).alias(f"_t_{out}") for out, (col, op) in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, *[agg[op](f"_t_{out}").over(earlier).alias(f"_c_{out}")
                                     for out, (col, op) in values.items()])
    joined = local.join(carries, keys)
    merged = []
    for out, (_, op) in values.items():
        lo, ca = F.col(f"_l_{out}"), F.col(f"_c_{out}")
        if op == "sum":
            merged.append((F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))).alias(out))
        else:
            merged.append(F.greatest(lo, ca).alias(out))
    return joined.select(*df.columns, *merged)


def running_sums_before(df: DataFrame, group: list[str], seq: str, values: dict[str, str],
                        chunk: int = 1_000_000) -> DataFrame:
    """Sums of ``values`` (output name to column) over earlier rows of each group."""
    return running_before(df, group, seq, {out: (col, "sum") for out, col in values.items()}, chunk)


def previous_in_order(df: DataFrame, group: list[str], order: list, columns: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``columns`` within each group, in ``order`` (a total order).

    Rows get dense positions; the previous row is the one at position - 1 when it is in
    the same group. The match is an equi-join on a unique position, so a group of any
    size is spread over all tasks.
    """
    pos = with_positions(df, [*group, *order], out="_p")
    prev = pos.select((F.col("_p") + 1).alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in group],
                      *[F.col(c).alias(prefix + c) for c in columns])
    joined = pos.join(prev, "_p", "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(f"_g_{g}").eqNullSafe(F.col(g))
    return joined.select(*df.columns,
                         *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in columns],
                         (~F.coalesce(same, F.lit(False))).alias("_first_in_group"))

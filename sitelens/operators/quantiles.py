"""Rank statistics per group: approximate and exact.

Both forms return, per group and label, the value at rank ``ceil(p * n)`` in
ascending order of the group's ``n`` non-null values, with ``p`` given in
hundredths.  Groups whose values are all null give a null value.

* :func:`approx_ranks` uses ``percentile_approx``: a mergeable sketch built in
  partial aggregates, so no task ever holds a group's values.
* :func:`exact_ranks` first counts each distinct value per group, range
  partitions those counts, and finds the rank with per-partition prefix sums
  plus a small table of partition offsets.  No task holds more than one range
  partition, however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import materialize

DEFAULT_ACCURACY = 10000

# percentile_approx reads rank ceil(p * n) with p as a double, so 0.84 * 100
# lands just above 84 and picks rank 85.  Nudging p down by far less than one
# rank in any realistic group keeps the intended rank.
_FRACTION_NUDGE = 1e-12


def fraction(hundredths: int) -> float:
    """``hundredths / 100`` as the fraction to pass to ``percentile_approx``."""
    return max(hundredths / 100.0 - _FRACTION_NUDGE, 0.0)


def _labels(percents: list[tuple[str, int]]) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(label).alias("_label"), F.lit(int(h)).alias("_h"), F.lit(i).alias("_pos"))
        for i, (label, h) in enumerate(percents)
    ]))


def approx_ranks(df: DataFrame, group_cols: list[str], value: Column | str,
                 percents: list[tuple[str, int]], label_col: str = "label",
                 value_col: str = "value", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate rank values per group, one row per group and label."""
    val = F.col(value) if isinstance(value, str) else value
    fractions = [fraction(h) for _, h in percents]
    wide = df.groupBy(*group_cols).agg(
        F.percentile_approx(val, fractions, accuracy).alias("_q"))
    return (wide.select(*group_cols, "_q", _labels(percents).alias("_l"))
            .select(*group_cols,
                    F.col("_l._label").alias(label_col),
                    F.col("_q")[F.col("_l._pos")].cast("double").alias(value_col)))


def rank_of(hundredths: Column, n: Column) -> Column:
    """``ceil(h * n / 100)`` in integer arithmetic, at least 1."""
    return F.greatest(F.lit(1).cast("long"),
                      F.floor((hundredths * n + F.lit(99)) / F.lit(100)).cast("long"))


def exact_ranks(df: DataFrame, group_cols: list[str], value: Column | str,
                percents: list[tuple[str, int]], label_col: str = "label",
                value_col: str = "value", include: Column | str | None = None) -> DataFrame:
    """Exact rank values per group, one row per group and label.

    ``include`` optionally names a boolean column; rows where it is false
    count neither as values nor toward a group's presence.  It is applied
    inside the counting aggregate, so it is never pushed below earlier joins.
    """
    targets = [(label, (lambda n, h=h: rank_of(F.lit(h), n))) for label, h in percents]
    out = values_at_ranks(df, group_cols, value, targets, include)
    return out.select(*group_cols, F.col("_label").alias(label_col),
                      F.col("_v").cast("double").alias(value_col))


def values_at_ranks(df: DataFrame, group_cols: list[str], value: Column | str,
                    targets: list[tuple[str, "object"]],
                    include: Column | str | None = None) -> DataFrame:
    """The value at rank ``target(n)`` (1-based, ascending) per group and target label.

    Returns ``(*group_cols, _label, _v)``; ``_v`` keeps the value's type and
    is null where the group has no non-null values.
    """
    g = list(group_cols)
    val = F.col(value) if isinstance(value, str) else value
    inc = F.lit(True) if include is None else (F.col(include) if isinstance(include, str) else include)
    counted = (df.select(*g, val.alias("_v"), F.coalesce(inc, F.lit(False)).alias("_inc"))
               .groupBy(*g, "_v").agg(F.count_if("_inc").alias("_c"))
               .where(F.col("_c") > 0))
    # Stored with each row's block, so every branch below reads the same blocks and the source is read once.
    stored = materialize(counted.repartitionByRange(*g, "_v").withColumn("_part", F.spark_partition_id()), "ranks")
    groups = stored.select(*g).distinct()
    ranged = stored.where(F.col("_v").isNotNull())
    in_block = Window.partitionBy(*g, "_part").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_c").over(in_block))

    blocks = local.groupBy(*g, "_part").agg(F.sum("_c").alias("_bsum"))
    by_part = Window.partitionBy(*g).orderBy("_part")
    blocks = (blocks
              .withColumn("_end", F.sum("_bsum").over(
                  by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_n", F.sum("_bsum").over(Window.partitionBy(*g))))
    label_rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("_label"), fn(F.col("_n")).cast("long").alias("_r"))
        for label, fn in targets]))
    wanted = (blocks.select(*g, "_part", "_end", "_bsum", label_rows.alias("_t"))
              .select(*g, "_part", "_end", "_bsum", "_t._label", "_t._r")
              .where((F.col("_end") - F.col("_bsum") < F.col("_r")) & (F.col("_r") <= F.col("_end")))
              .select(*g, "_part", "_label",
                      (F.col("_r") - (F.col("_end") - F.col("_bsum"))).alias("_local")))
    found = (local.join(wanted, [*g, "_part"])
             .where((F.col("_cum") >= F.col("_local")) & (F.col("_cum") - F.col("_c") < F.col("_local")))
             .select(*g, "_label", "_v"))

    every = groups.select(*g, F.explode(F.array(*[F.lit(label) for label, _ in targets])).alias("_label"))
    return every.join(found, [*g, "_label"], "left").select(*g, "_label", "_v")

"""Exact global positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task. The helpers here give the same numbers with the work spread out:

* ``global_positions`` range-partitions on the full order key, numbers rows
  inside each partition, and adds the row count of all earlier partitions.
  Range bounds are sampled over the whole key, so heavily tied leading keys
  (for example many runs with accuracy 1.0) still split across partitions as
  long as the key is made total with a unique tie-breaker.
* ``hash_positions`` is for orders whose leading key is an md5 hex digest.
  Its first hex digits bucket the rows evenly. The rows before a bucket are
  summed up level by level, so no task sees more than 256 buckets of one parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import cut_lineage

_BUCKET_ROWS = 4096
_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order: list, name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column equal to row_number() over ``order``.

    ``order`` must be total (end with a unique column); it may contain sort
    expressions such as ``F.asc_nulls_last('x')``. The number of range
    partitions is bounded, so the offset table broadcast back is small by
    construction.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    oc = _cols(order)
    numbered = (df.repartitionByRange(n, *oc).sortWithinPartitions(*oc)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = cut_lineage(numbered)
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    # at most `n` rows: one per range partition
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_cnt")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(pid, _ROW_BITS)
    return (numbered.join(F.broadcast(offsets), pid == F.col("_pid"))
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_mid", "_pid", "_off"))


def _rows_before(counts: DataFrame, groups: list[str], digits: int) -> DataFrame:
    """``counts(groups, _bucket, _cnt)`` with ``_off``: the rows of all earlier buckets of the group.

    Buckets are summed up among those that share all but two digits, and their
    parents in the same way.
    """
    parent = F.substring("_bucket", 1, max(digits - 2, 0))
    family = Window.partitionBy(*groups, parent).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    within = counts.withColumn("_off", F.sum("_cnt").over(family) - F.col("_cnt"))
    if digits <= 2:
        return within
    parents = _rows_before(counts.groupBy(*groups, parent.alias("_bucket")).agg(F.sum("_cnt").alias("_cnt")), groups, digits - 2)
    above = parents.select(*groups, F.col("_bucket").alias("_parent"), F.col("_off").alias("_above"))
    return (within.withColumn("_parent", parent).join(above, [*groups, "_parent"])
            .withColumn("_off", F.col("_off") + F.col("_above")).drop("_parent", "_above"))


def hash_positions(df: DataFrame, hash_col: str, tie_cols: list[str], name: str = "position",
                   group_cols: list[str] | None = None, limit: Column | int | None = None) -> DataFrame:
    """1-based position within ``group_cols`` by (md5 hex ``hash_col``, ``tie_cols``).

    With ``limit`` only rows whose position is at most the limit are returned;
    whole buckets past the limit are dropped before any row is ranked.
    ``limit`` may be a column of the frame (a per-group limit).
    Rows are bucketed by as many leading hex digits as keep a bucket at about
    ``_BUCKET_ROWS`` rows, whatever the size of ``df``. They meet their bucket's
    offset where they are ranked, so the join costs no shuffle of its own.
    """
    g = list(group_cols or [])
    rows, digits = df.count(), 1
    while rows > _BUCKET_ROWS * 16 ** digits:
        digits += 1
    b = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, digits))
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    joined = b.join(_rows_before(counts, g, digits).drop("_cnt"), [*g, "_bucket"])
    if limit is not None:
        lim = F.lit(limit) if isinstance(limit, int) else limit
        joined = joined.filter(F.col("_off") < lim)
    within = Window.partitionBy(*g, "_bucket").orderBy(hash_col, *tie_cols)
    out = joined.withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
    if limit is not None:
        out = out.filter(F.col(name) <= lim)
    return out.drop("_bucket", "_off")

"""Running "last value" over ordered groups, safe for very large groups.

A plain window ``partitionBy(session).orderBy(seq)`` puts a whole session in one
task. Here each group is cut into chunks of the ordering column; the running
value is computed inside each chunk, the last value of every chunk is carried
across chunks with a window over one row per chunk, and the two are combined.
No task ever holds more than one chunk of one group. The chunk summary groups by
the same keys as the chunk window, so the large side is shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16


def carry_last(df: DataFrame, keys: list[str], order: str, value: str, out: str,
               inclusive: bool = True, chunk: int = CHUNK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before (``inclusive``) or
    strictly before each row, within ``keys``, by ``order`` (unique per group)."""
    d = df.withColumn("_sc_chunk", F.floor(F.col(order) / F.lit(chunk)))
    end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, "_sc_chunk").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, end))
    d = d.withColumn("_sc_local", F.last(value, ignorenulls=True).over(w))
    # One row per chunk: the chunk's last non-null value (null when it has none).
    last_in_chunk = F.max(F.when(F.col(value).isNotNull(),
                                 F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    chunks = d.groupBy(*keys, "_sc_chunk").agg(last_in_chunk.alias("_sc_last"))
    wc = (Window.partitionBy(*keys).orderBy("_sc_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(*keys, "_sc_chunk",
                           F.last(F.col("_sc_last")["v"], ignorenulls=True).over(wc)
                           .alias("_sc_prev"))
    d = d.join(chunks, [*keys, "_sc_chunk"], "left")
    return d.withColumn(out, F.coalesce(F.col("_sc_local"), F.col("_sc_prev"))).drop(
        "_sc_chunk", "_sc_local", "_sc_prev")


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                chunk: int = CHUNK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows at or before each row within
    ``keys`` by ``order``, computed per chunk and carried across chunks."""
    d = df.withColumn("_sc_chunk", F.floor(F.col(order) / F.lit(chunk)))
    w = (Window.partitionBy(*keys, "_sc_chunk").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_sc_local", F.sum(F.coalesce(F.col(value), F.lit(0))).over(w))
    chunks = d.groupBy(*keys, "_sc_chunk").agg(
        F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_sc_total"))
    wc = (Window.partitionBy(*keys).orderBy("_sc_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(*keys, "_sc_chunk",
                           F.coalesce(F.sum("_sc_total").over(wc), F.lit(0)).alias("_sc_prev"))
    d = d.join(chunks, [*keys, "_sc_chunk"], "left")
    return d.withColumn(out, F.col("_sc_local") + F.col("_sc_prev")).drop(
        "_sc_chunk", "_sc_local", "_sc_prev")

"""Numbering of rows across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.session import run_folder, workspace


def sequential_ids(df: DataFrame, order_cols: list[str], id_col: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Number rows 1.. in ``order_cols`` order as a BIGINT column ``id_col``.

    With ``within``, every value of these columns is numbered on its own.  NULLs come first.

    Rows are spread by ranges, sorted and written once below the shared checkpoint folder,
    each with its place in its file.  Ids and file sizes both come from what was written,
    so they agree whatever a rerun of the query behind ``df`` would return, and no task
    holds more than its own range, however many rows share a value of ``within``.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in [*within, *order_cols]]
    folder = run_folder(workspace(spark, "numbered"))
    # The upper bits of this number are the partition, the lower 33 the place in it.
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.schema(T.StructType([*df.schema, T.StructField("_place", T.LongType())])).parquet(folder)
    rows = rows.withColumn("_part", F.shiftright("_place", 33))

    # One row per partition, and per value of ``within`` that a partition holds.
    parts = rows.groupBy("_part", *within).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_part").alias("_p"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)],
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_w{i}"))
    return rows.join(parts, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(id_col))

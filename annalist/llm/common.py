"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.session import prepare_local, run_folder, workspace

#: The ASCII white space that separates words, inside a character class.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``{source_dir}/{name}.parquet`` of a corpus."""
    prepare_local(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later uses read the files instead of computing the rows again, and a lost
    executor costs only the tasks it was running.  Each call writes a new folder.
    """
    spark = df.sparkSession
    prepare_local(spark)
    folder = run_folder(workspace(spark, "corpus", name))
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def row_key(*columns: str) -> Column:
    """A 128-bit key of a row by the given columns, for joining results back; NULL differs from empty."""
    missing = [F.col(c).isNull() for c in columns]
    return F.concat(F.hex(F.xxhash64(*missing, *columns)), F.lit("-"), F.hex(F.xxhash64(F.lit("second"), *missing, *columns)))


def remainder(key: Column | str, folds: int) -> Column:
    """crc32 of the key's text modulo ``folds``, the fold of a row; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def hash_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (of each value of ``by``), chosen by a hash of ``key``.

    With ``by``, rows that repeat both ``by`` and ``key`` count, and come back, once.

    The same rows come back however the table is partitioned; a table (or value) with
    fewer rows is returned whole.  Values of ``by`` are meant to be a short code list.
    """
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if by is None:
        total = df.count()
        return df if total <= rows else df.filter(share < rows / total)
    totals = df.groupBy(by).agg(F.countDistinct(F.xxhash64(key)).alias("_rows_of_value"))
    # One row per code: broadcast, it filters the rows before anything of them is shuffled.
    return (df.join(F.broadcast(totals), by).filter(share < rows / F.col("_rows_of_value"))
            .drop("_rows_of_value").dropDuplicates([by, key]))

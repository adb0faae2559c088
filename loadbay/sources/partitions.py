"""Storage layout of fact tables: partitioned by year, with files clustered by day.

A job on a date range scans only the relevant year partitions, and Parquet statistics let it skip
files for other days. Daily partitions would require one file per day even for a small load.
"""

from __future__ import annotations

import re
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, spark_partition_id, year

from loadbay.schemas import PARTITION_DATE
from loadbay.sources.files import Files

YEAR_COLUMN = "anio"
TASKS_PER_DAY = 16


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Cluster rows by day before a write, after a join or filter has fragmented the partitions.

    Loads are usually skewed toward one day, so each day is salted across a few tasks up front.
    Adaptive query execution splits large days further and coalesces small days into one file.
    """
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), TASKS_PER_DAY))
    return salted_df.hint("rebalance", PARTITION_DATE, "_salt").drop("_salt")


def write_by_year(df: DataFrame, output_dir: str) -> list[str]:
    """Write a DataFrame to a new directory, partitioned by year, and return the partition paths."""
    df.withColumn(YEAR_COLUMN, year(PARTITION_DATE)).write.partitionBy(
        YEAR_COLUMN
    ).parquet(output_dir)
    return [
        f"{output_dir}/{name}"
        for name in Files(df.sparkSession, output_dir).subfolders(output_dir)
    ]


def may_contain_years(path: str, years: Container[int]) -> bool:
    """Return False only if the path is a year partition outside ``years``, or a file in one."""
    year_match = re.search(rf"/{YEAR_COLUMN}=(\d+)(/[^/]+)?$", path)
    return year_match is None or int(year_match[1]) in years

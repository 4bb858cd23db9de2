"""Spreading CPU-heavy row work over the cluster's cores."""

from pyspark.sql import DataFrame


def spread(df: DataFrame, key_cols, min_partitions: int = None) -> DataFrame:
    """Hash-partition ``df`` on ``key_cols`` when its scan yields too few tasks.

    Payload extraction and line validation cost CPU per row. A large input of
    many files already scans in many tasks, and then nothing changes (no
    shuffle). A small or unsplittable input (one file, one row group) scans
    in one task; it is then spread over ``min_partitions`` tasks (default:
    the cluster's parallelism). Hashing on a record key keeps the spread
    balanced, and a later aggregate on the same key reuses the partitioning.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *key_cols)

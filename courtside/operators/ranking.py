"""Global positions (1, 2, 3, ...) over a total order, computed in parallel.

A ``row_number()`` window without ``partitionBy`` moves every row into one
task. Leaderboards number every row of a season, so instead the rows are
range-partitioned on the full sort key (which is unique, so ranges stay
balanced even when many rows share the same points), each range's size is
counted, and each row's position is its range's starting offset plus its
rank inside the range. The only data that reaches the driver is one count
per range, bounded by the number of ranges chosen here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import work_root

_PID = "_range_id"


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  ranges: int | None = None) -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows by ``order``.

    ``order`` must be a total order (end it with the row's key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn(_PID, F.spark_partition_id())
    )
    work_root(spark)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy(_PID).count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["count"]
    if not offsets:
        return ranged.withColumn(name, F.lit(None).cast("bigint")).drop(_PID)
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _offset bigint")
    in_range = Window.partitionBy(_PID).orderBy(*order)
    return (
        ranged.join(F.broadcast(offset_df), _PID)
        .withColumn(name, (F.col("_offset") + F.row_number().over(in_range)).cast("bigint"))
        .drop(_PID, "_offset")
    )

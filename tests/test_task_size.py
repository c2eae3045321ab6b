"""The number of tasks follows the data, not the session's number of shuffle partitions."""

from pyspark.sql import functions as F

from stratus.sources import schemas
from stratus.sources.tables import read_table


def test_tasks_read_little_however_much_is_shuffled(spark, tmp_path):
    spark.createDataFrame([], schemas.TICK_STATE).write.parquet(f"{tmp_path}/tick_state.parquet")
    read_table(spark, str(tmp_path), "tick_state")
    # random numbers hardly compress: some 90 MB in all
    rows = spark.range(4_000_000).select("id", *(F.rand(i).alias(f"x{i}") for i in range(3))).repartition("id")
    sizes = rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), *(F.max(f"x{i}") for i in range(3))).collect()
    assert len(sizes) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["n"] for r in sizes) < 1_000_000

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stagewright.operators.batching import batch_rows, join_strings


@pytest.mark.parametrize(
    ("count", "size"), [(0, 3), (1, 3), (4, 3), (7, 1), (100, 3), (100, 1000)]
)
def test_batch_rows_preserves_rows_and_bounds_batch_size_and_count(spark, count, size):
    values = [n if n % 3 == 0 else -1 for n in range(count)]
    df = spark.range(count, numPartitions=8).select(
        expr("IF(id % 3 = 0, id, -1) AS value")
    )
    batches = [
        [row.value for row in batch.rows] for batch in batch_rows(df, size).collect()
    ]
    assert sorted(value for batch in batches for value in batch) == sorted(values)
    assert all(0 < len(batch) <= size for batch in batches)
    assert len(batches) <= 2 * math.ceil(count / size)


def test_batches_are_deterministic_after_shuffle_file_loss(spark):
    df = (
        spark.range(2000, numPartitions=8)
        .groupBy((col("id") % 700).alias("key"))
        .count()
    )
    batches_df = batch_rows(df, 3)
    expected = sorted(batches_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(batches_df.collect()) == expected


def test_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        batch_rows(spark.range(1), 0)


def test_join_strings_bounds_chunk_size_and_preserves_all_texts(frame):
    texts = [("hot", f"t{n % 7}") for n in range(20)] + [("cold", ""), (None, "x")]
    df = frame("key STRING, text STRING", *texts)
    chunks = join_strings(
        df, ["key"], "text", " | ", piece_rows=3, size=F.count("*")
    ).collect()
    assert all(chunk.size == len(chunk.text.split(" | ")) <= 3 for chunk in chunks)
    actual = [(chunk.key, text) for chunk in chunks for text in chunk.text.split(" | ")]
    assert sorted(actual, key=str) == sorted(texts, key=str)

"""The satellite stored bucketed by its hash key."""

from pyspark.sql import functions as F

from cdcvault.jobs import blocks


def test_one_bucket_per_key_and_no_shuffle(spark, small_tables):
    table = blocks.hash_distribute(spark, small_tables, clusters=8)
    files_per_key = (
        table.select("transactions_sk", F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c000", 1).alias("bucket"))
        .groupBy("transactions_sk")
        .agg(F.countDistinct("bucket").alias("buckets"))
    )
    assert files_per_key.where(F.col("buckets") != 1).count() == 0
    buckets = table.select(F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c000", 1).alias("b")).distinct()
    assert buckets.where(F.col("b") == "").count() == 0 and buckets.count() > 1
    per_key = table.groupBy("transactions_sk").agg(F.max("src_change_dtm"))
    plan = per_key._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan

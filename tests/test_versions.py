from annolytics.operators.versions import in_bounded_tasks, latest_by


def test_large_tables_are_merged_in_bounded_tasks(spark, tmp_out):
    # Made-up deliveries: two of each of 2000 posts, the later one with the greater number.
    spark.range(4000).selectExpr("id % 2000 as post", "id as arrived", "concat('v', id) as text").write.mode("overwrite").parquet(tmp_out)
    rows = spark.read.parquet(tmp_out)
    dealt = in_bounded_tasks(rows, "post", task_rows=100)
    assert dealt.rdd.getNumPartitions() == 40
    assert in_bounded_tasks(rows, "post", task_rows=4000) is rows
    merged = latest_by(dealt, "post", "arrived")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(tuple(r) for r in merged.collect()) == [(i, i + 2000, f"v{i + 2000}") for i in range(2000)]

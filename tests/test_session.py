from corvid.session import materialize, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    root = spark.sparkContext.getCheckpointDir()
    assert a != b and a.startswith(root.rstrip("/"))


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    written = materialize(df)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, df.collect()))
    plan = written._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_materialize_of_an_empty_result(spark):
    df = spark.range(10).where("id < 0").groupBy("id").count()
    written = materialize(df)
    assert written.count() == 0 and written.schema.simpleString() == df.schema.simpleString()


def test_latest_jobs_on_empty_snapshots(spark):
    from corvid.plans import snapshots as S
    empty = spark.createDataFrame([], S.SNAPSHOT_SCHEMA)
    assert S.latest_rows(empty).count() == 0
    assert S.latest_snapshot_totals(empty).count() == 0
    assert S.region_row_numbers(empty).count() == 0
    assert S.latest_per_region(empty).count() == 0


def test_exact_quantiles_spread_distinct_values_over_buckets(spark, monkeypatch):
    from pyspark.sql import functions as F

    from corvid.operators import quantiles
    # One value makes up 99 % of the rows.
    df = spark.range(100_000).select(F.when(F.col("id") < 99_000, 500).otherwise(F.col("id") - 99_000).alias("v"))
    written = []
    monkeypatch.setattr(quantiles, "materialize", lambda counted: written.append(materialize(counted)) or written[0])
    got = {r.probability: r.v for r in quantiles.exact_quantiles(df, "v", (0.001, 0.5, 0.999), buckets=20).collect()}
    assert got == {0.001: 99, 0.5: 500, 0.999: 899}
    limits = written[0].agg(F.percentile_approx("v", [i / 20 for i in range(1, 20)])).first()[0]
    assert len(set(limits)) == 19


def test_only_whole_json_objects_are_profiles(spark):
    from corvid.plans.profiles import people_over_age
    good = ['{"name":"A","age":30}', ' {"name":"B","age":"31","x":[1,{"name":"y"}]} ', '{"age":40}']
    bad = ['{"name":"F","age":30}]', '{"name":"F","age":30}]x', '{"name":"F","age":30},{"name":"G","age":30}', '{"name":"F","age":30',
           '{"name":"F","age":30}}', '[{"name":"F","age":30}]', '{"name":"F","age":30} x', '', '{"name":"F","age":30},']
    df = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, body string")
    assert [r.line_id for r in people_over_age(df).collect()] == [0, 1, 2]

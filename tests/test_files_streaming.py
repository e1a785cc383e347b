import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corvid import cli
from corvid.functions.maps import nested_map_upsert
from corvid.plans import activity, profiles
from corvid.streaming.log_extract import read_extracted, start_log_extract


def test_nested_map_upsert_only_existing_outer_keys(spark):
    df = spark.createDataFrame([({"123": {"10_June": 0}, "7": {"1_May": 2}},)],
                               "m map<string,map<string,int>>")
    got = df.select(nested_map_upsert(F.col("m"), ["123", "999"], "11_June", F.lit(1))).first()[0]
    assert got == {"123": {"10_June": 0, "11_June": 1}, "7": {"1_May": 2}}
    again = df.select(nested_map_upsert(F.col("m"), ["123"], "10_June", F.lit(5))).first()[0]
    assert again["123"] == {"10_June": 5}


def test_view_calendar_counts_views(spark, odd):
    views = spark.read.parquet(f"{odd}/chapter_views.parquet")
    cal = activity.view_calendar(views)
    total = cal.select(F.explode("calendar").alias("m", "days")).select(
        F.explode("days").alias("d", "n")).agg(F.sum("n")).first()[0]
    assert total == views.where(F.col("viewed_at").isNotNull()).count()
    model = {}
    for r in views.where(F.col("viewed_at").isNotNull()).collect():
        days = model.setdefault((r.user_id, r.chapter_id), {}).setdefault(
            r.viewed_at.strftime("%B"), {})
        days[str(r.viewed_at.day)] = days.get(str(r.viewed_at.day), 0) + 1
    assert {(r.user_id, r.chapter_id): r.calendar for r in cal.collect()} == model
    marked = activity.nested_map_upsert_job(spark, odd)
    assert marked.count() == cal.count()


def test_profiles_parsing(spark):
    # Made-up profile bodies for the test, including broken ones.
    bodies = ['{"name": "Ann", "age": 30}', ' {"name": "Bo", "age": "22.5"} ', '{"name": "Cy", "age": 21}',
              '{"name": "Di", "age": "old"}', '{"name": null, "age": 40}', '{"age": 50}',
              'not json', '', '{"name": "Ed", "age": 33', '{"name": "F\\u00e9", "age": 2.2e1}',
              '{"name": "Gus", "age": [40]}', '{"name": "Hal", "age": {"v": 40}}',
              '{"name": "Ivy", "age": "NaN"}', '{"name": "Jo", "age": true}']
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    got = {(r.line_id, r.name) for r in profiles.people_over_age(df, 21).collect()}
    assert got == {(0, "Ann"), (1, "Bo"), (4, None), (5, None), (9, "Fé")}


def test_json_lines_schema_is_inferred(spark, workdir):
    path = f"{workdir}/people.jsonl"
    with open(path, "w") as f:
        f.write('{"name": "Ann", "age": 30}\n{"name": "Bo", "tags": ["a"]}\nbroken\n')
    df = profiles.read_json_lines(spark, path)
    assert "age" in df.columns and "tags" in df.columns and "_corrupt_record" in df.columns
    assert dict(df.dtypes)["age"] == "bigint"


def test_stream_restarts_without_loss_or_repeats(spark, workdir):
    src, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    rows = [(i, "f", i, f"line {i} AUDIT-7Q" if i % 3 == 0 else f"line {i} audit-7q")
            for i in range(60)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string")
    for wave in range(3):
        df.where(F.col("line_id") % 3 == wave).write.mode("append").parquet(src)
        start_log_extract(spark, src, out, ckpt, available_now=True).awaitTermination()
    got = Counter(r.line for r in read_extracted(spark, out).collect())
    assert got == Counter(f"line {i} AUDIT-7Q" for i in range(0, 60, 3))
    start_log_extract(spark, src, out, ckpt, available_now=True).awaitTermination()
    assert Counter(r.line for r in read_extracted(spark, out).collect()) == got


def test_cli_encrypts_and_decrypts(spark, sf001, workdir, monkeypatch):
    monkeypatch.setenv("TEST_KEY", "0123456789abcdef")
    contacts = spark.read.parquet(f"{sf001}/contacts.parquet")
    contacts.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(f"{workdir}/in")
    assert cli.main(["csv-to-encrypted-orc", "--input", f"{workdir}/in", "--output", f"{workdir}/orc",
                     "--key-env", "TEST_KEY", "--stripe-size", "10"]) == 0
    assert cli.main(["orc-to-decrypted-csv", "--input", f"{workdir}/orc", "--output", f"{workdir}/csv",
                     "--key-env", "TEST_KEY"]) == 0
    from corvid.plans.contacts import contacts_header_csv
    back = contacts_header_csv(spark, f"{workdir}/csv")
    want = Counter((r.name, None if r.age is None else str(r.age), r.phone_number) for r in contacts.collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_cli_word_count_leaves_existing_output(spark, sf001, workdir):
    out = f"{workdir}/wc"
    cli.main(["word-count", "--input", sf001, "--output", out])
    before = sorted(os.listdir(out))
    cli.main(["word-count", "--input", sf001, "--output", out])
    assert sorted(os.listdir(out)) == before


def test_profile_schema_is_reported(spark, sf001, capsys):
    schema = profiles.infer_body_schema(spark.read.parquet(f"{sf001}/profile_json.parquet"))
    assert "name" in schema.fieldNames() and "age" in schema.fieldNames()
    cli.main(["profiles-over-age", "--input", sf001])
    assert "schema: struct<" in capsys.readouterr().out


def test_continuous_stream_picks_up_new_files(spark, workdir):
    src, out, ckpt = f"{workdir}/src2", f"{workdir}/out2", f"{workdir}/ckpt2"
    schema = "line_id long, source_file string, line_no int, line string"
    first = spark.createDataFrame([(1, "f", 1, "a AUDIT-7Q"), (2, "f", 2, "b")], schema)
    first.write.parquet(src)
    query = start_log_extract(spark, src, out, ckpt)
    try:
        query.processAllAvailable()
        spark.createDataFrame([(3, "g", 1, "c AUDIT-7Q")], schema).write.mode("append").parquet(src)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.line for r in read_extracted(spark, out).collect()) == ["a AUDIT-7Q", "c AUDIT-7Q"]


def test_profiles_must_be_one_json_object(spark):
    # Bodies that are damaged on purpose.
    bodies = ['{"name":"A","age":30}', "{'name':'S','age':30}", '{"name":"T","age":30} junk',
              '{"name":"U","age":30},{"name":"V","age":30}', "", "plain", '{"name":"W"', ' {"age":"40"} ']
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    assert [r.line_id for r in profiles.people_over_age(df).collect()] == [0, 7]


def test_extracted_lines_keep_a_final_carriage_return(spark, workdir):
    from corvid.streaming.log_extract import read_extracted
    line = "INFO: AUDIT-7Q\r"
    spark.createDataFrame([(line,)], "value string").write.text(f"{workdir}/out")
    assert [r.line for r in read_extracted(spark, f"{workdir}/out").collect()] == [line]

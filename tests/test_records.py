import pytest
from pyspark.sql import functions as F

from corvid.functions.conversions import compact_time_to_epoch, decode_cell_id, decode_cell_id_strict
from corvid.plans import records
from tests.sql_check import assert_same


def _col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_cell_ids_match_the_classic_converter(spark):
    values = ["123456789", "987654321", "112233445566", "0", "abc", "-1", None, "", "   ",
              " 12a", "+7", "9999999999999999999999999", "-9999999999999999999999999", "00123"]
    got = [r[0] for r in _col(spark, values).select(decode_cell_id(F.col("v"))).collect()]
    assert got == ["482253-21", "3858024-177", "1712546-120", "0-0", "0-0", "16777215-255", "", "",
                   "", "0-12", "0-0", "16777215-255", "16777215-255", "0-123"]


def test_strict_cell_ids(spark):
    values = ["123456789", "0", "00123", "4294967295", "4294967296", " 1", "-1", "+1", "", None, "1a"]
    got = [r[0] for r in _col(spark, values).select(decode_cell_id_strict(F.col("v"))).collect()]
    assert got == ["482253-21", "0-0", "0-123", "16777215-255", None, None, None, None, None, None, None]


def test_compact_times(spark):
    values = ["20240716230808", None, "", "junk", "20240230000000", "20240716230808xyz",
              "20240716240000", "2024-07-16 23:08:08", "2024071623080"]
    got = [r[0] for r in _col(spark, values).select(compact_time_to_epoch(F.col("v"))).collect()]
    assert got == [1721151488] + [None] * 8


def test_compact_times_ignore_session_zone(spark):
    df = _col(spark, ["20240716230808"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(compact_time_to_epoch(F.col("v"))).first()[0] == 1721151488
        assert df.select(compact_time_to_epoch(F.col("v"), "UTC")).first()[0] == 1721151488 + 19800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


CASES = {
    "cell_id_conversion": (records.cell_id_conversion_job, records.CELL_ID_CONVERSION_SQL),
    "cell_id_conversion_strict": (records.cell_id_conversion_strict_job, records.CELL_ID_CONVERSION_STRICT_SQL),
    "compact_time_to_epoch": (records.compact_time_to_epoch_job, records.COMPACT_TIME_TO_EPOCH_SQL),
    "cell_record_normalize": (records.cell_record_normalize_job, records.CELL_RECORD_NORMALIZE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_normalize_writes_and_replaces(spark, sf001, workdir):
    out = f"{workdir}/normalized"
    first = records.cell_record_normalize_job(spark, sf001, output=out).count()
    again = records.cell_record_normalize_job(spark, sf001, output=out).count()
    assert first == again == spark.read.parquet(f"{sf001}/cell_records.parquet").count()

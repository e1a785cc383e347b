import pytest
from pyspark.sql import functions as F

from corvid.functions.crypto import decrypt_column, encrypt_column, register_decrypt_function
from corvid.plans import contacts as C
from corvid.plans import relational as R
from tests.sql_check import assert_same

KEY = "0123456789abcdef"


def _phones(spark, values):
    return spark.createDataFrame([(v,) for v in values], "phone_number string")


def test_encryption_vectors(spark):
    df = _phones(spark, ["5550100123", "", None, "y" * 48])
    got = [r[0] for r in df.select(encrypt_column(F.col("phone_number"), KEY)).collect()]
    assert got[:3] == ["TgFb5NPlU7bOiYnUrBKlxA==", "N3Ii4GGpJMWRzZwn6hY+1A==", None]
    assert len(got[3]) == 88 and "\n" not in got[3] and "\r" not in got[3]


def test_round_trip_and_equal_ciphertexts(spark):
    # Phone numbers below are made up for the test.
    values = ["555-0100 ext. 7", " 555 0101 ", "", None, "n/a", "5550100123", "5550100123", "é" * 40]
    enc = C.phone_encrypt(_phones(spark, values), KEY)
    rows = enc.collect()
    assert rows[5].phone_encrypted == rows[6].phone_encrypted
    back = [r.phone_number for r in C.phone_decrypt(enc, KEY).collect()]
    assert back == values


@pytest.mark.parametrize("bad", ["@@@", "TgFb5NPlU7bOiYnUrBKlxA", "abc=", ""])
def test_malformed_cipher_text_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "c string")
    with pytest.raises(Exception):
        df.select(decrypt_column(F.col("c"), KEY)).collect()


def test_wrong_key_fails(spark):
    df = spark.createDataFrame([("TgFb5NPlU7bOiYnUrBKlxA==",)], "c string")
    with pytest.raises(Exception):
        df.select(decrypt_column(F.col("c"), "fedcba9876543210")).collect()


def test_registered_function(spark):
    name = register_decrypt_function(spark)
    got = spark.sql(f"SELECT {name}('TgFb5NPlU7bOiYnUrBKlxA==', '{KEY}') AS p, {name}(NULL, '{KEY}') AS q").first()
    assert (got.p, got.q) == ("5550100123", None)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {name}('TgFb5NPlU7bOiYnUrBKlxA==', 'fedcba9876543210')").collect()


def test_derivations(spark):
    df = spark.createDataFrame([(None, a, None) for a in [1, 2, 3, 4, 5, -2, -1, None, 46341]],
                               "name string, age int, phone_number string")
    assert [r.square for r in C.age_squares(df).collect()] == [1, 4, 9, 16, 25, 4, 1, None, 46341 ** 2]
    assert [r.age for r in C.even_ages(df).collect()] == [2, 4, -2]
    pairs = [tuple(r.pair) for r in C.ages_with_roots(df).collect()]
    assert pairs[2] == (3, 3 ** 0.5) and len(pairs) == 8 and pairs[6][1] != pairs[6][1]


def test_partition_sums_fixture(spark):
    df = spark.range(1, 6, 1, 2).withColumnRenamed("id", "age")
    got = sorted(r.subtotal for r in C.age_partition_sums(df).collect())
    assert got == [3, 12]


def test_callback_sees_every_row(spark, sf001):
    df = spark.read.parquet(f"{sf001}/contacts.parquet")
    acc = spark.sparkContext.accumulator(0)

    def count(row):
        acc.add(1)

    handed = C.hand_rows_to(df, count).agg(F.sum("rows")).first()[0]
    assert handed == df.count() == acc.value


def test_join_fixtures(spark):
    visits = spark.createDataFrame([(4, 18), (6, 4), (10, 9)], "user_id long, visits long")
    users = spark.createDataFrame([(i, f"user{i}") for i in range(1, 7)], "user_id long, name string")
    from corvid.operators.joins import keyed_join
    sizes = {how: keyed_join(visits, users, "user_id", how).count()
             for how in ("inner", "left", "right", "full")}
    assert sizes == {"inner": 2, "left": 3, "right": 6, "full": 7}
    nulls_l = spark.createDataFrame([(None, 1)], "user_id long, visits long")
    nulls_r = spark.createDataFrame([(None, "x")], "user_id long, name string")
    assert keyed_join(nulls_l, nulls_r, "user_id", "inner").count() == 0
    assert keyed_join(nulls_l, nulls_r, "user_id", "inner", null_safe=True).count() == 1


CASES = {
    "contact_string_profile": (C.contact_string_profile_job, C.CONTACT_STRING_PROFILE_SQL),
    "integer_squares": (C.integer_squares_job, C.INTEGER_SQUARES_SQL),
    "even_values": (C.even_values_job, C.EVEN_VALUES_SQL),
    "value_with_root": (C.value_with_root_job, C.VALUE_WITH_ROOT_SQL),
    "visits_join_inner": (R.visits_join_inner_job, R.VISITS_JOIN_INNER_SQL),
    "visits_join_left": (R.visits_join_left_job, R.VISITS_JOIN_LEFT_SQL),
    "visits_join_right": (R.visits_join_right_job, R.VISITS_JOIN_RIGHT_SQL),
    "visits_join_full": (R.visits_join_full_job, R.VISITS_JOIN_FULL_SQL),
    "value_summary": (R.value_summary_job, R.VALUE_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_value_summary_fixture(spark):
    df = spark.createDataFrame([(v,) for v in [35.3, 12.345, 9.3, 3.8, 6.23, 11.7, None]], "value double")
    from corvid.operators.aggregates import numeric_summary
    r = numeric_summary(df, "value").first()
    assert r.n == 6 and abs(r.total - 78.675) < 1e-9 and r.min == 3.8 and r.max == 35.3
    assert abs(r.mean - 13.1125) < 1e-9
    e = numeric_summary(df.where("value is null"), "value").first()
    assert (e.n, e.total, e.min, e.max, e.mean) == (0, None, None, None, None)


def test_wrong_key_is_caught_even_when_padding_passes(spark):
    values = spark.range(20000).select(F.format_string("555%07d", "id").alias("phone_number"))
    enc = C.phone_encrypt(values, KEY).select("phone_encrypted")
    wrong = "fedcba9876543210"
    lucky = enc.where(F.try_aes_decrypt(F.unbase64("phone_encrypted"), F.lit(wrong), F.lit("ECB"),
                                        F.lit("PKCS")).isNotNull())
    assert lucky.count() > 0
    with pytest.raises(Exception):
        C.phone_decrypt(lucky, wrong).collect()
    name = register_decrypt_function(spark)
    with pytest.raises(Exception):
        lucky.select(F.call_function(name, F.col("phone_encrypted"), F.lit(wrong))).collect()


def test_repeated_keys_sum_and_join(spark):
    from corvid.operators.joins import keyed_join
    left = spark.createDataFrame([(1, "A"), (2, "B"), (1, "C"), (3, "D")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (2, 20), (1, 30), (3, 40)], "k int, w int")
    sums = {r.k: r.s for r in right.groupBy("k").agg(F.sum("w").alias("s")).collect()}
    assert sums == {1: 40, 2: 20, 3: 40}
    joined = keyed_join(left, right, "k", "inner").collect()
    assert len(joined) == 6 and sum(1 for r in joined if r.k == 1) == 4


def test_gcm_round_trip_of_any_length(spark):
    df = _phones(spark, ["", "1", "555-0100", "x" * 100, None])
    enc = df.select("phone_number", encrypt_column(F.col("phone_number"), KEY, "GCM").alias("c"))
    got = enc.select("phone_number", decrypt_column(F.col("c"), KEY, "GCM").alias("p")).collect()
    assert all(r.phone_number == r.p for r in got)


# Names with every kind of line break, made up for the test.
BROKEN_NAMES = [("a\nb", 1, "555-0100"), ("c\rd", None, None), ("e\r\nf", 3, ""), (None, 4, " 555 ")]

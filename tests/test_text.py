import pytest
from pyspark.sql import functions as F

from corvid.functions import text as T
from corvid.plans import text
from tests.sql_check import assert_same


def _lines(spark, values, col="line"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_space_tokens_follow_jvm_split(spark):
    df = _lines(spark, ["a b  ", " a  b", "", "   ", None, "x\ty \r"])
    got = [r[0] for r in df.select(T.space_tokens(F.col("line"))).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], None, ["x\ty", "\r"]]


def test_jvm_trim_strips_control_characters(spark):
    df = _lines(spark, ["\t a b\r\n", "\x01x\x1f", " ", "é "])
    assert [r[0] for r in df.select(T.jvm_trim(F.col("line"))).collect()] == ["a b", "x", "", "é"]


def test_log_fields(spark):
    df = _lines(spark, ["WARN: Tuesday 4 September 0405", "WARN:", "WARN::x", "trace", "",
                        " WARN :a:b", ":", "ERROR:x:"])
    got = [tuple(r) for r in df.select(T.log_level(F.col("line")), T.log_date(F.col("line"))).collect()]
    assert got == [("WARN", " Tuesday 4 September 0405"), ("WARN", None), ("WARN", ""),
                   ("trace", None), ("", None), (" WARN ", "a"), ("", None), ("ERROR", "x")]


def test_word_count_fixture(spark):
    df = _lines(spark, ["The cat and the cat,", "", " cat  for ", "  "])
    got = {tuple(r) for r in text.word_count(df).collect()}
    assert got == {("", 3), ("The", 1), ("cat", 2), ("cat,", 1)}
    m = text.corpus_metrics(df).first()
    assert (m.lines, m.blank_lines, m.distinct_words) == (4, 1, 4)


def test_word_count_is_sorted_by_code_point(spark):
    df = _lines(spark, ["b a B é Z _"])
    assert [r.word for r in text.word_count(df).collect()] == ["B", "Z", "_", "a", "b", "é"]


def test_keyword_fixture(spark):
    df = _lines(spark, ["00:01 --> 00:02", "Don't stop the Stream, stream!"])
    stop = spark.createDataFrame([("the",), ("the",), ("The",)], "word string")
    got = [tuple(r) for r in text.keyword_ranking(df, stop).collect()]
    assert got == [("stream", 2), ("dont", 1), ("stop", 1)]


def test_non_numeric_tokens_keep_positions(spark):
    df = spark.createDataFrame([(1, "WARN: 4 September 0405 4th -5 12:30 0405\r")], "line_id long, line string")
    got = [(r.position, r.token) for r in text.non_numeric_tokens(df).collect()]
    assert got == [(0, "WARN:"), (2, "September"), (4, "4th"), (5, "-5"), (6, "12:30"), (7, "0405\r")]


def test_first_token_and_contains(spark):
    df = spark.createDataFrame([(1, "This is Spark"), (2, " Spark first"), (3, "spark"), (4, "Sparky")],
                               "line_id long, line string")
    got = [(r.line_id, r.first_token) for r in text.lines_containing(df, "Spark").collect()]
    assert sorted(got) == [(1, "This"), (2, ""), (4, "Sparky")]


def test_string_profile(spark):
    df = _lines(spark, ["  ab", "", None, "straße"], col="name")
    got = [r[0] for r in df.select(T.string_profile(F.col("name"), "P, ")).collect()]
    assert got == ["P, AB, 4,  , ba  ", "P, , 0, , ", None, "P, STRASSE, 6, s, eßarts"]


CASES = {
    "word_count": (text.word_count_job, text.WORD_COUNT_SQL),
    "corpus_metrics": (text.corpus_metrics_job, text.CORPUS_METRICS_SQL),
    "keyword_ranking": (text.keyword_ranking_job, text.KEYWORD_RANKING_SQL),
    "token_split": (text.token_split_job, text.TOKEN_SPLIT_SQL),
    "non_numeric_tokens": (text.non_numeric_tokens_job, text.NON_NUMERIC_TOKENS_SQL),
    "lines_containing_word": (text.lines_containing_word_job, text.LINES_CONTAINING_WORD_SQL),
    "normalized_text": (text.normalized_text_job, text.NORMALIZED_TEXT_SQL),
    "first_lines": (text.first_lines_job, text.FIRST_LINES_SQL),
    "text_union_all": (text.text_union_all_job, text.TEXT_UNION_ALL_SQL),
    "tweets_by_country": (text.tweets_by_country_job, text.TWEETS_BY_COUNTRY_SQL),
    "tweet_location_starts_with": (text.tweet_location_starts_with_job, text.TWEET_LOCATION_STARTS_WITH_SQL),
    "tweet_first_words": (text.tweet_first_words_job, text.TWEET_FIRST_WORDS_SQL),
    "tweet_words": (text.tweet_words_job, text.TWEET_WORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ordered=name in ("word_count", "first_lines"))


def test_word_count_report_matches_metrics(spark, sf001, workdir):
    metrics = text.word_count_report_job(spark, sf001, f"{workdir}/wc")
    m = text.corpus_metrics_job(spark, sf001).first()
    assert (metrics["lines"], metrics["blank_lines"], metrics["distinct_words"]) == (
        m.lines, m.blank_lines, m.distinct_words)


def test_word_count_report_when_output_exists(spark, sf001, workdir):
    out = f"{workdir}/wc"
    first = text.word_count_report_job(spark, sf001, out)
    again = text.word_count_report_job(spark, sf001, out)
    assert first == again


def test_keyword_ranking_with_a_stop_word_file(spark, sf001, workdir):
    path = f"{workdir}/stop.txt"
    words = [r.word for r in spark.read.parquet(f"{sf001}/stop_words.parquet").collect()]
    with open(path, "w") as f:
        f.write("\n".join(words) + "\n")
    from_file = text.keyword_ranking_job(spark, sf001, stop_words_path=path).collect()
    assert from_file == text.keyword_ranking_job(spark, sf001).collect()
    from corvid import cli
    assert cli.main(["keyword-ranking", "--input", sf001, "--stop-words", path]) == 0

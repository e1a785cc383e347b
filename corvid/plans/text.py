"""Text jobs over line tables: word counts, keywords, token splits and tweet fields.

Lines are tokenised with native expressions and exploded inside the scan stage;
counting uses hash aggregation with partial aggregation before the shuffle, so
a very frequent token costs one partial row per task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.text import (
    ascii_words_text,
    first_token,
    is_all_digits,
    jvm_trim,
    space_tokens,
)
from corvid.tables import read_table

# Tokens the word count leaves out, matched exactly and case-sensitively.
WORD_COUNT_STOP_WORDS = ("the", "of", "and", "for")


def _count(col: str = "count") -> F.Column:
    return F.count(F.lit(1)).alias(col)


def word_count(lines: DataFrame, line_col: str = "line",
               stop_words: tuple[str, ...] = WORD_COUNT_STOP_WORDS) -> DataFrame:
    """Occurrences of each token of the trimmed lines, stop words removed, sorted by token."""
    tokens = lines.select(F.explode(space_tokens(jvm_trim(F.col(line_col)))).alias("word"))
    return (
        tokens.where(~F.col("word").isin(*stop_words))
        .groupBy("word").agg(_count())
        .orderBy("word")
    )


def observed_word_count(lines: DataFrame, line_col: str = "line",
                        stop_words: tuple[str, ...] = WORD_COUNT_STOP_WORDS):
    """``word_count`` plus an Observation of input lines and blank lines.

    The metrics are gathered while the counts are computed (no extra pass) and
    can be read with ``observation.get`` once an action on the counts has run.
    The observation sits on the lines, below the aggregation, so the sort's
    sampling pass cannot count them twice.
    """
    from pyspark.sql import Observation
    observation = Observation("corpus")
    observed = lines.observe(observation, F.count(F.lit(1)).alias("lines"),
                             F.count_if(F.col(line_col) == "").alias("blank_lines"))
    return word_count(observed, line_col, stop_words), observation


def corpus_metrics(lines: DataFrame, line_col: str = "line",
                   stop_words: tuple[str, ...] = WORD_COUNT_STOP_WORDS) -> DataFrame:
    """Lines, blank lines (empty before trimming) and distinct counted tokens, in one pass.

    Each line is exploded into a leading NULL marker (position 0) and its
    tokens, so a single aggregate reads the text once: markers count lines and
    blank lines, the other positions feed the distinct-token count.
    """
    line = F.col(line_col)
    items = lines.select(
        line.alias("__line"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")),
                              space_tokens(jvm_trim(line)))).alias("__pos", "__tok"))
    is_line = F.col("__pos") == 0
    counted = (~is_line) & ~F.col("__tok").isin(*stop_words)
    return items.agg(
        F.count_if(is_line).alias("lines"),
        F.count_if(is_line & (F.col("__line") == "")).alias("blank_lines"),
        F.count_distinct(F.when(counted, F.col("__tok"))).alias("distinct_words"),
    )


def keyword_ranking(lines: DataFrame, stop_words: DataFrame, k: int = 10,
                    line_col: str = "line", word_col: str = "word") -> DataFrame:
    """The ``k`` most frequent normalised words not on the stop list, ties by word.

    Words are counted before the stop list is applied, so the join meets one row
    per distinct word, however frequent a word is.
    """
    words = (
        lines.select(F.explode(space_tokens(ascii_words_text(F.col(line_col)))).alias("word"))
        .where(F.col("word") != "")
    )
    return (
        words.groupBy("word").agg(_count())
        .join(stop_words.select(F.col(word_col).alias("word")), "word", "left_anti")
        .orderBy(F.desc("count"), F.asc("word"))
        .limit(k)
    )


def topic_words(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each ``source_file`` from the others, ties by word.

    Words are those of ``keyword_ranking``. A word's score is its count in the file times
    ``ln((1 + N) / (1 + files)) + 1``, rounded to six decimals, where ``files`` of all ``N`` files hold the word.
    """
    words = lines.select("source_file", F.explode(space_tokens(ascii_words_text(F.col("line")))).alias("word"))
    counts = (words.where("word <> ''").groupBy("source_file", "word").agg(_count())
              .join(stop_words.select("word"), "word", "left_anti"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.select(F.count_distinct("source_file")).scalar()
    weight = F.log((1 + total) / (1 + F.col("files"))) + 1
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * weight, 6))
    order = Window.partitionBy("source_file").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("source_file", "rank", "word", "count", "files", "score"))


def positioned_tokens(df: DataFrame, id_col: str, text_col: str,
                      token_name: str = "token") -> DataFrame:
    """One row per space-separated token with its 0-based position in the text."""
    return df.select(
        id_col, F.posexplode(space_tokens(F.col(text_col))).alias("position", token_name)
    )


def non_numeric_tokens(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """Tokens that are not made only of ASCII digits, with their position before dropping."""
    return positioned_tokens(lines, id_col, text_col).where(~is_all_digits(F.col("token")))


def lines_containing(lines: DataFrame, word: str, id_col: str = "line_id",
                     text_col: str = "line") -> DataFrame:
    """Lines holding ``word`` as a case-sensitive substring, with each line's first token."""
    line = F.col(text_col)
    return lines.where(line.contains(word)).select(
        id_col, text_col, first_token(line).alias("first_token"))


def normalized_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """Each line's lower-case ASCII-letters-and-space form, keyed by ``id_col``."""
    return lines.select(id_col, ascii_words_text(F.col(text_col)).alias("normalized"))


def first_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (source file, then line number).

    Planned as a top-k (TakeOrderedAndProject): each task keeps ``n`` rows, so no
    global sort of the corpus happens.
    """
    return (
        lines.orderBy("source_file", "line_no", "line_id")
        .limit(n)
        .select("line_id", "source_file", "line_no", "line")
    )


def text_union_all(tweets: DataFrame, corpus: DataFrame) -> DataFrame:
    """Tweet texts and corpus lines as one ``(source, text)`` table; every row kept."""
    return tweets.select(F.lit("tweets").alias("source"), F.col("text")).unionByName(
        corpus.select(F.lit("corpus").alias("source"), F.col("line").alias("text")))


def tweets_by_country(spark: SparkSession, tweets: DataFrame, country: str) -> DataFrame:
    """Tweets of one country, selected with a SQL predicate and a bound parameter."""
    return spark.sql("SELECT * FROM {tweets} WHERE country = :country",
                     args={"country": country}, tweets=tweets)


def location_starts_with(tweets: DataFrame, prefix: str) -> DataFrame:
    """A case-sensitive prefix flag per tweet; NULL location gives NULL."""
    return tweets.select("tweet_id", F.col("location").startswith(prefix).alias("starts_with"))


def tweet_first_words(tweets: DataFrame) -> DataFrame:
    """The text before the first space of every tweet."""
    return tweets.select("tweet_id", first_token(F.col("text")).alias("first_word"))


def tweet_words(tweets: DataFrame) -> DataFrame:
    """Every space-separated word of every tweet with its position."""
    return positioned_tokens(tweets, "tweet_id", "text", token_name="word")


# ---------------------------------------------------------------- table-folder jobs


def _corpus(spark: SparkSession, root: str, corpus: str | None = None) -> DataFrame:
    df = read_table(spark, root, "corpus_lines")
    return df.where(F.col("corpus") == corpus) if corpus else df


def word_count_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Word count of the book lines; with ``output``, also save ``(word,count)`` lines there
    unless that folder already exists."""
    counts = word_count(_corpus(spark, root, "book"))
    if output:
        from corvid.sources.files import write_pair_lines_if_absent
        write_pair_lines_if_absent(counts, "word", "count", output)
    return counts


def word_count_report_job(spark: SparkSession, root: str, output: str) -> dict:
    """Write the word count (unless ``output`` exists) and return its side metrics:
    input lines, blank lines and the number of distinct counted words."""
    from corvid.sources.files import write_pair_lines_if_absent
    counts, observation = observed_word_count(_corpus(spark, root, "book"))
    counts = counts.cache()
    write_pair_lines_if_absent(counts, "word", "count", output)
    distinct_words = counts.count()
    metrics = dict(observation.get)
    counts.unpersist()
    metrics["distinct_words"] = distinct_words
    return metrics


def corpus_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines and distinct counted words of the book lines."""
    return corpus_metrics(_corpus(spark, root, "book"))


def keyword_ranking_job(spark: SparkSession, root: str, k: int = 10,
                        stop_words_path: str | None = None) -> DataFrame:
    """The ``k`` most frequent normalised subtitle words off the stop list.

    The stop list is the folder's ``stop_words`` table, or a text file with one
    word per line at ``stop_words_path``.
    """
    stop = (spark.read.text(stop_words_path).select(F.col("value").alias("word"))
            if stop_words_path else read_table(spark, root, "stop_words"))
    return keyword_ranking(_corpus(spark, root, "subtitles"), stop, k=k)


def token_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Space tokens of every book line with their positions."""
    return positioned_tokens(_corpus(spark, root, "book"), "line_id", "line")


def non_numeric_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Space tokens of the log lines that are not all digits."""
    return non_numeric_tokens(read_table(spark, root, "log_lines"))


def lines_containing_word_job(spark: SparkSession, root: str, word: str = "shall") -> DataFrame:
    """Book lines holding ``word``, with their first tokens."""
    return lines_containing(_corpus(spark, root, "book"), word)


def normalized_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised subtitle lines."""
    return normalized_lines(_corpus(spark, root, "subtitles"))


def first_lines_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` corpus lines in file order."""
    return first_lines(_corpus(spark, root), n)


def text_union_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Tweet texts and corpus lines as one text table."""
    return text_union_all(read_table(spark, root, "tweets"), _corpus(spark, root))


def tweets_by_country_job(spark: SparkSession, root: str, country: str = "Veloria") -> DataFrame:
    """Tweets of one country."""
    return tweets_by_country(spark, read_table(spark, root, "tweets"), country)


def tweet_location_starts_with_job(spark: SparkSession, root: str, prefix: str = "N") -> DataFrame:
    """A location-prefix flag for every tweet."""
    return location_starts_with(read_table(spark, root, "tweets"), prefix)


def tweet_first_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The first word of every tweet."""
    return tweet_first_words(read_table(spark, root, "tweets"))


def tweet_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every tweet with its position."""
    return tweet_words(read_table(spark, root, "tweets"))


def subtitle_topic_words_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most telling words of each subtitle file."""
    subtitles = read_table(spark, root, "corpus_lines").where(F.col("corpus") == "subtitles")
    return topic_words(subtitles, read_table(spark, root, "stop_words"), k)


# ---------------------------------------------------------------- SQL statements of the results
# Space splitting in SQL: '' -> [''], only spaces -> [], otherwise split the right-trimmed text.

def _split_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, ' '), ' ') END")


_TRIM_SQL = "regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_NORMALIZE_SQL = ("lower(regexp_replace(regexp_replace(line, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g'), "
                  "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))")

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_split_sql(_TRIM_SQL)}) AS word FROM corpus_lines WHERE corpus = 'book')
SELECT word, count(*) AS count FROM t
WHERE word NOT IN ('the', 'of', 'and', 'for')
GROUP BY word ORDER BY word
"""

CORPUS_METRICS_SQL = f"""
WITH b AS (SELECT line FROM corpus_lines WHERE corpus = 'book'),
t AS (SELECT unnest({_split_sql(_TRIM_SQL)}) AS word FROM b)
SELECT (SELECT count(*) FROM b) AS lines,
       (SELECT count(*) FROM b WHERE line = '') AS blank_lines,
       (SELECT count(DISTINCT word) FROM t WHERE word NOT IN ('the', 'of', 'and', 'for')) AS distinct_words
"""

KEYWORD_RANKING_SQL = f"""
WITH n AS (SELECT {_NORMALIZE_SQL} AS line FROM corpus_lines WHERE corpus = 'subtitles'),
t AS (SELECT unnest({_split_sql('line')}) AS word FROM n)
SELECT word, count(*) AS count FROM t
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""


def _positions_sql(table: str, id_col: str, text_col: str, token: str, where: str = "") -> str:
    return f"""
WITH s AS (SELECT {id_col}, {_split_sql(text_col)} AS arr FROM {table} {where})
SELECT {id_col}, CAST(unnest(generate_series(0, len(arr) - 1)) AS INTEGER) AS position,
       unnest(arr) AS {token}
FROM s WHERE len(arr) > 0
"""


TOKEN_SPLIT_SQL = _positions_sql("corpus_lines", "line_id", "line", "token", "WHERE corpus = 'book'")

NON_NUMERIC_TOKENS_SQL = ("SELECT * FROM (" + _positions_sql("log_lines", "line_id", "line", "token")
                          + ") WHERE NOT regexp_full_match(token, '[0-9]+')")

TWEET_WORDS_SQL = _positions_sql("tweets", "tweet_id", "text", "word", "WHERE text IS NOT NULL")

LINES_CONTAINING_WORD_SQL = """
SELECT line_id, line, split_part(line, ' ', 1) AS first_token
FROM corpus_lines WHERE corpus = 'book' AND contains(line, 'shall')
"""

NORMALIZED_TEXT_SQL = f"""
SELECT line_id, {_NORMALIZE_SQL} AS normalized FROM corpus_lines WHERE corpus = 'subtitles'
"""

FIRST_LINES_SQL = """
SELECT line_id, source_file, line_no, line FROM corpus_lines
ORDER BY source_file, line_no, line_id LIMIT 10
"""

TEXT_UNION_ALL_SQL = """
SELECT 'tweets' AS source, text FROM tweets
UNION ALL SELECT 'corpus' AS source, line AS text FROM corpus_lines
"""

TWEETS_BY_COUNTRY_SQL = "SELECT * FROM tweets WHERE country = 'Veloria'"

TWEET_LOCATION_STARTS_WITH_SQL = """
SELECT tweet_id, starts_with(location, 'N') AS starts_with FROM tweets
"""

TWEET_FIRST_WORDS_SQL = "SELECT tweet_id, split_part(text, ' ', 1) AS first_word FROM tweets"

SUBTITLE_TOPIC_WORDS_SQL = f"""
WITH n AS (SELECT source_file, {_NORMALIZE_SQL} AS line FROM corpus_lines WHERE corpus = 'subtitles'),
t AS (SELECT source_file, unnest({_split_sql('line')}) AS word FROM n),
c AS (SELECT source_file, word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT source_file) FROM n) AS total FROM c),
r AS (SELECT *, round(count * (ln((1 + total) / (1 + files)) + 1), 6) AS score FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS rank FROM r)
SELECT source_file, rank, word, count, files, score FROM k WHERE rank <= 10
"""

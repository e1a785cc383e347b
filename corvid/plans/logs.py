"""Log jobs: levels and date fields of application log lines.

A line's level is the text before its first colon and its date the text up to
the next colon (see ``corvid.functions.text.log_level`` and ``log_date``). One
level holds about half of all lines, so every count below relies on partial
aggregation before the shuffle; no job gathers a level's lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import log_date, log_level
from corvid.operators.aggregates import salted_count, with_group_count
from corvid.operators.ordered import latest_above
from corvid.tables import read_table

# Marker the extraction job looks for by default (case-sensitive).
DEFAULT_MARKER = "AUDIT-7Q"


def level_dates(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line's level and date fields, keyed by ``line_id``."""
    return lines.select("line_id", log_level(F.col(line_col)).alias("level"),
                        log_date(F.col(line_col)).alias("date"))


def level_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per level."""
    return (lines.select(log_level(F.col(line_col)).alias("level"))
            .groupBy("level").agg(F.count(F.lit(1)).alias("count")))


def level_salted_counts(lines: DataFrame, line_col: str = "line", salts: int = 11) -> DataFrame:
    """Lines per level, spread over ``salts`` sub-keys per level and recombined."""
    return salted_count(lines.select("line_id", log_level(F.col(line_col)).alias("level")),
                        "level", F.col("line_id"), salts)


def level_date_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per (level, date) pair; a NULL date is a value of its own."""
    return level_dates(lines, line_col).groupBy("level", "date").agg(
        F.count(F.lit(1)).alias("count"))


def level_group_sizes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per level, plus the number of levels on every row."""
    sizes = (level_dates(lines, line_col).groupBy("level")
             .agg(F.count(F.lit(1)).alias("size")))
    return with_group_count(sizes, "size", "groups")


def lines_with_marker(lines: DataFrame, marker: str = DEFAULT_MARKER,
                      line_col: str = "line") -> DataFrame:
    """Lines holding ``marker`` as a case-sensitive substring."""
    return lines.where(F.col(line_col).contains(marker)).select(F.col(line_col).alias("line"))


LEVELS = ("WARN", "ERROR", "INFO", "DEBUG", "FATAL", "TRACE")
_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
_MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
           "november", "december")
DEFAULT_YEAR = 2024

# Space, tab, carriage return and no-break space.
_BLANKS = " \t\r\u00A0"
# level : weekday day month HHMM, then the rest of the line, if the time ends there.
_ENTRY = (r"(?is)\A[{b}]*({levels})[{b}]*:[{b}]*(?:{weekdays})[{b}]+([0-9]{{1,2}})[{b}]+({months})[{b}]+"
          r"([0-9]{{2}})([0-9]{{2}})(\z|[{b}:].*)").format(
    b=_BLANKS, levels="|".join(LEVELS), weekdays="|".join(_WEEKDAYS), months="|".join(_MONTHS))


def with_entries(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``lines`` with a struct ``entry`` (line_id, logged_at, level, message), NULL for lines that open no log entry.

    A line is an entry if it starts with a level, a colon, a weekday, a day, a month and a time that form a
    possible date of ``year``.
    """
    line = F.col("line")

    def field(number: int) -> F.Column:
        return F.regexp_extract(line, _ENTRY, number)

    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.lower(field(3)))
    date = F.try_to_date(F.concat_ws("-", F.lit(f"{year:04d}"), month.cast("string"), field(2)), "y-M-d")
    hour, minute = F.try_to_number(field(4), F.lit("99")), F.try_to_number(field(5), F.lit("99"))
    at = F.when((hour < 24) & (minute < 60), date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"), mins=minute.cast("int")))
    message = F.trim(F.regexp_replace(F.trim(field(6), F.lit(_BLANKS)), r"\A:", ""), F.lit(_BLANKS))
    fields = F.struct("line_id", at.alias("logged_at"), F.upper(field(1)).alias("level"), message.alias("message"))
    parsed = lines.select("line_id", "source_file", "line_no", "line", F.when(line.rlike(_ENTRY), fields).alias("entry"))
    return parsed.withColumn("entry", F.when(F.col("entry.logged_at").isNotNull(), F.col("entry")))


def event_table(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per log entry: its time, level, message and the lines below it up to the next entry.

    Lines that are no entry (see ``with_entries``) belong to the nearest entry above them in their file; those
    that hold more than blanks make up its ``trace``, in file order. Lines above a file's first entry give no row. A file
    of any length is spread over many tasks.
    """
    owned = latest_above(with_entries(lines, year), "source_file", "line_no", "line_id", F.col("entry.line_id"), "owner").where("owner is not null")
    below = F.col("entry").isNull() & (F.trim("line", F.lit(_BLANKS)) != "")
    trace = F.sort_array(F.collect_list(F.when(below, F.struct("line_no", "line_id", "line"))))
    return (owned.groupBy(F.col("owner").alias("line_id"), "source_file")
            .agg(F.max("entry").alias("entry"), trace.alias("lines"))
            .select("line_id", "source_file", "entry.logged_at", "entry.level", "entry.message", F.col("lines.line").alias("trace")))


PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")


def problem_summary(lines: DataFrame, year: int = DEFAULT_YEAR, levels: tuple[str, ...] = PROBLEM_LEVELS) -> DataFrame:
    """How often each problem was logged, in how many files, and when first and last.

    A problem is the message of an entry of one of ``levels`` with each run of digits replaced by ``#``, so messages that
    differ only in ids or amounts count together. Entries are first added up per file, which leaves one row per problem
    and file to count files by, however often a problem repeats.
    """
    found = with_entries(lines, year).where(F.col("entry.level").isin(*levels)).select(
        "source_file", "entry.level", "entry.logged_at", F.regexp_replace("entry.message", "[0-9]+", "#").alias("problem"))
    per_file = found.groupBy("level", "problem", "source_file").agg(
        F.count(F.lit(1)).alias("events"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    return per_file.groupBy("level", "problem").agg(
        F.sum("events").alias("events"), F.count("source_file").alias("files"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))


# ---------------------------------------------------------------- table-folder jobs


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def log_level_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per level of the log table."""
    return level_counts(_logs(spark, root))


def log_level_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Level and date fields of every log line."""
    return level_dates(_logs(spark, root))


def log_level_group_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per level with the number of levels."""
    return level_group_sizes(_logs(spark, root))


def log_level_salted_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per level, counted over salted sub-keys."""
    return level_salted_counts(_logs(spark, root))


def log_level_date_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines per level and date."""
    return level_date_counts(_logs(spark, root))


def log_extract_job(spark: SparkSession, root: str, marker: str = DEFAULT_MARKER,
                    output: str | None = None) -> DataFrame:
    """Lines holding ``marker``; with ``output``, also overwrite a text folder with them."""
    kept = lines_with_marker(_logs(spark, root), marker)
    if output:
        kept.write.mode("overwrite").text(output)
    return kept


def log_event_table_job(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Entries of the log table with time, level, message and attached lines."""
    return event_table(_logs(spark, root), year)


def log_problem_summary_job(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Warnings and errors of the log table, like ones counted together."""
    return problem_summary(_logs(spark, root), year)


# ---------------------------------------------------------------- SQL statements of the results

_LEVEL_SQL = "split_part(line, ':', 1)"
_DATE_SQL = ("CASE WHEN instr(line, ':') = 0 THEN NULL "
             "WHEN ltrim(substr(line, instr(line, ':') + 1), ':') = '' THEN NULL "
             "ELSE split_part(substr(line, instr(line, ':') + 1), ':', 1) END")

LOG_LEVEL_COUNTS_SQL = f"SELECT {_LEVEL_SQL} AS level, count(*) AS count FROM log_lines GROUP BY 1"
LOG_LEVEL_SALTED_COUNTS_SQL = LOG_LEVEL_COUNTS_SQL
LOG_LEVEL_DATES_SQL = f"SELECT line_id, {_LEVEL_SQL} AS level, {_DATE_SQL} AS date FROM log_lines"
LOG_LEVEL_DATE_COUNTS_SQL = f"""
SELECT {_LEVEL_SQL} AS level, {_DATE_SQL} AS date, count(*) AS count FROM log_lines GROUP BY 1, 2
"""
LOG_LEVEL_GROUP_SIZES_SQL = f"""
WITH s AS (SELECT {_LEVEL_SQL} AS level, count(*) AS size FROM log_lines GROUP BY 1)
SELECT level, size, (SELECT count(*) FROM s) AS groups FROM s
"""
LOG_EXTRACT_SQL = "SELECT line FROM log_lines WHERE contains(line, 'AUDIT-7Q')"

_BLANK_CLASS = "[ \\t\\r\u00A0]"
LOG_EVENT_TABLE_SQL = f"""
WITH p AS (
  SELECT line_id, source_file, line_no, line, regexp_extract(line,
    '(?is)^{_BLANK_CLASS}*({"|".join(LEVELS)}){_BLANK_CLASS}*:{_BLANK_CLASS}*(?:{"|".join(_WEEKDAYS)}){_BLANK_CLASS}+([0-9]{{1,2}})'
    || '{_BLANK_CLASS}+({"|".join(_MONTHS)}){_BLANK_CLASS}+([0-9]{{4}})($|[ \\t\\r\u00A0:].*$)',
    ['level', 'day', 'month', 'clock', 'rest']) AS e FROM log_lines),
t AS (
  SELECT *, CASE WHEN e.level <> '' THEN TRY_STRPTIME('{DEFAULT_YEAR} ' || e.month || ' ' || e.day || ' ' || e.clock, '%Y %B %d %H%M') END AS logged_at
  FROM p),
o AS (
  SELECT *, last_value(CASE WHEN logged_at IS NOT NULL THEN line_id END IGNORE NULLS) OVER (
    PARTITION BY source_file ORDER BY line_no, line_id) AS owner FROM t)
SELECT owner AS line_id, source_file, max(logged_at) AS logged_at, max(upper(e.level)) FILTER (logged_at IS NOT NULL) AS level,
       max(trim(regexp_replace(trim(e.rest, '{_BLANKS}'), '^:', ''), '{_BLANKS}')) FILTER (logged_at IS NOT NULL) AS message,
       coalesce(list(line ORDER BY line_no, line_id) FILTER (logged_at IS NULL AND trim(line, '{_BLANKS}') <> ''), []) AS trace
FROM o WHERE owner IS NOT NULL GROUP BY owner, source_file
"""

LOG_PROBLEM_SUMMARY_SQL = f"""
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS problem, count(*) AS events,
       count(DISTINCT source_file) AS files, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ({LOG_EVENT_TABLE_SQL}) WHERE level IN ('WARN', 'ERROR', 'FATAL') GROUP BY 1, 2
"""

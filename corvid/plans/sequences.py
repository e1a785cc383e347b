"""Frequencies of characters and substrings, and open reading frames, in sequence files (header lines start with '>')."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import characters, space_tokens
from corvid.operators.reading_frames import border_pieces, find_frames
from corvid.operators.substrings import CountSubstrings
from corvid.session import materialize
from corvid.tables import read_table

# Symbol counted once for any token that holds '>'.
DEFAULT_MARKER = "z"


def base_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every character of the upper-cased non-header lines, counted over all files."""
    line = F.col(line_col)
    return (
        lines.where(~line.startswith(">"))
        .select(F.explode(characters(F.upper(line))).alias("base"))
        .where(F.col("base") != "")
        .groupBy("base").agg(F.count(F.lit(1)).alias("count"))
    )


def symbol_counts(lines: DataFrame, marker: str = DEFAULT_MARKER, line_col: str = "line") -> DataFrame:
    """Characters of the lower-cased space tokens of every line.

    A token holding '>' counts as one ``marker``; an empty token counts as one ''.
    """
    tokens = lines.select(F.explode(space_tokens(F.col(line_col))).alias("t"))
    t = F.lower(F.col("t"))
    symbols = (F.when(t.contains(">"), F.array(F.lit(marker)))
               .when(t == "", F.array(F.lit("")))
               .otherwise(characters(t)))
    return (tokens.select(F.explode(symbols).alias("symbol"))
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("count")))


# Lines of a file that one task counts together.
LINES_PER_RANGE = 100_000


def kmer_counts(lines: DataFrame, k: int = 6, lines_per_range: int = LINES_PER_RANGE) -> DataFrame:
    """How often each stretch of ``k`` bases A, C, G and T occurs, whatever its case.

    Stretches run on across line breaks, but not across records, which headers open. Blanks around a
    line are not part of it. Files are cut into ranges of lines, so that one long record is counted by many
    tasks; the ends of the ranges are then counted in order, which adds the stretches across their borders.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    line = F.col("line")
    header = line.startswith(">")
    pieces = lines.select(F.col("source_file").alias("owner"), F.floor(F.col("line_no") / lines_per_range).alias("part"), "line_no", "line_id",
                          F.when(header, "").otherwise(F.upper(F.trim(line, F.lit(" \t\r")))).alias("piece"), header.alias("opens"))
    ranges = pieces.asTable().partitionBy("owner", "part").orderBy("line_no", "line_id")
    counted = materialize(CountSubstrings(ranges, F.lit(k), F.lit("ACGT")))
    borders = counted.where("ends is not null").select("owner", "part", F.col("ends").alias("piece"), F.lit(False).alias("opens"))
    across = CountSubstrings(borders.asTable().partitionBy("owner").orderBy("part"), F.lit(k), F.lit("ACGT"))
    return (counted.select("substring", "count").union(across.select("substring", "count")).where("substring is not null")
            .groupBy(F.col("substring").alias("kmer")).agg(F.sum("count").alias("count")))


_FRAME = "strand string, first_pos long, last_pos long, protein string"
_BORDER = "top long, letters long, head string, cut boolean, header long, open long, tail string"


def _frames_of_range(key, table, shortest: int):
    """Frames of the records in one range of lines, and one row with what its borders need.

    Frames above the range's first header have no record yet, and positions from the start of the range.
    """
    import pyarrow as pa

    lines = table.sort_by([("line_no", "ascending"), ("line_id", "ascending")]).to_pylist()
    records, texts = [None], [[]]
    for line in lines:
        if line["header"]:
            records.append(line["line_id"])
            texts.append([])
        else:
            texts[-1].append(line["bases"])
    texts, last = ["".join(t) for t in texts], len(texts) - 1
    rows = []
    for i, (record, text) in enumerate(zip(records, texts)):
        borders = [0] * (i == 0) + [len(text)] * (i == last)
        rows += [{"record": record, "strand": strand, "first_pos": a + 1, "last_pos": b + 1, "protein": protein}
                 for strand, a, b, protein in find_frames(text, shortest, borders, across=False)]
    lead, end = border_pieces(texts[0]), border_pieces(texts[-1])
    cut = last > 0 or lead is not None
    rows.append({"top": lines[0]["line_id"], "letters": len(texts[0]), "head": texts[0][:lead[0]] if lead and not last else texts[0],
                 "cut": cut, "header": records[-1], "open": len(texts[-1]),
                 "tail": (texts[-1][end[1]:] if end else texts[-1]) if cut else None})
    for row in rows:
        row |= {"source_file": key[0].as_py(), "part": key[1].as_py()}
    return pa.Table.from_pylist(rows, schema=_arrow_schema(f"source_file string, part long, record long, {_FRAME}, {_BORDER}"))


def _frames_across(key, table, shortest: int):
    """Frames across the borders of a file's ranges, and the record and position that each range starts in."""
    import pyarrow as pa

    parts = table.sort_by("part").to_pylist()
    rows, record, letters = [], parts[0]["top"], 0
    text, borders, base = [], [0], 0

    def finish():
        rows.extend({"record": record, "strand": strand, "first_pos": base + a + 1, "last_pos": base + b + 1, "protein": protein}
                    for strand, a, b, protein in find_frames("".join(text), shortest, borders, across=True))

    for part in parts:
        rows.append({"part": part["part"], "record": record, "before": letters})
        text.append(part["head"])
        letters += part["letters"]
        if part["cut"]:
            finish()
            if part["header"] is not None:
                record, letters = part["header"], part["open"]
            text, borders, base = [part["tail"]], [len(part["tail"])], letters - len(part["tail"])
        else:
            borders.append(borders[-1] + len(part["head"]))
    finish()
    for row in rows:
        row["source_file"] = key[0].as_py()
    return pa.Table.from_pylist(rows, schema=_arrow_schema(f"source_file string, part long, record long, before long, {_FRAME}"))


def _arrow_schema(ddl: str):
    import pyarrow as pa
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def open_reading_frames(lines: DataFrame, min_length: int = 75, lines_per_range: int = LINES_PER_RANGE) -> DataFrame:
    """Stretches on both strands that may code for a protein: ATG up to the next stop in step with it.

    Of the frames with one stop the longest counts, if it has ``min_length`` bases or more, stop included. ``record`` is the
    ``line_id`` of a record's header, or of the file's first line for bases above any header; positions count from
    1 along the record as written. Records are formed as in ``kmer_counts``.

    Files are cut into ranges of lines, so that many tasks share one long record. Only the text between the
    outermost stops of a range and its borders is then looked at again, file by file; it is short unless a
    record has long stretches without any stop.
    """
    line = F.col("line")
    bases = lines.select("source_file", F.floor(F.col("line_no") / lines_per_range).alias("part"), "line_no", "line_id",
                         line.startswith(">").alias("header"), F.upper(F.trim(line, F.lit(" \t\r"))).alias("bases"))
    ranges = materialize(bases.groupBy("source_file", "part").applyInArrow(
        lambda key, table: _frames_of_range(key, table, min_length), f"source_file string, part long, record long, {_FRAME}, {_BORDER}"))
    across = materialize(ranges.where("letters is not null").select("source_file", "part", *(f.split()[0] for f in _BORDER.split(",")))
                         .groupBy("source_file").applyInArrow(
        lambda key, table: _frames_across(key, table, min_length), f"source_file string, part long, record long, before long, {_FRAME}"))
    columns = ["record", "strand", "first_pos", "last_pos", "source_file", "protein"]
    found = ranges.where("strand is not null")
    starts = across.where("before is not null").select("source_file", "part", F.col("record").alias("own"), "before")
    placed = found.where("record is null").drop("record").join(starts, ["source_file", "part"]).select(
        F.col("own").alias("record"), "strand", (F.col("first_pos") + F.col("before")).alias("first_pos"),
        (F.col("last_pos") + F.col("before")).alias("last_pos"), "source_file", "protein")
    return found.where("record is not null").select(columns).union(placed).union(across.where("strand is not null").select(columns))


def base_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Character counts of the sequence lines, headers skipped."""
    return base_counts(read_table(spark, root, "sequence_lines"))


def symbol_counts_job(spark: SparkSession, root: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Symbol counts of the lower-cased tokens of the sequence lines."""
    return symbol_counts(read_table(spark, root, "sequence_lines"), marker)


def sequence_kmer_counts_job(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Counts of all stretches of ``k`` bases in the sequence lines."""
    return kmer_counts(read_table(spark, root, "sequence_lines"), k)


def sequence_open_reading_frames_job(spark: SparkSession, root: str, min_length: int = 75) -> DataFrame:
    """Open reading frames of ``min_length`` bases or more in the sequence lines."""
    return open_reading_frames(read_table(spark, root, "sequence_lines"), min_length)


# ---------------------------------------------------------------- SQL statements of the results
# Upper-casing maps ß to SS in full Unicode; the SQL engine used for checks needs it spelled out.

BASE_COUNTS_SQL = """
WITH s AS (SELECT upper(replace(line, 'ß', 'SS')) AS line FROM sequence_lines WHERE NOT starts_with(line, '>'))
SELECT base, count(*) AS count FROM (SELECT unnest(regexp_extract_all(line, '(?s).', 0)) AS base FROM s)
GROUP BY base
"""

SYMBOL_COUNTS_SQL = """
WITH t AS (
  SELECT lower(unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END)) AS tok FROM sequence_lines),
s AS (
  SELECT unnest(CASE WHEN contains(tok, '>') THEN ['z'] WHEN tok = '' THEN ['']
                     ELSE regexp_extract_all(tok, '(?s).', 0) END) AS symbol FROM t)
SELECT symbol, count(*) AS count FROM s GROUP BY symbol
"""

SEQUENCE_KMER_COUNTS_SQL = """
WITH r AS (
  SELECT *, count(*) FILTER (starts_with(line, '>')) OVER (PARTITION BY source_file ORDER BY line_no, line_id) AS record
  FROM sequence_lines),
s AS (
  SELECT string_agg(upper(trim(line, ' ' || chr(9) || chr(13))), '' ORDER BY line_no, line_id) AS bases
  FROM r WHERE NOT starts_with(line, '>') GROUP BY source_file, record),
k AS (SELECT unnest(list_transform(range(1, length(bases) - 4), lambda i: substr(bases, i, 6))) AS kmer FROM s)
SELECT kmer, count(*) AS count FROM k WHERE regexp_full_match(kmer, '[ACGT]{6}') GROUP BY kmer
"""

"""Column expressions against plain-Python models of the promised semantics, on random input."""

import datetime as dt
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corvid.functions.conversions import compact_time_to_epoch, decode_cell_id, decode_cell_id_strict
from corvid.functions.text import ascii_words_text, jvm_trim, log_date, log_level, space_tokens
from corvid.plans import logs, sequences, text

ALPHABET = [" ", " ", "a", "B", "1", "0", ":", "\t", "\r", "\n", "ß", "é", "-", ">", "\x01"]


def split_model(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_model(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def date_model(s):
    parts = s.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    if ":" not in s:
        return None
    return parts[1] if len(parts) > 1 else None


def normalize_model(s):
    kept = "".join(c for c in s if ("a" <= c <= "z") or ("A" <= c <= "Z") or c in " \t\n\x0b\f\r")
    return trim_model(kept).lower()


def cell_model(s):
    if s is None or s.strip(" ") == "":
        return ""
    body = s.lstrip(" ")
    neg = body.startswith("-")
    digits = ""
    for c in body[1:] if neg else body:
        if not c.isascii() or not c.isdigit():
            break
        digits += c
    v = int(digits) if digits else 0
    if v > 2 ** 64 - 1:
        v = 2 ** 64 - 1
    if neg and v:
        v = 2 ** 64 - 1 if v >= 2 ** 63 else 2 ** 64 - v
    h = format(v, "X").rjust(8, "0")[:8]
    return f"{int(h[:6], 16)}-{int(h[6:], 16)}"


def strict_model(s):
    if s is None or not (1 <= len(s) <= 10) or not all("0" <= c <= "9" for c in s):
        return None
    n = int(s)
    return f"{n // 256}-{n % 256}" if n < 2 ** 32 else None


def epoch_model(s, offset=19800):
    if s is None or len(s) != 14 or not all("0" <= c <= "9" for c in s):
        return None
    try:
        t = dt.datetime.strptime(s, "%Y%m%d%H%M%S")
    except ValueError:
        return None
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) - offset


texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=150)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(texts)
def test_text_expressions_match_models(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    s = F.col("s")
    rows = df.select(space_tokens(s), jvm_trim(s), log_level(s), log_date(s), ascii_words_text(s)).collect()
    for v, r in zip(values, rows):
        assert r[0] == split_model(v), v
        assert r[1] == trim_model(v), v
        assert r[2] == v.split(":")[0], v
        assert r[3] == date_model(v), v
        assert r[4] == normalize_model(v), v


ids = st.lists(st.one_of(st.none(), st.text(alphabet=[" ", "-", "+", "0", "1", "9", "7", "a"], max_size=26),
                         st.integers(-2 ** 70, 2 ** 70).map(str)), min_size=1, max_size=150)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(ids)
def test_cell_ids_match_models(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(decode_cell_id(F.col("s")), decode_cell_id_strict(F.col("s"))).collect()
    for v, r in zip(values, rows):
        assert r[0] == cell_model(v), v
        assert r[1] == strict_model(v), v


def test_compact_times_match_model(spark):
    rng = random.Random(7)
    values = []
    for _ in range(400):
        y, mo, d = rng.choice([2023, 2024]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 60), rng.randint(0, 60)
        s = f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{se:02d}"
        values.append(rng.choice([s, s, s, s + "x", s[:-1], " " + s]))
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(compact_time_to_epoch(F.col("s"))).collect()]
    assert got == [epoch_model(v) for v in values]


@pytest.mark.parametrize("job", [text.word_count, logs.level_counts, logs.level_salted_counts,
                                 sequences.base_counts, sequences.symbol_counts])
def test_counts_do_not_depend_on_partitioning(spark, odd, job):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet").select("line_id", "line")
    results = [Counter(tuple(r) for r in job(lines.repartition(n)).collect()) for n in (1, 5, 23)]
    assert results[0] == results[1] == results[2]


values_lists = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=120)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(values_lists, st.integers(1, 9))
def test_exact_quantiles_match_sorting(spark, values, buckets):
    from corvid.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.probability: r.v for r in exact_quantiles(df, "v", buckets=buckets).collect()}
    present = sorted(v for v in values if v is not None)
    for p in (0.25, 0.5, 0.75, 0.9, 0.95):
        if not present:
            assert got[p] is None
        else:
            rank = -(-int(round(p * 100)) * len(present) // 100)
            assert got[p] == float(present[rank - 1]), (p, present)


rows_lists = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4)),
                      min_size=1, max_size=80)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(rows_lists, st.integers(1, 6))
def test_spread_row_numbers_match_a_model(spark, rows, per_task):
    from corvid.operators.windows import spread_row_numbers
    df = spark.createDataFrame([(i, g, d) for i, (g, d) in enumerate(rows)], "id long, g string, d int")
    got = spread_row_numbers(df, ["g"], "d", "id", rows_per_task=per_task).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in got:
        groups.setdefault(r.g, []).append((r.row_number, r.d))
    for items in groups.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [d for _, d in items] == sorted((d for _, d in items), reverse=True)

"""Collocations, token alignment and histogram packing against plain versions, on small tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import alignment, collocations, histogram_packing
from corvid.llm.subwords import byte_letters, tokenizer_file

ODD = [None, "", " ", "one", "tail ", "  lead", "a  b \n  c", "é ß\x00 ñ\x0b😀　x", "▁ taken for a space", "<|endoftext|> x <s> <|endoftext|>",
       "it's 12 345,6 don't", "x" * 3000, "\t\n\r\n y᠎  z", "word " * 700]


def _rows():
    draw = random.Random(1)
    words = "the old mill by the river turns all day and the new mill stands still".split()
    texts = ODD + ["one"] + [" ".join(draw.choice(words) + draw.choice(["", "", ",", "."]) for _ in range(draw.randint(1, 900))) for _ in range(40)]
    rows = [(i, text, draw.choice(["en", "de", None]), "clash") for i, text in enumerate(texts)]
    return rows + rows[20:23]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, lang string, length string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_sequences_hold_every_token_once_and_have_no_padding(docs, tokenizer):
    pieces = histogram_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    by_sequence, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_sequence[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, p.ids, p.doc_tokens))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert len(by_sequence) <= sum(p.length for p in pieces) // 1024 + 10
    times = Counter(row[0] for row in _rows())
    for name, text, *_ in _rows():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        have = Counter((start, tuple(ids)) for start, ids, _ in found[name])
        assert {total for *_, total in found[name]} == {len(want)}
        assert all(want[start:start + len(ids)] == list(ids) for start, ids in have)
        assert sum(len(ids) * n for (_, ids), n in have.items()) == times[name] * len(want)


def test_packing_a_histogram_places_every_rank_once():
    for seed in range(6):
        draw = random.Random(seed)
        histogram = Counter(draw.choice([64, 40, draw.randint(1, 64)]) for _ in range(draw.choice([1, 7, 500])))
        placed, cells = histogram_packing.place_lengths(histogram, 64), Counter()
        covered = Counter()
        for (length, start), ranges in placed.items():
            for first, end, part, sequence, offset in ranges:
                for i in range(end - first):
                    covered[length, first + i] += part
                    cells.update((sequence + i, offset + j) for j in range(part))
        assert covered == Counter({(length, rank): length for length, n in histogram.items() for rank in range(n)})
        assert set(cells.values()) == {1}
    assert histogram_packing.place_lengths({}, 64) == {}
    with pytest.raises(ValueError):
        histogram_packing.place_lengths({65: 1}, 64)


def test_packing_and_alignment_of_an_empty_table(docs):
    empty = docs.where("doc_id < 0")
    assert histogram_packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert alignment.aligned_tokens(empty, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert collocations.collocations(empty, entries=1 << 12).count() == 0


def _plain_alignment(rows, tokenizer):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters, shown, linked, counts = byte_letters(), [], [], Counter()
    tokenizer.encode_special_tokens = True
    for name, text, *_ in rows:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        pieces = [(i, model.id_to_piece(i)) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            shown.append((name, 0, 0, 0, ""))
            linked.append([])
            continue
        a_ends, b_ends = ({int(end): i for i, end in enumerate(np.cumsum([len(x) for x in side]))} for side in (a_bytes, b_bytes))
        i = j = 0
        groups, links = [], []
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append("|".join(",".join(map(str, x)) for x in (a[i:a_ends[end] + 1], b[j:b_ends[end] + 1])))
            i, j = a_ends[end] + 1, b_ends[end] + 1
            links.append((a[i - 1], b[j - 1]))
        shown.append((name, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append(links)
        counts.update(links)
    tokenizer.encode_special_tokens = False
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    return Counter((name, n_a, n_b, n, n, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
                   for (name, n_a, n_b, n, digest), links in zip(shown, linked))


def test_aligned_tokens_and_their_counts(docs, tokenizer):
    want = _plain_alignment(_rows(), tokenizer)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert Counter(map(tuple, alignment.aligned_tokens(docs, *files).collect())) == want


def test_runs_are_merged_in_order_and_in_several_rounds(spark, monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(alignment, "FAN", 3)
    rows, want = [], Counter()
    for i in range(20):
        links = [draw.randint(0, 5000) << 32 | draw.randint(0, 3) for _ in range(draw.choice([1, 50]))]
        want.update(links)
        batch = alignment._slice([(i, np.array(links, "<i8").tobytes(), 1, 1, "")])
        rows.append(batch.to_pylist()[0])
    slices = spark.createDataFrame(rows, alignment._SLICE).repartition(4)
    got = alignment.pair_counts(slices)
    assert got[:, 0].tolist() == sorted(want) and {p: n for p, n, _ in got.tolist()} == want
    highest = defaultdict(int)
    for pair, n in want.items():
        highest[pair >> 32] = max(highest[pair >> 32], n)
    assert all(best == (n == highest[pair >> 32]) for pair, n, best in got.tolist())


def _plain_collocations(rows, threshold, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        listed = {p: a for p, a in own.items() if len(p) > 1 and a >= threshold}
        inner = {p[i:i + k] for p, a in listed.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= own[p[i:i + k]]}
        ranked = []
        for p, a in listed.items():
            score, _, left, right = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            if p not in inner:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("threshold,shards,entries", [(100, 4, 1 << 16), (20, 1, 64), (3, 7, 1 << 12), (200, 2, 1 << 12)])
def test_collocations_do_not_depend_on_shards_or_a_crowded_table(docs, threshold, shards, entries):
    got = collocations.collocations(docs, threshold=threshold, top=50, shards=shards, entries=entries)
    assert sorted(map(tuple, got.collect())) == _plain_collocations(_rows(), threshold, 50)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_019
    counts = spark.createDataFrame([("x", 0, "", 10**13 + 7), ("x", 1, "a", big), ("x", 1, "b", big + 2), ("x", 2, "a b", big - 5)],
                                   "lang string, length int, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args, **more: counts)
    assert collocations.collocations(counts).select("score").first()[0] == 1000 * (big - 5) * (10**13 + 7) // (big * (big + 2))


def test_words_that_name_languages_do_not_mix_counts(spark):
    df = spark.createDataFrame([("en", "de"), ("de", "en"), ("en", "de")], "lang string, text string")
    found = collocations.phrase_counts(df, threshold=1, entries=1 << 12).where(F.col("length") == 1).collect()
    assert {(r.lang, r.phrase): r.n for r in found} == {("en", "de"): 2, ("de", "en"): 1}


def test_a_phrase_is_sent_once_for_each_core_not_for_each_file(spark, monkeypatch):
    sent, add_up = spark.sparkContext.accumulator(0), collocations._added_up

    def counted(batches):
        for batch in add_up(batches):
            sent.add(len(batch))
            yield batch

    monkeypatch.setattr(collocations, "_added_up", counted)
    df = spark.createDataFrame([("en", "one two three")] * 400, "lang string, text string").repartition(50)
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "1000")
        found = collocations.phrase_counts(df, entries=1 << 12).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == 7 and {r.n for r in found} == {400, 1200}
    assert sent.value <= len(found) * spark.sparkContext.defaultParallelism

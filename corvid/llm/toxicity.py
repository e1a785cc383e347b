"""Toxicity scores from a support vector machine with a subsequence string kernel.

Insults are short and often disguised: letters are inserted, doubled or set apart. The
kernel compares short windows of letters by the three-letter subsequences they share,
weighted down for every letter in between, so a disguised word stays close to the plain
one. A Nystroem map over landmark windows turns the kernel into few features for a linear
machine. All of that folds into one weight per three-letter subsequence, so scoring reads
a text once with numpy.

A text is as toxic as its worst window. The machine learns from labelled texts which
windows mark the toxic ones.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import NOT_SPACE, Block, blocks, window_hashes, word_hashes
from corvid.tables import read_table

WINDOW = 7
DECAY = 0.7
LANDMARKS = 120
THRESHOLD = 0.7
# How much more often a window that marks toxic texts stands in them than in harmless ones, at least.
TIMES_AS_OFTEN = 10
# Labelled texts the machine is fitted on, at most; the choice is by hash of the id.
TRAINING_TEXTS = 4000

# Five bits a letter: a-z, and five classes for the bytes of letters outside ASCII; 0 is no letter.
_BYTES = np.arange(256)
_CODES = np.where((_BYTES >= 97) & (_BYTES <= 122), _BYTES - 96, np.where(_BYTES >= 128, 27 + _BYTES % 5, 0)).astype(np.uint8)
# Second and third letter of each subsequence that begins a window, by the place of its last letter.
_PAIRS = {b: range(1, b) for b in range(2, WINDOW)}
_NORM = np.sqrt([max(sum(DECAY ** (2 * b) * (b - 1) * (n - b) for b in range(2, n)), 1.0) for n in range(WINDOW + 1)])


def _letters(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of a block, how many letters each word still has from there on, and where texts begin.

    Anything but letters inside a word is passed over, and letters that stand alone one
    after another make one word.
    """
    codes = _CODES[block.data]
    count = np.concatenate([[0], np.cumsum(codes > 0)])
    first, size = count[block.starts], count[block.ends] - count[block.starts]
    first, text = first[size > 0], np.searchsorted(block.offsets, block.starts[size > 0], "right")
    size = size[size > 0]
    new = np.ones(len(first), bool)
    new[1:] = (size[1:] > 1) | (size[:-1] > 1) | (text[1:] != text[:-1])
    first = first[new]
    ends = np.append(first[1:], count[-1])[:len(first)]
    left = np.repeat(ends, ends - first) - np.arange(count[-1])
    return codes[codes > 0], left, count[block.offsets]


def _begins(left: np.ndarray) -> np.ndarray:
    """Places where a window begins: every full one, and whole words that are shorter."""
    word = np.append(True, left[:-1] == 1)[:len(left)]
    return np.flatnonzero((left >= WINDOW) | word)


def windows(letters: np.ndarray, left: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The letters of each window in one number."""
    padded = np.append(letters, np.zeros(WINDOW, np.uint8)).astype(np.int64)
    code = np.zeros(len(begins), np.int64)
    for i in range(WINDOW):
        code = (code << 5) | np.where(i < left[begins], padded[begins + i], 0)
    return code


def _spread(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For windows as numbers: their subsequences, the subsequences' weights, and the windows' norms."""
    parts = np.stack([(code >> (5 * (WINDOW - 1 - i))) & 31 for i in range(WINDOW)], 1)
    found, weights = [], []
    for i in range(WINDOW - 2):
        for b in range(2, WINDOW - i):
            for a in range(1, b):
                x, y, z = parts[:, i], parts[:, i + a], parts[:, i + b]
                found.append(np.where((x > 0) & (y > 0) & (z > 0), (x << 10) | (y << 5) | z, 0))
                weights.append(DECAY ** b)
    return np.stack(found, 1), np.array(weights), _NORM[(parts > 0).sum(1)]


@dataclass
class Machine:
    """One weight per subsequence, and how the worst window's margin becomes a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin, and on which side of the machine's boundary each one lies."""
        n = len(letters)
        padded = np.append(letters, np.zeros(2 * WINDOW, np.uint8)).astype(np.int32)
        high, middle = padded << 10, padded << 5
        upto, total = {}, np.zeros(n + WINDOW, np.float32)
        for b, between in _PAIRS.items():
            own = np.zeros(n, np.float32)
            for a in between:
                own += self.weights[high[:n] | middle[a:n + a] | padded[b:n + b]]
            own *= DECAY ** b
            own[left <= b] = 0
            total[:n] += own
            upto[b] = total.copy()
        begins = _begins(left)
        margin = np.zeros(len(begins), np.float32)
        for i in range(WINDOW - 2):
            margin += np.where(i < left[begins], upto[WINDOW - 1 - i][begins + i], 0)
        return begins, margin / _NORM[np.minimum(left[begins], WINDOW)] + self.bias

    def worst(self, block: Block) -> np.ndarray:
        """The highest margin of each text; -10 for texts without a word."""
        letters, left, texts = _letters(block)
        out = np.full(len(block), -10.0)
        if len(letters):
            begins, margin = self.margins(letters, left)
            edges = np.searchsorted(begins, texts)
            filled = np.flatnonzero(edges[1:] > edges[:-1])
            out[filled] = np.maximum.reduceat(margin, edges[filled])
        return out

    def score(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.clip(worst, -3, 3) + self.shift)))


def _fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last column of ``x`` is 1."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + penalty * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _table(code: np.ndarray) -> np.ndarray:
    """The kernel's feature vectors of windows, one column each."""
    index, weight, norm = _spread(code)
    table = np.zeros((1 << 15, len(code)), np.float32)
    np.add.at(table, (index, np.arange(len(code))[:, None]), weight / norm[:, None])
    table[0] = 0
    return table


def _kernel(code: np.ndarray, table: np.ndarray) -> np.ndarray:
    index, weight, norm = _spread(code)
    return sum(table[index[:, i]] * w for i, w in enumerate(weight)) / norm[:, None]


def _landmarks(code: np.ndarray, most: int) -> np.ndarray:
    """Windows that represent the others best, each the one least like those chosen before."""
    rest, columns, chosen = np.ones(len(code)), [], []
    while len(chosen) < min(most, len(code)) and rest.max() > 0.05:
        at = int(rest.argmax())
        column = _kernel(code, _table(code[[at]]))[:, 0] - sum((c * c[at] for c in columns), np.zeros(len(code)))
        columns.append(column / np.sqrt(max(column[at], 1e-9)))
        rest -= columns[-1] ** 2
        rest[at] = 0
        chosen.append(at)
    return code[chosen]


def _distinct(blocks_: list[Block]) -> np.ndarray:
    """Which texts are no near copies of earlier ones, by the lowest hashes of their five-word sequences."""
    keep, seen = [], {}
    for block in blocks_:
        hashes = word_hashes(block)
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            lowest = np.unique(window_hashes(hashes[a:b], min(5, max(1, b - a))))[:8].tolist()
            shared = Counter(seen[h] for h in lowest if h in seen)
            keep.append(not shared or max(shared.values()) < len(lowest) / 2)
            seen.update(dict.fromkeys(lowest, len(keep)))
    return np.array(keep, bool)


def _marking_windows(per_text: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that mark toxic texts, and the other windows of harmless ones.

    A marking window stands in toxic texts at many times the rate of harmless ones and more often
    than chance explains. Harmless texts may quote it, as long as a text that holds it is toxic
    with a probability of ``THRESHOLD`` or more, at the low end of what the counts allow.
    """
    code, at, total = np.unique(np.concatenate(per_text), return_inverse=True, return_counts=True)
    bad = np.bincount(at[np.repeat(toxic, [len(t) for t in per_text])], minlength=len(code))
    good, share = total - bad, toxic.mean()
    by_chance = np.bincount(total) * share ** np.arange(total.max() + 1)
    least = max(2, int(np.argmax(np.cumsum(by_chance[::-1])[::-1] < 1)))
    # How far the texts of a window are from an even draw; n toxic ones and no other give n * log(1 / share).
    evidence = (bad * np.log(np.maximum(bad, 1) / total / share) + good * np.log(np.maximum(good, 1) / total / (1 - share)))
    lowest = (bad + 2 - 2 * np.sqrt(bad * good / total + 1)) / (total + 4)  # Wilson's bound, two standard errors
    marks = ((evidence > (least - 0.5) * np.log(1 / share)) & ((good == 0) | (lowest >= THRESHOLD))
             & (bad * (1 - share) >= TIMES_AS_OFTEN * good * share))
    return code[marks], code[~marks & (good > 0)]


def _disguised(code: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Each window with one more letter at every inner place."""
    out = []
    for i in range(1, WINDOW - 1):
        low = 5 * (WINDOW - i)
        head, tail = code >> low << low, code & ((1 << low) - 1)
        extra = random.integers(1, 27, len(code)) << (low - 5)
        out.append((head | extra | tail >> 5)[tail > 0])
    return np.concatenate(out)


def fit(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS, rounds: int = 3) -> Machine:
    """Train on labelled texts. Without texts of both labels every score is the share of toxic ones."""
    toxic = np.array(toxic, bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    flat = Machine(np.zeros(1 << 15, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if toxic.all() or not toxic.any():
        return flat
    read = list(blocks(pa.array(texts, pa.large_string()), NOT_SPACE))
    per_text = []
    for block in read:
        letters, left, starts = _letters(block)
        begins = _begins(left)
        code, edges = windows(letters, left, begins), np.searchsorted(begins, starts)
        per_text += [np.unique(code[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    own = np.flatnonzero(_distinct(read))
    bad, good = _marking_windows([per_text[i] for i in own], toxic[own]) if toxic[own].any() and not toxic[own].all() else ([], [])
    del per_text
    if not len(bad):
        return flat
    random = np.random.default_rng(0)
    pick = lambda x, n: random.choice(x, min(n, len(x)), replace=False)
    bad = np.concatenate([bad, np.setdiff1d(_disguised(bad, random), good)])
    anchors = np.concatenate([_landmarks(bad, landmarks), pick(good, landmarks // 2)])
    table = _table(anchors)
    values, vectors = np.linalg.eigh(_kernel(anchors, table))
    keep = values > 1e-6 * values.max()
    project = vectors[:, keep] / np.sqrt(values[keep])
    features = lambda code: np.column_stack([_kernel(code, table) @ project, np.ones(len(code))])
    against, x_bad = pick(good, 6000), features(bad)
    for _ in range(rounds):
        x = np.concatenate([x_bad, features(against)])
        y = np.repeat([1.0, -1.0], [len(bad), len(against)])
        w = _fit_linear(x, y, np.where(y > 0, len(against) / len(bad) / 3, 1.0))
        machine = Machine((table @ (project @ w[:-1])).astype(np.float32), float(w[-1]))
        hard = []  # windows of harmless texts that the machine is least sure of
        for i in range(0, len(good), 20_000):
            index, weight, norm = _spread(good[i:i + 20_000])
            margin = (machine.weights[index] @ weight) / norm + machine.bias
            hard.append(good[i:i + 20_000][margin > -0.5])
        against = np.unique(np.concatenate([against, pick(np.concatenate(hard), 6000)]))
    worst = np.concatenate([machine.worst(b) for b in read])
    return _calibrate(machine, worst, toxic)


def _calibrate(machine: Machine, worst: np.ndarray, toxic: np.ndarray) -> Machine:
    """Logistic fit of the label on the worst margin."""
    x, w = np.column_stack([np.clip(worst, -3, 3), np.ones(len(worst))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([3.0, 0.01]), x.T @ (toxic - p) - np.array([3.0, 0.01]) * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Machine(machine.weights, machine.bias, float(w[0]), float(w[1]))


def _score(batches: Iterator[pa.RecordBatch], text: str, machine, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        worst = [machine.value.worst(b) for b in blocks(batch.column(text), NOT_SPACE)]
        score = machine.value.score(np.concatenate(worst or [np.zeros(0)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(score) if f.name == schema.names[-1] else batch.column(f.name) for f in schema], schema=schema)


def score_texts(docs: DataFrame, machine: Machine, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is toxic. NULL and empty texts are scored too."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([f for f in docs.schema if f.name != into] + [StructField(into, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.mapInArrow(partial(_score, text=text, machine=shared, schema=to_arrow_schema(schema)), schema)


def held_out(doc_id: str = "doc_id"):
    """A third of the ids, chosen by checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the rows of one task, in an order of their own."""
    rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
    rows.sort(key=lambda r: (r[0], r[1] or "", r[2]))
    machine = fit([r[1] or "" for r in rows], [r[2] for r in rows])
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(machine)], pa.binary())], ["machine"])


def fit_from_tables(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Machine:
    """Train on up to ``limit`` labelled texts that are not held out, in one task that only sees those."""
    known = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "toxic")
    trained = sample.repartition(1).mapInArrow(_fit_sample, "machine binary").collect()
    return pickle.loads(trained[0][0]) if trained else fit([], [])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, fit_from_tables(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

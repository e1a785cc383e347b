import sys

from corvid.operators.udfs import partition_fold
from corvid.plans import sequences
from corvid.session import ship_by_value

# The fold helper below runs in Python workers; send it by value so
# the tests pass from any working directory.
ship_by_value(sys.modules[__name__])


def _tally_characters(state, batch):
    for line in batch.column(0).to_pylist():
        if line.startswith(">"):
            continue
        for ch in line.upper():
            state[ch] = state.get(ch, 0) + 1


def test_partition_fold_equals_native_and_ignores_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sequence_lines.parquet")
    want = {r.base: r["count"] for r in sequences.base_counts(lines).collect()}
    for parts in (1, 3, 17):
        got = partition_fold(lines.repartition(parts), dict, _tally_characters, "string", ["line"])
        assert {r.key: r.value for r in got.collect()} == want

"""Per-partition state for logic that built-in expressions cannot state.

``partition_fold`` folds state (e.g. a running tally) over a partition's Arrow batches
and emits partial results that a ``groupBy`` merges; the result therefore does not depend
on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_fold(df: DataFrame, init: Callable[[], dict], step: Callable[[dict, object], None],
                   key_type: str, columns: list[str], merge: str = "sum") -> DataFrame:
    """Fold each partition's rows into a dict of key -> number, then merge the dicts.

    ``step(state, batch)`` receives a pyarrow RecordBatch of ``columns`` and
    updates ``state``. Partial dicts are emitted as (key, value) rows and merged
    with a ``groupBy``, so the answer is the same for any partitioning.
    """
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = init()
        for batch in batches:
            step(state, batch)
        if state:
            yield pa.RecordBatch.from_pydict({"key": list(state.keys()),
                                              "value": list(state.values())})

    partial = df.select(*columns).mapInArrow(run, f"key {key_type}, value bigint")
    agg = F.sum("value") if merge == "sum" else F.max("value")
    return partial.groupBy("key").agg(agg.cast("bigint").alias("value"))

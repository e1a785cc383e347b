"""Nested map updates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_map_upsert(nested: Column, outer_keys: list[str], inner_key: str,
                      value: Column) -> Column:
    """Set ``inner[inner_key] = value`` under each listed outer key that already exists.

    Outer keys not present are not created. An existing inner entry is replaced
    (it is filtered out first, because duplicate map keys raise).
    """
    keys = F.array(*[F.lit(k) for k in outer_keys])
    return F.transform_values(
        nested,
        lambda k, inner: F.when(
            F.array_contains(keys, k),
            F.map_concat(F.map_filter(inner, lambda k2, _: k2 != F.lit(inner_key)),
                         F.create_map(F.lit(inner_key), value)),
        ).otherwise(inner),
    )

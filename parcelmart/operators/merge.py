"""Keyed maintenance of warehouse tables.

Parquet has no row-level DELETE or UPDATE, so both operations return the new
table as a DataFrame; the caller writes it to a new location (never over the
files it is reading).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def replace_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str | Sequence[str],
    delete_keys: DataFrame | None = None,
) -> DataFrame:
    """Delete every target row whose key is in the batch, then append the batch.

    Keys need not be unique.  Target rows with a NULL key are never deleted
    (NULL matches nothing), so they accumulate across reruns.  ``delete_keys``
    overrides the set of deleted keys when it differs from the batch's keys.
    """
    keys = _keys(key)
    doomed = (delete_keys if delete_keys is not None else batch).select(*keys)
    doomed = doomed.dropna().distinct()
    kept = target.join(doomed, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, str],
    assign: Mapping[str, str],
) -> DataFrame:
    """``UPDATE target SET col = source.col FROM source WHERE target.k = source.k``.

    ``on`` maps target key columns to source key columns; ``assign`` maps target
    columns to the source columns that overwrite them.  A match overwrites even
    with NULL; unmatched rows keep their values.  Several source rows for one key
    are first reduced to one row holding the greatest value of each column, so
    the result is deterministic.
    """
    src_keys = list(on.values())
    reduced = source.groupBy(*src_keys).agg(
        *[F.max(F.col(s)).alias(f"_new_{t}") for t, s in assign.items()],
        F.lit(True).alias("_matched"),
    )
    cond: Column | None = None
    renamed = reduced
    for i, s in enumerate(src_keys):
        renamed = renamed.withColumnRenamed(s, f"_key_{i}")
    for i, t in enumerate(on.keys()):
        c = target[t] == renamed[f"_key_{i}"]
        cond = c if cond is None else (cond & c)
    joined = target.join(renamed, cond, "left")
    out = []
    for c in target.columns:
        if c in assign:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)

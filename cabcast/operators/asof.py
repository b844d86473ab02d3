"""Nearest as-of join on a numeric key, optionally within groups.

Spark has no public nearest as-of join, so it is composed from built-ins:

1. The left side is reduced to its distinct (group, key) values.  Rows that
   share a key get the same answer, so however large or skewed the left side
   is, the search works on a set bounded by the key domain.
2. Distinct left keys and right rows are tagged and unioned.  Within each
   group, a running ``last(..., ignorenulls)`` over the ascending key order
   finds the nearest right row at or below each left key, and the same over the
   descending order finds the nearest at or above.  Right rows sort before left
   rows on equal keys, so exact matches are seen from both sides.  Frames run
   from unbounded preceding to the current row, which Spark evaluates in one
   pass per partition.
3. The lower neighbour wins unless the upper one is strictly closer, so equal
   distances go to the smaller right key.  There is no distance limit.
4. The answers are joined back to every left row with an equi-join on
   (group, key).  The answer table is small; adaptive execution broadcasts it
   when its measured size allows and otherwise shuffles it, splitting skewed
   partitions of the left side.

Rows with a null key on either side take no part; null group values never
match.  Among right rows with equal keys the one with the smallest payload
is chosen, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY, _SIDE, _ROW = "_asof_key", "_asof_side", "_asof_row"


def nearest_for_keys(
    keys: DataFrame, right: DataFrame, key: str, by: Sequence[str], payload: Sequence[str], match_col: str
) -> DataFrame:
    """For each distinct (by, key) row of ``keys``: ``match_col`` and ``payload`` of the nearest right row."""
    by = list(by)
    row = F.struct(F.col(key).alias(match_col), *[F.col(c) for c in payload])
    right_tagged = right.where(F.col(key).isNotNull()).select(
        *by, F.col(key).alias(_KEY), F.lit(0).alias(_SIDE), row.alias(_ROW)
    )
    row_type = right_tagged.schema[_ROW].dataType
    left_tagged = keys.select(*by, F.col(key).alias(_KEY), F.lit(1).alias(_SIDE), F.lit(None).cast(row_type).alias(_ROW))
    union = left_tagged.unionByName(right_tagged)

    frame = (Window.unboundedPreceding, Window.currentRow)
    upward = Window.partitionBy(*by).orderBy(F.col(_KEY).asc(), F.col(_SIDE).asc(), F.col(_ROW).desc()).rowsBetween(*frame)
    downward = Window.partitionBy(*by).orderBy(F.col(_KEY).desc(), F.col(_SIDE).asc(), F.col(_ROW).desc()).rowsBetween(*frame)
    lower = F.last(_ROW, ignorenulls=True).over(upward)
    upper = F.last(_ROW, ignorenulls=True).over(downward)
    neighbours = union.select(*by, _KEY, _SIDE, lower.alias("_lo"), upper.alias("_hi"))

    lo_gap = F.col(_KEY) - F.col(f"_lo.{match_col}")
    hi_gap = F.col(f"_hi.{match_col}") - F.col(_KEY)
    chosen = (
        F.when(F.col("_lo").isNull(), F.col("_hi"))
        .when(F.col("_hi").isNull(), F.col("_lo"))
        .when(hi_gap < lo_gap, F.col("_hi"))
        .otherwise(F.col("_lo"))
    )
    picked = neighbours.where(F.col(_SIDE) == 1).select(*by, F.col(_KEY).alias(key), chosen.alias("_m"))
    return picked.select(*by, key, F.col(f"_m.{match_col}").alias(match_col), *[F.col(f"_m.{c}").alias(c) for c in payload])


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    by: Sequence[str] = (),
    payload: Sequence[str] | None = None,
    match_col: str = "match_key",
) -> DataFrame:
    """Left rows with a non-null ``key``, each with its nearest right row of the same ``by`` group.

    ``payload`` names the right columns to carry (default: all right columns
    other than ``by`` and ``key``); ``match_col`` holds the matched right key.
    A group without right rows gives null ``match_col`` and payload.
    """
    by = list(by)
    if payload is None:
        payload = [c for c in right.columns if c not in set(by) | {key}]
    payload = list(payload)
    clash = set(payload + [match_col]) & (set(left.columns) - set(by) - {key})
    if clash:
        raise ValueError(f"right payload columns clash with left columns: {sorted(clash)}")
    kept = left.where(F.col(key).isNotNull())
    keys = kept.select(*by, key).distinct()
    answers = nearest_for_keys(keys, right, key, by, payload, match_col)
    return kept.join(answers, on=by + [key], how="left")

"""Many-to-one joins on skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.sources.tables import estimate_size_bytes

MAX_HOT_KEYS = 10_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``facts`` to ``lookup``, which has one row per join key and that key's fact count in ``weight_col``.

    A lookup within Spark's broadcast threshold is broadcast in full. Otherwise, only hot keys, those with more than
    ``1 / max_hot_keys`` of the total weight, are broadcast so their facts avoid a shuffle; there are fewer than
    ``max_hot_keys`` of them. The remaining keys use a shuffle join. Both inputs are then scanned more than once, so
    stage any that are expensive to compute.
    """
    keys = list(keys)
    if (
        estimate_size_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return facts.join(F.broadcast(lookup), keys)
    hot_lookup = F.broadcast(
        lookup.filter(
            F.col(weight_col) > lookup.agg(F.sum(weight_col) / max_hot_keys).scalar()
        )
    )
    return facts.join(hot_lookup, keys).unionByName(
        facts.join(hot_lookup, keys, "left_anti").join(lookup, keys)
    )

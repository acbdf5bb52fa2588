"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import input_sizes

# Row limit for a single broadcast, even when narrow rows take up little space in storage.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_limit(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame, min_threshold: int = 0) -> bool:
    """Whether everything that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds the size of any frame that does not multiply its inputs. Spark's own estimate
    assumes that every join does, so it never broadcasts the result of one ahead of time.
    ``at_least`` raises the limit to so many bytes, unless the session has turned broadcasts off.
    """
    threshold = broadcast_limit(rows)
    threshold = max(threshold, min_threshold) if threshold > 0 else threshold
    return sum(input_sizes(rows)) <= threshold


def prepare_for_skew_join(side: DataFrame) -> DataFrame:
    """Rebalance a large join side so that AQE can split the other side's skewed partitions.

    Spark only optimizes skewed joins when both sides are shuffled for the join itself, which is
    not the case when one is the output of an aggregation or a join on the same key.
    """
    return side if fits_broadcast(side) else side.hint("rebalance")


def lookup(
    rows: DataFrame,
    side: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup table ``side`` that is unique per key and no larger than its inputs.

    Broadcasts ``side`` if its inputs fit the broadcast threshold. Otherwise uses a shuffle join,
    with skewed keys in ``rows`` split across tasks. ``broadcast_bytes`` raises the session's
    threshold for a join whose shuffle would be unusually large.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    side = (
        F.broadcast(side)
        if fits_broadcast(side, broadcast_bytes)
        else prepare_for_skew_join(side)
    )
    if not match_nulls:
        return rows.join(side, join_keys, how)
    key_aliases = {key: f"_side_{key}" for key in join_keys}
    condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
    )
    return rows.join(side.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )

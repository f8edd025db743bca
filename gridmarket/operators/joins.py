"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, step_of
from gridmarket.functions.columns import all_of
from gridmarket.functions.numeric import ceil_div, int_div
from gridmarket.operators.readings import INTERVAL
from gridmarket.session import get_shuffle_partitions
from gridmarket.sources.folders import materialize

# The broadcast tables have only a few narrow columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
NUM_SALTS = 64
PAIRS_PER_TILE = 250_000

_REGION_DAY_KEYS = ("day", "regionid")
_TILE_KEYS = ["key_no", "left_block", "right_block"]


def join_on_interval(
    left: DataFrame,
    right: DataFrame,
    null_safe: bool = False,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Inner join on time and region. Unmatched rows are dropped and duplicate keys multiply rows.

    With ``null_safe``, a null time or region matches another null. A key duplicated on both sides can produce far more
    output rows than input rows, which adaptive query execution (AQE) does not anticipate. Keys are therefore counted
    first, and any key with more than ``pairs_per_tile`` pairs is joined in tiles: each block of its left rows is joined
    to each block of its right rows.
    """
    join_fn = join_null_safe if null_safe else DataFrame.join
    skewed_keys_df = _find_skewed_keys(
        _union_join_keys(left, right, null_safe), pairs_per_tile
    )
    if skewed_keys_df is None:
        return join_fn(left, right, list(INTERVAL))

    unskewed_df = join_fn(
        *(
            join_null_safe(df, skewed_keys_df, INTERVAL, "left_anti")
            for df in (left, right)
        ),
        list(INTERVAL),
    )
    tiled_df = _replicate_to_tiles(left, skewed_keys_df, "left", "right").join(
        _replicate_to_tiles(right, skewed_keys_df, "right", "left").drop(*INTERVAL),
        _TILE_KEYS,
    )
    return unskewed_df.unionByName(tiled_df.drop(*_TILE_KEYS))


def count_join_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the row count ``n_rows`` of ``join_on_interval`` from per-key counts, without running the join."""
    n_pairs = F.sum(F.col("n_left") * F.col("n_right"))
    return _count_rows_per_side(
        _union_join_keys(left, right, null_safe=False), INTERVAL
    ).agg(F.zeroifnull(n_pairs).alias("n_rows"))


def _union_join_keys(left: DataFrame, right: DataFrame, null_safe: bool) -> DataFrame:
    keys_df = left.select(*INTERVAL, F.lit(True).alias("is_left")).union(
        right.select(*INTERVAL, F.lit(False))
    )
    return keys_df if null_safe else keys_df.dropna()


def _count_rows_per_side(keys_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return keys_df.groupBy(*group_keys).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )


def _find_skewed_keys(keys_df: DataFrame, pairs_per_tile: int) -> DataFrame | None:
    """Return the keys exceeding ``pairs_per_tile``, with a ``key_no`` and each side's block count, or None if none do.

    The pair count of a region's whole day is an upper bound for each of its keys. There are 288 times fewer days than
    keys, so days are counted first and only the keys of skewed days are shuffled.
    """
    is_skewed = F.col("n_left") * F.col("n_right") > pairs_per_tile
    dated_df = keys_df.withColumn("day", F.col("settlementdate").try_cast("date"))
    skewed_days_df = (
        _count_rows_per_side(dated_df, _REGION_DAY_KEYS)
        .filter(is_skewed)
        .select(*_REGION_DAY_KEYS)
    )
    if skewed_days_df.isEmpty():
        return None
    candidates_df = join_null_safe(
        dated_df,
        materialize(skewed_days_df, "crowded-days"),
        _REGION_DAY_KEYS,
        "left_semi",
    )
    block_counts = {
        count_col: ceil_div(count_col, math.isqrt(pairs_per_tile))
        for count_col in ("n_left", "n_right")
    }
    skewed_keys_df = _count_rows_per_side(candidates_df, INTERVAL).filter(is_skewed)
    skewed_keys_df = materialize(
        skewed_keys_df.withColumns(
            {**block_counts, "key_no": F.monotonically_increasing_id()}
        ),
        "heavy-keys",
    )
    return None if skewed_keys_df.isEmpty() else skewed_keys_df


def _replicate_to_tiles(
    df: DataFrame, skewed_keys_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row with a skewed key to one block of ``side`` and replicate it to every block of ``other_side``."""
    # Round-robin assignment spreads even exact duplicates. It depends on row order, so materialize it before use.
    block = F.monotonically_increasing_id() % F.col(f"n_{side}")
    assigned_df = materialize(
        join_null_safe(df, skewed_keys_df, INTERVAL).withColumn(f"{side}_block", block),
        "heavy-rows",
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = assigned_df.repartition(n_partitions, *INTERVAL, f"{side}_block")
    replicated_df = partitioned_df.withColumn(
        f"{other_side}_block",
        F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)),
    )
    # An explicit partition count stops AQE from coalescing the small tiles.
    return replicated_df.select(*df.columns, *_TILE_KEYS).repartition(
        n_partitions, *_TILE_KEYS
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality. The join keys appear once in the result."""
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_per_series(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "step",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with a few rows per series, such as fitted models.

    The table grows with the number of series, so it is counted and broadcast only if it is small. Otherwise the join is
    salted with a hash of ``spread_by``, because shuffling by series alone would put a hot series in one task.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def as_of_join_max(
    probes_df: DataFrame, facts_df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the maximum ``fact`` as of each distinct ``(*keys, time_column)`` of ``probes_df``.

    ``facts_df`` has the keys, the time at which each row becomes available and an orderable ``fact``, and must be
    unique on the keys and time. The resulting ``fact`` is null if none was available yet. Probes and facts are unioned
    into one timeline rather than joined. The running maximum is partitioned by day, and each day is seeded with the
    maximum of all prior days.
    """
    day = int_div(step_of(time_column), STEPS_PER_DAY).alias("day")
    fact_events_df = facts_df.select(*keys, time_column, day, "fact")
    probe_events_df = (
        probes_df.select(*keys, time_column)
        .distinct()
        .select("*", day, F.lit(True).alias("is_probe"))
    )
    timeline_df = fact_events_df.unionByName(probe_events_df, allowMissingColumns=True)

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = timeline_df.groupBy("day", *keys).agg(
        F.max(F.max("fact")).over(prior_days_window).alias("fact")
    )
    # A seed row has a null time, so it sorts first within its day; a probe sorts after a fact with the same time.
    intraday_window = (
        Window.partitionBy("day", *keys)
        .orderBy(time_column, "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded_df = timeline_df.unionByName(seeds_df, allowMissingColumns=True)
    return (
        seeded_df.withColumn("fact", F.max("fact").over(intraday_window))
        .filter("is_probe")
        .select(*keys, time_column, "fact")
    )


def pair_group_members(
    df: DataFrame, keys: Sequence[str], member_column: str, value_column: str
) -> DataFrame:
    """Return every pair of members within each group, as structs ``a`` and ``b`` in member order.

    This is intended for pairwise results over a small set, such as the regions of one network or the forecasting
    models. ``df`` must be unique on ``(*keys, member_column)`` so that duplicates cannot inflate a group. Aggregate the
    result immediately, so the pairs are partially aggregated in the task that generates them and are never shuffled.
    """
    groups_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(member_column, value_column))).alias(
            "members"
        )
    )
    exploded_df = groups_df.select("*", F.posexplode("members").alias("index", "a"))
    return exploded_df.select(
        *keys,
        "a",
        F.explode(F.slice("members", F.col("index") + 2, F.size("members"))).alias("b"),
    )

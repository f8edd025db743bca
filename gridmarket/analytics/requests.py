"""Batch processing of analysts' energy requests: compute their results and plan downloads of missing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.analytics.energy import GROUPINGS, INTERVAL_STEPS, energy_mwh
from gridmarket.functions.clock import (
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    bucket_start,
    step_of,
    step_to_timestamp,
    year_month,
)
from gridmarket.functions.numeric import ceil_div, int_div
from gridmarket.functions.parsing import (
    ISO_TIMESTAMP_PATTERN,
    SLASH_TIMESTAMP_PATTERN,
    try_parse_time,
)
from gridmarket.operators.joins import join_per_series
from gridmarket.operators.readings import REGION_KEYS, filter_valid_versions
from gridmarket.session import get_shuffle_partitions
from gridmarket.sources.folders import materialize, write_table

# Four hours of steps fit in a 64-bit bitmask, and a four-hour block never crosses a month boundary.
_STEPS_PER_BITMASK = 4 * STEPS_PER_HOUR
_STEPS_PER_RANGE_BIN = 32 * STEPS_PER_DAY


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` step covered, the bucket ``width``, and the ``reason`` if a request is invalid."""
    interval_code = F.col("interval_code")
    parsed = requests.withColumns(
        {
            "first": step_of(
                try_parse_time(
                    "date_start", [ISO_TIMESTAMP_PATTERN, SLASH_TIMESTAMP_PATTERN]
                )
            )
            + 1,
            "last": step_of(
                try_parse_time(
                    "date_end", [ISO_TIMESTAMP_PATTERN, SLASH_TIMESTAMP_PATTERN]
                )
            ),
            "width": F.coalesce(
                *(
                    F.when(interval_code == name, steps)
                    for name, steps in INTERVAL_STEPS.items()
                )
            ),
        }
    )
    reason = (
        F.when(F.isnull("first"), "bad_start")
        .when(F.isnull("last"), "bad_end")
        .when(F.isnull("width"), "unknown_interval")
        .when(
            F.isnull("primary_grouping") | ~F.col("primary_grouping").isin(*GROUPINGS),
            "unknown_grouping",
        )
        .when(F.col("first") > F.col("last"), "empty_period")
    )
    return parsed.withColumn("reason", reason)


def compute_requested_energy(
    requests: DataFrame, demand: DataFrame, networks: DataFrame, output_dir: str
) -> DataFrame:
    """Compute energy per request, time bucket and group.

    Invalid requests are written to ``<output_dir>/invalid_requests`` with a rejection reason.

    Readings are pre-aggregated once per bucket width and shared by all requests; only the partial buckets at either end
    of a request use individual readings. Joining requests to the aggregates on region and day makes this an equi-join
    whose cost scales with the output size.
    """
    parsed = parse_requests(requests)
    invalid = parsed.filter("reason is not null").select(*requests.columns, "reason")
    write_table(invalid, f"{output_dir}/invalid_requests")

    readings = materialize(
        demand.select(*REGION_KEYS, "step", "reading"), "demand-readings"
    )
    # Clamp requests to each region's available range so that a mistyped year does not explode into days with no data.
    region_bounds = readings.groupBy(*REGION_KEYS).agg(
        F.min("step").alias("first_held"), F.max("step").alias("last_held")
    )
    first_day = ceil_div(F.greatest("first", "first_held"), STEPS_PER_DAY)
    last_day = ceil_div(F.least("last", "last_held"), STEPS_PER_DAY)
    segments = _split_at_bucket_edges(
        _expand_to_regions(parsed.filter("reason is null"), networks)
    )
    daily_segments = (
        join_per_series(
            segments,
            materialize(region_bounds, "histories"),
            REGION_KEYS,
            spread_by="request_id",
        )
        .filter(first_day <= last_day)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
    )
    group_name = F.when(
        F.col("primary_grouping") == "network", F.col("network")
    ).otherwise(F.col("regionid"))
    interval_start = step_to_timestamp(bucket_start("step", F.col("width")))
    return (
        daily_segments.join(
            _aggregate_buckets(readings).hint("merge"), ["day", "grain", *REGION_KEYS]
        )
        .filter(F.col("step").between(F.col("first"), F.col("last")))
        .groupBy(
            "request_id",
            interval_start.alias("interval_start"),
            group_name.alias("group_name"),
        )
        .agg(energy_mwh(), F.sum("n").alias("n_readings"))
    )


def build_fetch_plan(
    requests: DataFrame, demand_rows: DataFrame, networks: DataFrame
) -> DataFrame:
    """Summarize the requested intervals and those missing from the demand table, per region and month.

    Requested and available intervals are encoded as four-hour bitmasks. A bitwise OR deduplicates overlapping requests
    and repeated rows before the shuffle, so the comparison is a single join on 1/48 of the rows. Requests are first
    split into range bins of about a month, so one with a mistyped year is processed in full and spread across all tasks.
    """
    word_start = F.col("word") * _STEPS_PER_BITMASK
    ranges = _expand_to_regions(
        parse_requests(requests).filter("first <= last"), networks
    ).select(*REGION_KEYS, "first", "last")
    low_bit = F.greatest(F.col("first") - word_start, F.lit(0))
    high_bit = F.least(F.col("last") - word_start, F.lit(_STEPS_PER_BITMASK - 1))
    requested_masks = (
        _split_into_range_bins(ranges)
        .withColumn(
            "word",
            F.explode(
                F.sequence(
                    int_div("first", _STEPS_PER_BITMASK),
                    int_div("last", _STEPS_PER_BITMASK),
                )
            ),
        )
        .groupBy("word", *REGION_KEYS)
        .agg(F.bit_or(_bit_mask(high_bit + 1) - _bit_mask(low_bit)).alias("wanted"))
    )
    available_masks = (
        filter_valid_versions(demand_rows, "totaldemand")
        .groupBy(int_div("step", _STEPS_PER_BITMASK).alias("word"), *REGION_KEYS)
        .agg(F.bit_or(_bit_mask(F.col("step") % _STEPS_PER_BITMASK)).alias("held"))
    )
    missing = F.nullifzero(
        F.col("wanted").bitwiseAND(F.bitwise_not(F.zeroifnull("held")))
    )
    return (
        requested_masks.join(available_masks, ["word", *REGION_KEYS], "left")
        .groupBy(*REGION_KEYS, year_month(step_to_timestamp(word_start)).alias("ym"))
        .agg(
            F.sum(F.bit_count("wanted")).alias("n_wanted"),
            F.zeroifnull(F.sum(F.bit_count(missing))).alias("n_missing"),
            step_to_timestamp(
                F.min(word_start + _highest_set_bit(missing.bitwiseAND(-missing)))
            ).alias("first_missing"),
            step_to_timestamp(F.max(word_start + _highest_set_bit(missing))).alias(
                "last_missing"
            ),
        )
    )


def _split_into_range_bins(ranges: DataFrame) -> DataFrame:
    start = F.col("stretch") * _STEPS_PER_RANGE_BIN
    bin_ids = F.sequence(
        int_div("first", _STEPS_PER_RANGE_BIN), int_div("last", _STEPS_PER_RANGE_BIN)
    )
    binned = ranges.withColumn("stretch", F.explode(bin_ids))
    binned = binned.withColumns(
        {
            "first": F.greatest("first", start),
            "last": F.least("last", start + _STEPS_PER_RANGE_BIN - 1),
        }
    )
    # An explicit partition count stops AQE from coalescing these small partitions before their rows are exploded.
    return binned.distinct().repartition(
        get_shuffle_partitions(ranges.sparkSession), "stretch", *REGION_KEYS
    )


def _expand_to_regions(requests: DataFrame, networks: DataFrame) -> DataFrame:
    is_requested = F.isnull("regionids") | F.array_contains(
        "regionids", F.col("regionid")
    )
    return requests.join(networks, "network").filter(is_requested).drop("regionids")


def _aggregate_buckets(readings: DataFrame) -> DataFrame:
    """Compute the sum and count ``n`` of readings per bucket at each width (``grain``), keyed by its last step."""
    grain = F.col("grain")
    return (
        readings.withColumn(
            "grain",
            F.explode(F.lit([steps for steps in INTERVAL_STEPS.values() if steps > 1])),
        )
        .groupBy(
            *REGION_KEYS, grain, (bucket_start("step", grain) + grain).alias("step")
        )
        .agg(F.sum("reading").alias("reading"), F.count("*").alias("n"))
        .unionByName(readings.withColumns({"grain": F.lit(1), "n": F.lit(1)}))
        .withColumn("day", ceil_div("step", STEPS_PER_DAY))
    )


def _split_at_bucket_edges(requests: DataFrame) -> DataFrame:
    """Split each request into up to three segments: a partial head, a body of full buckets and a partial tail.

    ``grain`` is the bucket width for the body, and one step for the head and tail.
    """
    first = F.col("first")
    last = F.col("last")
    width = F.col("width")
    unit_grain = F.lit(1)
    head_end = F.least(ceil_div(first - 1, width) * width, last)
    body_end = F.greatest(int_div(last, width) * width, head_end)
    segments = [
        F.struct(start.alias("first"), end.alias("last"), grain.alias("grain"))
        for start, end, grain in (
            (first, head_end, unit_grain),
            (head_end + 1, body_end, width),
            (body_end + 1, last, unit_grain),
        )
    ]
    passthrough_cols = [
        "request_id",
        "network",
        "primary_grouping",
        "width",
        *REGION_KEYS,
    ]
    return requests.select(*passthrough_cols, F.inline(F.array(*segments))).filter(
        first <= last
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _highest_set_bit(mask: Column) -> Column:
    return F.length(F.bin(mask)) - 1

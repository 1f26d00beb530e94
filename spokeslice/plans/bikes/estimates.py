"""Approximate trip statistics from sketches whose size does not grow with the number of trips or routes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    split,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.wallclock import seconds_between
from spokeslice.plans.bikes.trips import (
    ROUTE_KEY,
    deduplicate_trips,
    has_positive_duration,
    is_casual,
    with_scheme_id,
)

# A frequent-items sketch of m counters overcounts by at most 3.5 / m of all rows. Setting m to this value divided by
# the reporting threshold keeps the error under a tenth of the threshold.
_COUNTERS_PER_SHARE = 40


def duration_quantiles(
    trips: DataFrame,
    stations: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles in whole seconds per scheme and rider type, within a relative ``rank_error``."""
    seconds = floor(seconds_between("started_at", "ended_at")).cast("bigint")
    quantiles = percentile_approx(
        seconds, [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        with_scheme_id(
            deduplicate_trips(trips.filter(has_positive_duration())), stations
        )
        .groupBy(
            "scheme_id",
            when(is_casual(), "casual").otherwise("member").alias("rider_kind"),
        )
        .agg(
            count("*").alias("trips"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "approx_seconds"))
        .select("scheme_id", "rider_kind", "pct", "trips", "approx_seconds")
    )


def frequent_routes(
    trips: DataFrame, stations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every route with at least ``min_share`` of its scheme's trips, and none below half that threshold."""
    heavy_hitters = call_function(
        "approx_top_k",
        concat_ws(" ", *ROUTE_KEY),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(_COUNTERS_PER_SHARE / min_share)),
    )
    station_ids = split("item", " ").cast("array<bigint>")
    return (
        with_scheme_id(
            deduplicate_trips(trips.filter(all_not_null(*ROUTE_KEY))), stations
        )
        .groupBy("scheme_id")
        .agg(count("*").alias("scheme_trips"), heavy_hitters.alias("heaviest"))
        .select("scheme_id", "scheme_trips", inline("heaviest"))
        .filter(col("count") >= 0.75 * min_share * col("scheme_trips"))
        .select(
            station_ids[0].alias("origin_id"),
            station_ids[1].alias("destination_id"),
            "scheme_id",
            col("count").alias("approx_trips"),
            "scheme_trips",
        )
    )

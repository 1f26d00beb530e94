"""Trip-level analyses. A route is a directed pair of stations, and a trip belongs to its origin station's scheme."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    greatest,
    hour,
    inline,
    lit,
    min_by,
    mode,
    size,
    struct,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide
from spokeslice.functions.wallclock import date_of, is_weekend, seconds_between
from spokeslice.operators.quantiles import median, value_ranks
from spokeslice.operators.ranking import top_per_group, drop_exact_duplicates
from spokeslice.operators.running import with_running_sum
from spokeslice.operators.timelines import concurrency_at_starts
from spokeslice.runtime.intermediates import materialise

ROUTE_KEY = ["origin_id", "destination_id"]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Drop duplicate trip records. Filter first: predicates cannot be pushed down through this step to the scan."""
    return drop_exact_duplicates(trips, ["trip_id"])


def with_scheme_id(
    trips: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the origin's ``scheme_id``. A left join keeps trips from unknown stations, with a null scheme."""
    return trips.join(
        stations.select(col("station_id").alias("origin_id"), "scheme_id"),
        "origin_id",
        how,
    )


def has_positive_duration() -> Column:
    return col("ended_at") > col("started_at")


def is_casual() -> Column:
    """Return true for casual riders. Only members have a rider id."""
    return col("rider_id").isNull()


def get_top_routes(trips: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Return each scheme's top ``k`` routes by trip count, with their casual rider share and exact median duration."""
    trips_with_route = deduplicate_trips(trips.filter(all_not_null(*ROUTE_KEY)))
    counts = trips_with_route.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"), avg(is_casual().cast("int")).alias("casual_share")
    )
    ranked = top_per_group(
        with_scheme_id(counts, stations, "left"),
        ["scheme_id"],
        [desc("trips"), *ROUTE_KEY],
        k,
    )
    top_routes = materialise(ranked, "leading-routes")

    top_route_trips = deduplicate_trips(
        trips.filter(has_positive_duration()).join(top_routes, ROUTE_KEY, "left_semi")
    )
    durations = value_ranks(
        top_route_trips, ROUTE_KEY, seconds_between("started_at", "ended_at")
    )
    medians = durations.groupBy(*ROUTE_KEY).agg((median() / 60).alias("median_minutes"))
    return top_routes.join(medians, ROUTE_KEY, "left").select(
        "scheme_id", "place", *ROUTE_KEY, "trips", "casual_share", "median_minutes"
    )


def _to_station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events. Each is kept even if the other has a null station or time."""

    def build_event(id_col: str, ts_col: str, is_arrival: bool) -> Column:
        return struct(
            col(id_col).alias("station_id"),
            col(ts_col).alias("at"),
            lit(is_arrival).alias("arrives"),
        )

    events = array(
        build_event("origin_id", "started_at", False),
        build_event("destination_id", "ended_at", True),
    )
    return (
        deduplicate_trips(trips)
        .select(inline(events))
        .filter(all_not_null("station_id", "at"))
    )


def compute_station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour of the day; ``running_net`` is net inflow since midnight."""
    return (
        _to_station_events(trips)
        .groupBy("station_id", hour("at").alias("hour_of_day"))
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn(
            "running_net",
            F.sum("net_flow").over(
                Window.partitionBy("station_id").orderBy("hour_of_day")
            ),
        )
    )


def _compute_daily_stock_requirements(trips: DataFrame) -> DataFrame:
    """Compute the ``bikes`` and free ``docks`` that each station required at the start of each active day."""
    grouped_events = _to_station_events(trips).groupBy(
        "station_id", date_of("at").alias("day"), "at"
    )
    changes = grouped_events.agg(
        F.sum(when(col("arrives"), 1).otherwise(-1)).alias("change")
    )
    requirements = {"bikes": -F.min("gained"), "docks": F.max("gained")}
    return (
        with_running_sum(
            changes, ["station_id", "day"], ["at"], hour("at"), {"gained": "change"}
        )
        .groupBy("station_id", "day")
        .agg(
            *[
                greatest(requirement, lit(0)).alias(name)
                for name, requirement in requirements.items()
            ]
        )
    )


def _discrete_percentile(share_of_days: float, column: str) -> Column:
    return expr(
        f"percentile_disc({float(share_of_days)}) WITHIN GROUP (ORDER BY {column})"
    ).cast("bigint")


def compute_stock_requirements(
    trips: DataFrame, share_of_days: float = 0.9
) -> DataFrame:
    """Compute the bikes and free docks that each station requires at the start of a day to meet all demand.

    The ``usual_*`` columns cover ``share_of_days`` of its active days, and the ``most_*`` columns cover all of them.
    """
    aggs = [count("*").alias("active_days")]
    for name in ("bikes", "docks"):
        aggs += [
            _discrete_percentile(share_of_days, name).alias(f"usual_{name}"),
            F.max(name).alias(f"most_{name}"),
        ]
    return _compute_daily_stock_requirements(trips).groupBy("station_id").agg(*aggs)


def compute_dock_shortfalls(
    trips: DataFrame, docks: DataFrame, share_of_days: float = 0.9
) -> DataFrame:
    """Compute each station's dock shortfall. If a day's stock range exceeds capacity, no starting stock is sufficient.

    ``usual_swing`` is the ``share_of_days`` quantile of that range over active days, and ``docks_to_add`` is the extra
    capacity needed to cover it. If the dock count is missing or negative, it and the columns derived from it are null.
    """
    return (
        _compute_daily_stock_requirements(trips)
        .select("station_id", (col("bikes") + col("docks")).alias("swing"))
        .join(docks.filter(col("docks") >= 0), "station_id", "left")
        .groupBy("station_id", "docks")
        .agg(
            count("*").alias("active_days"),
            F.sum((col("swing") > col("docks")).cast("int")).alias("days_too_small"),
            _discrete_percentile(share_of_days, "swing").alias("usual_swing"),
        )
        .withColumn("docks_to_add", greatest("usual_swing", "docks") - col("docks"))
    )


def bikes_in_use_peak(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per scheme and day, including trips started on earlier days."""
    valid_trips = with_scheme_id(
        deduplicate_trips(trips.filter(has_positive_duration())), stations
    )
    return (
        concurrency_at_starts(
            valid_trips, ["scheme_id"], "started_at", "ended_at", lit(1)
        )
        .groupBy("scheme_id", date_of("at").alias("ride_date"))
        .agg(
            F.sum("started").alias("trips"),
            F.max("load").alias("peak_in_use"),
            min_by("at", struct(-col("load"), "at")).alias("peak_at"),
        )
    )


def find_commuters(
    trips: DataFrame, min_days: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find members whose top weekday route covers at least ``min_days`` days and ``min_share`` of their weekday trips.

    Round trips are excluded. ``usual_hour`` is the member's most frequent departure hour on that route.
    """
    is_one_way = col("origin_id") != col("destination_id")
    routes = (
        deduplicate_trips(
            trips.filter(
                all_not_null("rider_id") & is_one_way & ~is_weekend("started_at")
            )
        )
        .groupBy("rider_id", *ROUTE_KEY)
        .agg(
            count("*").alias("route_trips"),
            size(collect_set(date_of("started_at"))).cast("bigint").alias("route_days"),
            mode(hour("started_at"), deterministic=True).alias("usual_hour"),
        )
    )
    route_struct = struct(*ROUTE_KEY, "route_trips", "route_days", "usual_hour")
    return (
        routes.groupBy("rider_id")
        .agg(
            min_by(route_struct, struct(-col("route_trips"), *ROUTE_KEY)).alias("main"),
            safe_divide(F.max("route_trips"), F.sum("route_trips")).alias(
                "route_share"
            ),
        )
        .select("rider_id", "main.*", "route_share")
        .filter((col("route_days") >= min_days) & (col("route_share") >= min_share))
        .select(
            "rider_id",
            *ROUTE_KEY,
            "route_trips",
            "route_days",
            "route_share",
            "usual_hour",
        )
    )

"""Filter web captures against the blocklist that was in effect at fetch time, using only built-in functions.

The blocklist is a change log with these columns:

- ``pattern``: a host, which also matches its subdomains, and an optional path, which matches everything below it;
- ``action``: ``block``, ``allow`` (an exception to a broader block) or ``remove`` (deletes the pattern from the list);
- ``effective_at`` and the nullable ``expires_at``;
- ``category``: why the pattern is listed.

Captures and intervals are unioned into one timeline per pattern instead of range-joined, and sorted in hourly buckets.
This keeps the work linear and evenly distributed, even for a hot host whose entry changes often.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    to_date,
    trim,
    try_url_decode,
    when,
)

from spokeslice.functions.columns import all_not_null, first_matching_label
from spokeslice.functions.wallclock import hour_start
from spokeslice.llm.documents import unpack_rows
from spokeslice.llm.tasks import stored
from spokeslice.operators.running import with_nearest_values
from spokeslice.operators.skew import join_summary

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

# An optional scheme and user, the host (a name or a bracketed IPv6 address), an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^\s:/?#]++)(?::\d*)?"
    r"(?=[/?#]|\s*$)([^?#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|\d+\.\d+\.\d+\.\d+)$"


def _resolve_dot_segments(segments: Column) -> Column:
    """Resolve '..' segments so that path traversal through an allowed path cannot bypass a block."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)


def _parse_url(url_column: str) -> dict[str, Column]:
    """Parse a URL into lowercase host ``labels`` (empty if there is no host) and decoded path ``segments``."""
    host = lower(regexp_extract(url_column, _URL_PATTERN, 1))
    path = rtrim(regexp_extract(url_column, _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return {
        "labels": when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
            array_remove(split(host, r"\."), "")
        ),
        "segments": _resolve_dot_segments(
            array_remove(array_remove(split(decoded, "/"), ""), ".")
        ),
    }


def _build_url_pattern(labels: Column | str, segments: Column | str) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments).alias("pattern")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval, from ``valid_from`` to ``valid_until`` (exclusive, null if open-ended).

    An entry ends when it expires or the next one for its pattern takes effect, so the intervals of a pattern never
    overlap. Entries without a host, a start time or a known action are dropped. Ties on the start time are broken by
    highest action precedence, then latest expiry, then the category that sorts last.
    """
    precedence = (
        array_position(lit(ACTIONS), lower(trim("action")))
        .cast("int")
        .alias("strength")
    )
    rule = struct(
        precedence,
        col("expires_at").isNull().alias("lasting"),
        "expires_at",
        "category",
    )
    changes = (
        entries.withColumns(_parse_url("pattern"))
        .filter(
            (size("labels") > 0) & (precedence > 0) & col("effective_at").isNotNull()
        )
        .groupBy(
            _build_url_pattern("labels", "segments"),
            struct(
                size("labels").alias("labels"), size("segments").alias("segments")
            ).alias("depth"),
            to_date("effective_at").alias("day"),
            col("effective_at").alias("valid_from"),
        )
        .agg(F.max(rule).alias("terms"))
    )
    day_starts = changes.groupBy("pattern", "day").agg(
        F.min("valid_from").alias("opening")
    )
    day_starts = day_starts.withColumn(
        "opening", lead("opening").over(Window.partitionBy("pattern").orderBy("day"))
    )
    next_start_in_day = lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    intervals = changes.join(day_starts, ["pattern", "day"]).select(
        "pattern",
        "depth",
        "valid_from",
        least("terms.expires_at", coalesce(next_start_in_day, "opening")).alias(
            "valid_until"
        ),
        element_at(lit(ACTIONS), col("terms.strength")).alias("action"),
        "terms.category",
    )
    return intervals.filter(
        (col("action") != "remove") & _is_unexpired_at(col("valid_from"))
    )


def _is_unexpired_at(timestamp: Column) -> Column:
    return coalesce(timestamp < col("valid_until"), lit(True))


def _join_active_intervals(intervals: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each ``pattern`` and ``fetched_at`` to the latest interval started by then, unless it has expired."""
    interval = struct("valid_from", "valid_until", "depth", "action", "category").alias(
        "interval"
    )
    timeline = (
        intervals.select("pattern", col("valid_from").alias("fetched_at"), interval)
        .unionByName(lookups, allowMissingColumns=True)
        .groupBy(*lookups.columns)
        .agg(F.max("interval").alias("interval"))
    )
    filled = with_nearest_values(
        timeline, ["pattern"], "fetched_at", ["interval"], hour_start("fetched_at")
    )
    latest = filled.filter(all_not_null("previous_interval")).select(
        *lookups.columns, "previous_interval.value.*"
    )
    return latest.filter(_is_unexpired_at(col("fetched_at")))


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into every pattern that would match it, up to the maximum depth ever listed."""
    max_labels, max_segments = intervals.agg(
        F.max("depth.labels"), F.max("depth.segments")
    ).first()
    domain = F.slice("labels", -col("n_labels"), col("n_labels"))
    return (
        captures.withColumns(_parse_url("url"))
        .filter(all_not_null("url", "fetched_at") & (size("labels") > 0))
        .withColumn(
            "n_labels",
            explode(sequence(lit(1), least(size("labels"), lit(max_labels or 1)))),
        )
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size("segments"), lit(max_segments or 0)))),
        )
        .select(
            *captures.columns,
            _build_url_pattern(domain, F.slice("segments", 1, col("n_segments"))),
        )
    )


def with_url_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the matching blocklist entry to each capture, based on its ``url`` and ``fetched_at``.

    Among the entries in effect at fetch time, the longest host match wins, then the longest path match. The verdict
    is ``blocked`` or ``allowed`` according to that entry, ``unlisted`` if none matches, ``invalid`` if the URL is null
    or has no host, and ``undated`` if the fetch time is null. Scheme, user, port, query and fragment are ignored.

    Also adds ``pattern``, ``category`` and ``valid_from``, overwriting columns with those four names. Duplicate
    captures are preserved, duplicate entries count once, and an empty blocklist leaves everything unlisted.
    """
    join_keys = ["url", "fetched_at"]
    intervals = stored(validity_intervals(entries), "validity-intervals")
    candidates = _candidate_patterns(captures.select(*join_keys), intervals)
    listed = intervals.select("pattern").distinct()
    lookups = stored(
        join_summary(candidates, listed, ["pattern"]).distinct(), "listed-captures"
    )
    best_matches = (
        lookups.join(
            _join_active_intervals(intervals, lookups.select("pattern", "fetched_at")),
            ["pattern", "fetched_at"],
        )
        .groupBy(*join_keys)
        .agg(
            F.max(struct("depth", "action", "pattern", "category", "valid_from")).alias(
                "ruling"
            )
        )
    )
    verdict = first_matching_label(
        {
            "invalid": col("url").isNull() | (size(_parse_url("url")["labels"]) == 0),
            "undated": col("fetched_at").isNull(),
            "blocked": col("ruling.action") == "block",
            "allowed": col("ruling.action") == "allow",
        },
        otherwise="unlisted",
    )
    joined = join_summary(
        captures.select(*join_keys, struct("*").alias("row")),
        best_matches,
        join_keys,
        "left",
    )
    match_columns = {
        name: f"ruling.{name}" for name in ("pattern", "category", "valid_from")
    }
    return unpack_rows(joined, {"verdict": verdict, **match_columns})

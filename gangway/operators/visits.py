"""Clickstream analysis: debouncing, sessionization, page transitions and the booking funnel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from gangway.functions.clock import seconds_between, shift_timestamp
from gangway.functions.urls import (
    BOOKING_STEPS,
    CONFIRMATION_PAGE,
    DATES_PAGE,
    SITE_PAGES,
    selection_from_url,
    page_of,
)
from gangway.primitives.timeline import SLICE, Timeline

DEBOUNCE_WAIT = timedelta(milliseconds=250)
VISIT_GAP = timedelta(minutes=30)
HEAVY_CLIENT_MIN_SHARE = 0.005

# Synthetic visit states that do not correspond to a site page.
START, OTHER, EXIT = "start", "other", "exit"

_DWELL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _build_browser_timeline(requests: DataFrame, *columns: Column) -> Timeline:
    """Build a request timeline per non-null `client_id`, keeping only the ids, timestamp and `columns`."""
    client_requests = requests.where(isnotnull("client_id")).select(
        "client_id", "ts", "request_id", *columns
    )
    return Timeline(client_requests, ["client_id"], ["ts", "request_id"])


def _is_after_gap(gap: timedelta) -> Column:
    return shift_timestamp("previous.ts", gap) <= col("ts")


def debounce_events(
    events: DataFrame, key: str, id_col: str, wait: timedelta, immediate: bool = False
) -> DataFrame:
    """Keep the last event of each burst, or the first if `immediate` is set.

    A burst is a run of events with the same key, each less than `wait` after the previous one.
    """
    prefix = "first" if immediate else "last"
    bursts = Timeline(events, [key], ["ts", id_col]).runs(_is_after_gap(wait))
    return bursts.select(
        [
            key if name == key else col(f"{prefix}_{name}").alias(name)
            for name in events.columns
        ]
    )


def debounce_requests(
    requests: DataFrame, wait: timedelta = DEBOUNCE_WAIT
) -> DataFrame:
    """Return one row per burst of rapid requests from a browser, with its first and last request."""
    bursts = _build_browser_timeline(requests).runs(_is_after_gap(wait))
    return bursts.selectExpr(
        "first_request_id",
        "client_id",
        "first_ts",
        "last_request_id",
        "last_ts",
        "length AS requests",
    )


def to_bursts(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request burst, using the output schema of `debounce_requests`."""
    return requests.selectExpr(
        "request_id AS first_request_id",
        "client_id",
        "ts AS first_ts",
        "request_id AS last_request_id",
        "ts AS last_ts",
        "1L AS requests",
    )


def merge_bursts(bursts: DataFrame, wait: timedelta = DEBOUNCE_WAIT) -> DataFrame:
    """Merge a browser's consecutive bursts that are less than `wait` apart. The input must be deduplicated."""
    timeline = Timeline(
        bursts, ["client_id"], ["first_ts", "first_request_id"], has_copies=False
    )
    merged = timeline.runs(
        shift_timestamp("previous.last_ts", wait) <= col("first_ts"),
        F.sum("requests").alias("requests"),
    )
    source_cols = [
        name if name in ("client_id", "requests") else f"{name.split('_')[0]}_{name}"
        for name in bursts.columns
    ]
    return merged.select(source_cols).toDF(*bursts.columns)


def visit_sessions(requests: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each browser's requests into one row per visit, with `gap` as the inactivity timeout."""
    page = page_of("url")
    destination = when(page == DATES_PAGE, selection_from_url("url", "destination"))
    visits = _build_browser_timeline(
        requests, page.alias("page"), destination.alias("destination")
    ).runs(
        _is_after_gap(gap),
        count_distinct("destination").alias("destinations"),
        bool_or(col("page").eqNullSafe(CONFIRMATION_PAGE)).alias("confirmed"),
    )
    return visits.selectExpr(
        "first_request_id",
        "client_id",
        "first_ts AS started_at",
        "last_ts AS ended_at",
        "length AS requests",
        "first_page AS entry_page",
        "last_page AS exit_page",
        "destinations",
        "confirmed",
    )


def build_page_timeline(requests: DataFrame) -> Timeline:
    """Build a timeline of each known browser's requests and their `page`. Unrecognized pages map to `OTHER`."""
    page = page_of("url")
    return _build_browser_timeline(
        requests, when(page.isin(*SITE_PAGES), page).otherwise(OTHER).alias("page")
    )


def extract_page_moves(timeline: Timeline, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return `from_page`, `to_page` and `dwell` in seconds for each request from `build_page_timeline`.

    The first request of a visit transitions from `START` and has a null dwell time.
    """
    is_same_visit = ~_is_after_gap(gap)
    return timeline.scan(earlier={"previous": struct("ts", "page")}).select(
        "client_id",
        when(is_same_visit, col("previous.page")).otherwise(START).alias("from_page"),
        col("page").alias("to_page"),
        when(is_same_visit, seconds_between("previous.ts", "ts")).alias("dwell"),
    )


def page_transitions(transitions: DataFrame) -> DataFrame:
    """Count the transitions between each pair of pages, including entries and exits.

    A page's exits are derived from the counts, as inbound minus outbound transitions.
    """
    transition_counts = (
        transitions.groupBy("from_page", "to_page")
        .count()
        .selectExpr(
            f"stack(3, from_page, to_page, count, to_page, '{EXIT}', count, from_page, '{EXIT}', -count)"
            " AS (from_page, to_page, moves)"
        )
    )
    return (
        transition_counts.repartition("from_page")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
        .where("moves > 0")
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
        )
    )


def compute_dwell_quantiles(transitions: DataFrame) -> DataFrame:
    """Compute each page's approximate p50, p90 and p99 dwell time (the time until the visit's next request)."""
    quantiles = percentile_approx(
        "dwell", list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        transitions.where(isnotnull("dwell"))
        .groupBy(col("from_page").alias("page"))
        .agg(
            count("*").alias("dwells"),
            *[quantiles[i].alias(name) for i, name in enumerate(_DWELL_QUANTILES)],
        )
    )


def _count_completed_steps(page_views: DataFrame) -> DataFrame:
    """Count the booking steps that each browser completed in order, given its sliced timeline.

    Each slice is summarized as one number per step: how many steps must be complete before the slice
    for that step to be complete by its end. The summaries are then folded in slice order.
    """
    steps = range(1, len(BOOKING_STEPS) + 1)
    slice_window = Window.partitionBy(SLICE, "client_id").orderBy("ts", "request_id")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    page_views = page_views.where("step > 0").withColumn(
        "needs_1", when(col("step") == 1, 0)
    )
    for step in steps[1:]:
        required_steps = least(
            lit(step - 1), F.min(f"needs_{step - 1}").over(running_window)
        )
        page_views = page_views.withColumn(
            f"needs_{step}", when(col("step") == step, required_steps)
        )
    slices = page_views.groupBy(SLICE, "client_id").agg(
        array([F.min(f"needs_{step}") for step in steps]).alias("needs")
    )

    def apply_slice(completed: Column, summary: Column) -> Column:
        return greatest(
            completed,
            *[when(summary["needs"][step - 1] <= completed, step) for step in steps],
        )

    summaries = sort_array(collect_list(struct(SLICE, "needs")))
    return slices.groupBy("client_id").agg(
        aggregate(summaries, lit(0), apply_slice).alias("done")
    )


def compute_funnel_progress(timeline: Timeline) -> DataFrame:
    """Count the steps `done` in order by each browser with a booking page in the output of `build_page_timeline`."""
    step = array_position(lit(list(BOOKING_STEPS)), col("page")).cast("int")
    return timeline.by_slice(
        lambda page_views: _count_completed_steps(page_views.withColumn("step", step))
    )


def booking_funnel(progress: DataFrame) -> DataFrame:
    """Aggregate `compute_funnel_progress` output into browser counts and step-to-step conversion rates."""
    reached_counts = [count_if(col("done") > i) for i in range(len(BOOKING_STEPS))]
    steps = [
        struct(
            lit(i + 1).alias("step"),
            lit(page).alias("page"),
            reached_counts[i].alias("reached"),
            try_divide(reached_counts[i], reached_counts[i - 1] if i else lit(0)).alias(
                "step_rate"
            ),
        )
        for i, page in enumerate(BOOKING_STEPS)
    ]
    return progress.agg(array(*steps).alias("steps")).select(inline("steps"))


def heavy_clients(
    requests: DataFrame, min_share: float = HEAVY_CLIENT_MIN_SHARE
) -> DataFrame:
    """Return the browsers that account for at least `min_share` of all requests, with exact counts."""
    counts = (
        requests.where(isnotnull("client_id"))
        .groupBy("client_id")
        .agg(count_distinct("request_id").alias("requests"))
    )
    with_total = counts.withColumn(
        "total_requests", counts.agg(F.sum("requests")).scalar()
    )
    return with_total.where(col("requests") / col("total_requests") >= min_share)

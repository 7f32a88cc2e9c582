"""Jobs for analyzing the page request and authentication logs."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import audiences, dropouts, intake, logins, visits
from gangway.plans.inputs import destination_views
from gangway.sources.folders import resolve_output_folder
from gangway.sources.store import SnapshotTable
from gangway.sources.tables import read_table, read_tables


def _read_page_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "page_requests")


def gate_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the login check for each page request.

    Returns one row per request, with the user signed in on its browser. Unauthenticated requests for the
    home page and the booking steps up to payment are marked 'redirected'. Logins do not expire.
    """
    return logins.gate_requests(
        *read_tables(spark, input_dir, "page_requests", "auth_events")
    )


def redirect_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how many visitors sign in after being redirected by the login check.

    Returns one row per protected page. A redirect is recovered if its browser signs in within 30 minutes.
    """
    return dropouts.compute_redirect_recovery(
        *read_tables(spark, input_dir, "page_requests", "auth_events")
    )


def auth_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each browser's authenticated sessions, with start and end times.

    Returns one row per sign-in on a signed-out browser. `ended_at` is null until a sign-out follows.
    """
    return logins.auth_sessions(read_table(spark, input_dir, "auth_events"))


def concurrent_logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the peak number of concurrent login sessions per hour.

    Returns one row per hour in which a session starts or ends, for login service capacity planning.
    """
    return logins.count_concurrent_logins(auth_sessions(spark, input_dir))


def failed_login_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed sign-ins from one browser.

    Returns one row per streak, with the number of accounts tried and whether it ended in a successful
    sign-in. Many accounts followed by a success suggests password guessing.
    """
    return logins.failed_login_streaks(read_table(spark, input_dir, "auth_events"))


def booking_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the booking funnel, showing where browsers drop off before confirmation.

    Returns one row per step. A browser reaches a step by loading it and all earlier steps in order, with
    no time limit.
    """
    return visits.booking_funnel(
        visits.compute_funnel_progress(
            visits.build_page_timeline(_read_page_requests(spark, input_dir))
        )
    )


def debounce_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge double clicks and other rapid requests into bursts.

    Returns one row per burst, with its first and last request. A burst ends after 250 ms of inactivity.
    """
    return visits.debounce_requests(_read_page_requests(spark, input_dir))


def visit_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize page requests into visits using a 30-minute inactivity timeout.

    Returns one row per visit, with its entry and exit pages, the destinations viewed and whether it
    reached a confirmation.
    """
    return visits.visit_sessions(_read_page_requests(spark, input_dir))


def page_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count page-to-page transitions within visits.

    Returns one row per pair of consecutive pages. 'start' and 'exit' mark the visit boundaries, and
    'other' represents any unrecognized page.
    """
    return visits.page_transitions(
        visits.extract_page_moves(
            visits.build_page_timeline(_read_page_requests(spark, input_dir))
        )
    )


def dwell_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate dwell time quantiles for each page.

    Returns one row per page, with the median and the 90th and 99th percentiles in seconds. Dwell time
    is unknown for the last page of a visit.
    """
    return visits.compute_dwell_quantiles(
        visits.extract_page_moves(
            visits.build_page_timeline(_read_page_requests(spark, input_dir))
        )
    )


def heavy_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find heavy hitters: browsers that each account for at least 0.5% of all requests.

    Returns one row per such browser, with exact counts. These are agencies and crawlers, which skew
    averages.
    """
    return visits.heavy_clients(_read_page_requests(spark, input_dir))


def approx_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each page's distinct visitors per day and trailing week.

    Returns one row per page and day, with a relative error of about 1%.

    Requests are merged into the stored `visitor_sketches`, from which all estimates are computed. Later
    runs therefore need only new requests, and reprocessing old ones is idempotent.
    """
    sketches = audiences.build_visitor_sketches(_read_page_requests(spark, input_dir))
    table = SnapshotTable(
        resolve_output_folder(spark, output_dir) / "visitor_sketches", sketches.schema
    )
    return audiences.estimate_reach(
        table.publish(audiences.merge_sketches(table.read(), sketches))
    )


def audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the audience overlap between each pair of destinations.

    Returns one row per pair of viewed destinations, with the number of browsers that viewed both
    (intersection) and either (union).
    """
    return audiences.estimate_audience_overlap(destination_views(spark, input_dir))


def destination_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine association rules between destinations viewed by the same browser.

    Returns one row per rule, with one or two antecedent destinations and one consequent. A rule requires
    at least two supporting browsers, 0.2% support and 25% confidence.
    """
    return audiences.destination_rules(destination_views(spark, input_dir))


def intake_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report daily data quality metrics for each activity log: duplicates, clock skew and missing owner IDs.

    Returns one row per log and arrival date. Rows counted as late or early are the ones the streaming
    jobs drop.
    """
    return intake.intake_quality(
        {name: read_table(spark, input_dir, name) for name in intake.ACTIVITY_LOGS}
    )

"""Streaming jobs for signups and the end-to-end checkout flow.

Neither job uses a watermark, so neither needs its input to be closed: both can resume with new rows
at any time. Accounts are looked up in tables, and each micro-batch scans those tables' key columns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gangway.functions.clock import ARRIVAL_TOLERANCE, shift_timestamp
from gangway.operators import accounts, bookings, checkout, confirmations, profiles
from gangway.operators.profiles import WriteStage
from gangway.primitives.joins import lookup_join
from gangway.schemas import NEW_WRITE, PROFILE, TABLES
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, SnapshotTable, UpsertTable, with_verdict
from gangway.streaming.arrivals import filter_on_time, filter_late_or_early
from gangway.streaming.checkout import FORM_TIMEOUT, with_recent_url
from gangway.streaming.job import StreamJob, drain_if_stored
from gangway.streaming.memory import RecentRows, keep_first_arrivals, deduplicate_stream

_DECIDED_SIGNUP_SCHEMA = StructType(
    [*TABLES["signup_deliveries"].fields, StructField("status", StringType())]
)
_COUNTED_PROFILE_SCHEMA = StructType(
    [*PROFILE.fields, StructField("new_writes", LongType())]
)
_ARRIVAL_ORDER = ("received_at", "signup_id")


class _SignupTables:
    """Manages a job's `signups` (with quarantine) and `new_accounts` tables."""

    def __init__(self, folder: Folder, existing_accounts: DataFrame):
        self._folder = folder
        self._existing = existing_accounts
        self.decided = AppendTable(folder / "signups", _DECIDED_SIGNUP_SCHEMA)

    def decide(self, signups: DataFrame, batch_id: int) -> DataFrame:
        """Validate and store signups. The input must be first deliveries that no earlier batch has processed."""
        registered_emails = self._existing.select("email").union(
            self.created().select("email")
        )
        validated = with_verdict(
            accounts.register_accounts(signups, registered_emails, _ARRIVAL_ORDER),
            col("status") == "created",
        )
        stored = AppendTable(self.decided.folder, validated.schema, ["verdict"]).append(
            validated, batch_id
        )
        new_accounts = accounts.build_new_accounts(stored)
        AppendTable(self._folder / "new_accounts", new_accounts.schema).append(
            new_accounts, batch_id
        )
        return stored

    def created(self) -> DataFrame:
        """Return the signups that have created an account so far."""
        return self.decided.read().where("status = 'created'")


class SignupStream(StreamJob):
    """Appends to `signups` (with quarantine), `new_accounts` and `signup_writes`.

    If several signups use the same email address, the first to arrive gets the account.
    """

    logs = ("signup_deliveries",)

    def __init__(
        self, folder: Folder, existing_accounts: DataFrame, interval: str | None = None
    ):
        super().__init__(folder, interval)
        self._desk = _SignupTables(folder, existing_accounts)

    def start(self, deliveries: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                "signups",
                keep_first_arrivals(deliveries, "signup_id"),
                self._register,
                mode="update",
            )
        ]

    def _register(self, signups: DataFrame, batch_id: int) -> None:
        staging_table = AppendTable(self.folder / "arrived", signups.schema)
        drain_if_stored(signups, batch_id, staging_table)
        validated = self._desk.decide(staging_table.append(signups, batch_id), batch_id)
        AppendTable(self.folder / "signup_writes", NEW_WRITE).append(
            accounts.signup_writes(validated), batch_id
        )

    def result(self) -> DataFrame:
        return self._desk.decided.read().select(
            "signup_id",
            "uid",
            "ts",
            "received_at",
            "email",
            "first_name",
            "last_name",
            "status",
        )


def _to_envelope(kind: str, df: DataFrame) -> DataFrame:
    """Wrap a log's rows in the common event envelope, using the first column as the event ID."""
    return df.select(
        lit(kind).alias("kind"),
        col(df.columns[0]).alias("id"),
        "received_at",
        struct("*").alias(kind),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_kind(events: DataFrame, kind: str) -> DataFrame:
    return events.where((col("kind") == kind) & isnotnull("id")).select(f"{kind}.*")


def _is_complete_until(events: DataFrame, kind: str, cutoff: Column) -> Column:
    """Check whether the batch shows that all events of `kind` received up to `cutoff` have been delivered."""
    return (
        events.where(col("kind") == kind).agg(F.max("received_at")).scalar() > cutoff
    ).eqNullSafe(True)


class CheckoutStream(StreamJob):
    """Keeps `profiles` up to date with signups, bookings, cards and confirmation numbers.

    One query validates incoming events and appends to `signups`, `new_accounts`, `writes` and `rejects`.
    A form whose page load or account may still arrive is buffered in `waiting_forms` until it does, or
    until that log has advanced past the form. A second query applies `writes` to the profiles in
    event-time order, starting from the profiles in `write_log`.
    """

    logs = ("signup_deliveries", "passenger_forms", "page_requests", "payment_attempts")

    def __init__(
        self,
        folder: Folder,
        write_log: DataFrame,
        existing_accounts: DataFrame,
        interval: str | None = None,
        seed: int = confirmations.DEFAULT_SEED,
    ):
        super().__init__(folder, interval)
        self._log = write_log
        self._existing = existing_accounts
        self._seed = seed
        self._desk = _SignupTables(folder, existing_accounts)
        self._starting_writes = AppendTable(
            folder / "starting_writes", TABLES["profile_writes"]
        )
        self.writes = AppendTable(folder / "writes", NEW_WRITE)
        self.profiles = UpsertTable(
            folder / "profiles", _COUNTED_PROFILE_SCHEMA, ["uid"]
        )

    def start(
        self,
        signups: DataFrame,
        forms: DataFrame,
        requests: DataFrame,
        payment_attempts: DataFrame,
    ) -> list[StreamingQuery]:
        events_to_deduplicate = _union_by_name(
            _to_envelope("form", filter_on_time(forms)),
            _to_envelope(
                "untimely",
                filter_late_or_early(forms).selectExpr(
                    "form_id", "uid", "ts", "received_at", "reason AS status"
                ),
            ),
            _to_envelope("payment", payment_attempts),
            _to_envelope(
                "confirmation",
                confirmations.extract_confirmation_loads(requests, "received_at"),
            ),
        )
        page_loads = bookings.filter_requests_with_query(
            filter_on_time(requests)
        ).unionByName(requests.where("request_id IS NULL"))
        events = _union_by_name(
            deduplicate_stream(events_to_deduplicate, ["kind", "id"]),
            _to_envelope("signup", signups),
            _to_envelope(
                "load", page_loads.select("request_id", "ts", "received_at", "url")
            ),
        )
        return [
            self._for_each_batch("decisions", events, self._decide),
            *self._live_followers(),
        ]

    def _start_followers(self) -> list[StreamingQuery]:
        self._starting_writes.append(profiles.compact_write_log(self._log), version=0)
        initial_writes = profiles.sequence_by_log_order(self._starting_writes.stream())
        writes = initial_writes.union(profiles.sequence_by_time(self.writes.stream()))
        updated_profiles = profiles.aggregate_writes(
            writes, new_writes=count_if(col("seq.stage") != WriteStage.LOG.value)
        )
        return [self._upsert_into("profiles", updated_profiles, self.profiles)]

    def _decide(self, events: DataFrame, batch_id: int) -> None:
        event_history = RecentRows(
            self.folder / "arrived", events.schema, "received_at"
        )
        drain_if_stored(events, batch_id, event_history.table)
        events, _, last_arrival = event_history.append(
            events, batch_id, looks_back=col("form.ts")
        )
        if last_arrival is None:
            return
        signups = accounts.deduplicate_signups(_select_kind(events, "signup"))
        signup_results = self._desk.decide(
            self._desk.decided.unseen(signups, "signup_id"), batch_id
        )
        booking_results = _union_by_name(
            self._book(events, event_history, batch_id),
            _select_kind(events, "untimely"),
        )
        payment_results = _select_kind(events, "payment")
        confirmation_results = confirmations.assign_confirmations(
            _select_kind(events, "confirmation"), self._seed
        )

        rejected = checkout.build_rejected_records(
            signup_results, booking_results, payment_results, confirmation_results
        )
        AppendTable(self.folder / "rejects", rejected.schema).append(rejected, batch_id)
        self.writes.append(
            checkout.build_accepted_writes(
                signup_results, booking_results, payment_results, confirmation_results
            ),
            batch_id,
        )

    def _book(
        self, events: DataFrame, event_history: RecentRows, batch_id: int
    ) -> DataFrame:
        """Validate new and pending forms. Return those with a final status and keep the rest pending."""
        forms = _select_kind(events, "form")
        pending_table = SnapshotTable(self.folder / "waiting_forms", forms.schema)
        forms = forms.unionByName(pending_table.read(before=batch_id))
        earliest_micros = forms.agg(F.min(unix_micros("ts"))).first()[0]
        recent_events = event_history.since(
            earliest_micros, FORM_TIMEOUT + ARRIVAL_TOLERANCE, batch_id
        )
        forms = with_recent_url(
            forms, _select_kind(recent_events, "load").drop("received_at").distinct()
        )

        validated = bookings.validate_forms(
            self._with_email(forms), "received_at", "loaded_at"
        )
        load_may_arrive = isnull("loaded_at") & ~_is_complete_until(
            events, "load", shift_timestamp("ts", ARRIVAL_TOLERANCE)
        )
        account_may_arrive = ~_is_complete_until(events, "signup", col("received_at"))
        status = col("status")
        must_wait = ((status == "incomplete_selection") & load_may_arrive) | (
            (status == "unknown_account") & account_may_arrive
        )
        validated = validated.withColumn("must_wait", must_wait)
        validated = AppendTable(self.folder / "judged_forms", validated.schema).append(
            validated, batch_id
        )
        pending_table.publish(
            forms.join(validated.where("must_wait"), "form_id", "left_semi"), batch_id
        )
        return validated.where("NOT must_wait")

    def _with_email(self, forms: DataFrame) -> DataFrame:
        """Add the existing account's email, or else that of the uid's first signup if received no later than the form."""
        first_signup = F.min(struct(*_ARRIVAL_ORDER, "email")).alias("signup")
        first_signups = (
            self._desk.created()
            .join(forms.select("uid"), "uid", "left_semi")
            .groupBy("uid")
            .agg(first_signup)
        )
        enriched = lookup_join(
            lookup_join(forms, self._existing.select("uid", "email"), "uid"),
            first_signups,
            "uid",
        )
        email = expr(
            "coalesce(email, IF(signup.received_at <= received_at, signup.email, NULL))"
        )
        return enriched.withColumn("email", email)

    def result(self) -> DataFrame:
        return checkout.build_checkout_result(self.profiles.read())

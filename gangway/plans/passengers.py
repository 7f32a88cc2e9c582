"""Jobs for passenger manifests, reporting and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import passengers
from gangway.plans.inputs import load_current_profiles
from gangway.sources.folders import resolve_output_folder
from gangway.sources.store import publish_snapshot
from gangway.sources.tables import read_table


def _load_booked_seats(spark: SparkSession, input_dir: str) -> DataFrame:
    return passengers.extract_booked_seats(load_current_profiles(spark, input_dir))


def _load_passenger_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return passengers.passenger_records(read_table(spark, input_dir, "passenger_forms"))


def passenger_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the passenger manifest to `manifest`, partitioned by departure date.

    Returns one row per current booking and filled passenger slot, with the passenger's age at departure.
    """
    manifest = passengers.build_passenger_manifest(
        _load_booked_seats(spark, input_dir),
        read_table(spark, input_dir, "menu_entries"),
    )
    # Rebalance to coalesce each small date partition into one file and split skewed ones across tasks.
    rebalanced = manifest.hint("rebalance", "start_date")
    return publish_snapshot(
        resolve_output_folder(spark, output_dir) / "manifest",
        rebalanced,
        partition_by=["start_date"],
    )


def top_home_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank passengers' home cities for each destination.

    Returns up to five rows per destination. City and state are trimmed and compared case-insensitively,
    and ties are broken by name.
    """
    return passengers.top_home_cities(_load_booked_seats(spark, input_dir))


def double_booked_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find passengers booked on overlapping trips by different accounts.

    Returns one row per conflicting seat. Passengers are identified by name and birth date. A trip that
    starts on the day another ends does not overlap it.
    """
    return passengers.find_double_booked_passengers(
        _load_booked_seats(spark, input_dir)
    )


def resolve_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve passenger records across forms to unique people.

    Returns one row per passenger on a form, with that person's first record. Records match on name and
    birth date, first name and email, or birth date and phone. Matching is transitive.
    """
    return passengers.resolve_passengers(_load_passenger_records(spark, input_dir))


def similar_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find likely typos in passenger names by fuzzy matching.

    Returns one row per pair of names with the same birth date and an edit distance of one or two.
    """
    return passengers.find_similar_passengers(_load_passenger_records(spark, input_dir))

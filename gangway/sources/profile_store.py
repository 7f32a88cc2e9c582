"""The persistent profile table that the batch jobs update incrementally."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructField, StructType

from gangway.operators import profiles
from gangway.schemas import PROFILE, PROFILE_FIELDS
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, UpsertTable, get_next_version

_POSITION_COLUMNS = (
    "first_seq",
    "last_seq",
    "reset_seq",
    *(f"{field}_seq" for field in PROFILE_FIELDS),
)
_AGGREGATED_SCHEMA = StructType(
    [
        *PROFILE.fields,
        *(StructField(name, profiles.POSITION) for name in _POSITION_COLUMNS),
    ]
)


class ProfileStore:
    """A profile table that tracks which write set each field. Each version contains only changed profiles.

    Merges are therefore idempotent and tolerate late or out-of-order writes. The `applied` folder
    holds a marker for each input known to be merged, purely as an optimisation to avoid rereading it.
    """

    def __init__(self, folder: Folder):
        self.table = UpsertTable(folder, _AGGREGATED_SCHEMA, ["uid"])
        self._applied = folder / "applied"

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self.table.read().select(PROFILE.names)

    def merge(self, writes: DataFrame) -> None:
        """Upsert the profiles changed by `writes` as one version. Each write must have a `profiles.POSITION`."""
        aggregated = profiles.aggregate_writes(writes)
        changed = (
            profiles.merge_changed_profiles(
                self.table.read(matching=writes), aggregated
            )
            if self.table.versions()
            else aggregated
        )
        self.table.upsert(changed, get_next_version(self.table.folder))

    def catch_up(self, inputs: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Merge the writes from all named inputs that have not yet been applied, in a single batch."""
        if pending_names := sorted(inputs.keys() - set(self._applied.names())):
            self.merge(
                reduce(
                    DataFrame.unionByName, (inputs[name]() for name in pending_names)
                )
            )
            for name in pending_names:
                (self._applied / name).create()


def build_log_input(write_log: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Build a `catch_up` input from the write log. Its name includes a checksum, so it changes when the log does."""
    row_count, checksum = write_log.agg(
        count("*"), F.sum(xxhash64("seq").cast("decimal(28,0)"))
    ).first()
    return {
        f"log-{row_count}-{checksum}": lambda: profiles.sequence_by_log_order(write_log)
    }


def build_table_inputs(
    table: AppendTable, to_writes: Callable[[DataFrame], DataFrame]
) -> dict[str, Callable[[], DataFrame]]:
    """Build one `catch_up` input per version of a decision table. `to_writes` converts decisions to profile writes."""
    table_name = table.folder.path.rpartition("/")[2]
    return {
        f"{table_name}-{version}": lambda version=version: profiles.sequence_by_time(
            to_writes(table.read_versions([version]))
        )
        for version in table.versions()
    }

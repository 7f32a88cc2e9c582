"""Fault injection: fail a job after a table is fully written but before it is published."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from gangway.sources.folders import Folder


class SimulatedFailure(Exception):
    """Raised to simulate any failure that terminates a job."""


@contextmanager
def interrupted_at(table: str, after: int = 0):
    """Allow `after` versions of the table to be published, then fail every subsequent attempt."""
    original_publishing = Folder.publishing
    attempts = count()

    @contextmanager
    def publish_with_failure(folder: Folder, name: str):
        with original_publishing(folder, name) as staging:
            yield staging
            if folder.path.endswith(f"/{table}") and next(attempts) >= after:
                raise SimulatedFailure(table)

    with patch.object(Folder, "publishing", publish_with_failure):
        yield

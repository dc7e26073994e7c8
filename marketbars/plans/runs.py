"""A lake's run log, which records each run's request and whether the run has been closed."""

from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from marketbars.sinks.folders import Folder

DAILY = "daily"
BACKFILL = "backfill"
REFETCH = "refetch"


class Run(NamedTuple):
    """A run with a given `mode` and `day`. `request` is a hash of its remaining inputs and settings."""

    run_id: int
    day: str
    mode: str
    request: str


def daily_run_id(today: date) -> int:
    """Return the ID of a day's first run: its 04:00 UTC start time as a `yyyyMMddHHmm` integer."""
    return int(f"{today:%Y%m%d}0400")


def request_digest(targets: DataFrame, *settings: object) -> str:
    """Hash the requested series or ranges together with their fetch settings, independent of row order."""
    checksum = targets.agg(count("*"), F.sum(xxhash64("*").cast("decimal(20)"))).first()
    return sha256(repr((*checksum, *settings)).encode()).hexdigest()[:16]


class RunLog:
    """Records each run in the name of an empty marker folder, so registration is atomic and needs no Spark to read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def all(self) -> list[Run]:
        """Return all runs in start order."""
        name_parts = (name.split("_") for name in self._folder.glob("*_*_*_*"))
        return sorted(Run(int(run_id), *rest) for run_id, *rest in name_parts)

    def begin(
        self,
        today: date,
        mode: str,
        request_hash: str,
        *,
        again: bool = False,
        after: int = 0,
    ) -> Run:
        """Return today's latest run with the same request, or register a new one if none exists or `again` is set.

        A new run's ID is greater than `after` and all existing run IDs, and is unique even with concurrent callers.
        """
        run_key = str(today), mode, request_hash
        while True:
            runs = self.all()
            if not again and (
                matching_runs := [run for run in runs if run[1:] == run_key]
            ):
                return matching_runs[-1]
            run = Run(
                max(daily_run_id(today), after + 1, *(run.run_id + 1 for run in runs)),
                *run_key,
            )
            acquired = self._folder.create_once(
                f"ids/{run.run_id}", "_".join(map(str, run))
            )
            # The caller that acquired this ID may have been interrupted before registering its run.
            self._folder.create(self._folder.read_text(f"ids/{run.run_id}"))
            if acquired:
                return run

    def close(self, run: Run) -> None:
        """Mark a run as complete."""
        self._folder.create_once(f"closed/{run.run_id}")

    def is_closed(self, run: Run) -> bool:
        """Return whether `close` has been called for a run."""
        return self._folder.exists(f"closed/{run.run_id}")

    def unclosed(self) -> list[Run]:
        """The runs that are at work or have stopped midway."""
        closed_markers = set(self._folder.glob("closed/*"))
        return [
            run for run in self.all() if f"closed/{run.run_id}" not in closed_markers
        ]

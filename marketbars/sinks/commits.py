"""Optimistic concurrency control for table writes, without locks or a coordination service.

A writer claims a `version=N` directory and writes to it with Spark. The data becomes visible once the writer creates
the next commit: a small file in `_log` that lists the active directories. Claim and commit files can each be created by
only one caller, so writers never share a directory, conflicts are detected, and an aborted write needs no cleanup.
Readers list only the directories referenced by the latest commit.
"""

import json
import random
import time
from collections.abc import Callable
from typing import NamedTuple

from marketbars.sinks.folders import Folder

MAX_ATTEMPTS = 10


class ConcurrentWriteError(RuntimeError):
    """Raised when every commit attempt conflicts with another writer. None of the attempts took effect."""


class PartitionVersion(NamedTuple):
    """One version of a partition, named by its directory. `writes` counts the writes it contains (0 if empty)."""

    version: int
    partition: str
    writes: int = 1

    @property
    def folder(self) -> str:
        """The directory of this partition version, relative to the table root."""
        return f"version={self.version}/{self.partition}".rstrip("/")

    def lies_in(self, *partitions: str) -> bool:
        """Return whether this partition equals or is nested under any of `partitions`."""
        return f"{self.partition}/".startswith(
            tuple(name and f"{name}/" for name in partitions)
        )


class Snapshot(NamedTuple):
    """Table state: partition versions, oldest first (`parts`), and metadata shared between writers (`notes`)."""

    parts: list[PartitionVersion]
    notes: dict


class CommitRange(NamedTuple):
    """Commit numbers before and after a write. They are equal for a no-op write; 0 means no commits yet."""

    since: int
    until: int


class CommitLog:
    """Transaction log that records a table's version claims and commits."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._seen = {"claim": 0, "commit": 0}

    def claim_version(self) -> int:
        """Reserve and return a version number that is unique across all writers."""
        version = self._last("claim") + 1
        while not self._folder.create_once(f"_log/claim-{version}"):
            version += 1
        return version

    def current(self) -> Snapshot:
        """Return the snapshot as of the latest commit."""
        return self._read(self.last_commit())

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._last("commit")

    def at(self, commit: int | None) -> Snapshot:
        """Return the snapshot as of `commit`, or the latest snapshot if `commit` is None."""
        if commit is None:
            return self.current()
        if commit and not self._folder.exists(f"_log/commit-{commit}"):
            raise LookupError(f"{self._folder.path} has no commit {commit}")
        return self._read(commit)

    def commit(self, update_fn: Callable[[Snapshot], Snapshot]) -> CommitRange:
        """Apply `update_fn` to the latest snapshot and commit the result. On a conflict, it is called again."""
        for attempt in range(MAX_ATTEMPTS):
            base_commit = self.last_commit()
            base_snapshot = self._read(base_commit)
            new_snapshot = update_fn(base_snapshot)
            if new_snapshot == base_snapshot:
                return CommitRange(base_commit, base_commit)
            if self._folder.create_once(
                f"_log/commit-{base_commit + 1}", json.dumps(new_snapshot._asdict())
            ):
                return CommitRange(base_commit, base_commit + 1)
            time.sleep(random.uniform(0, 0.01 * 2**attempt))
        raise ConcurrentWriteError(
            f"{self._folder.path} changed during each of {MAX_ATTEMPTS} attempts to write it"
        )

    def _read(self, commit: int) -> Snapshot:
        if commit:
            payload = json.loads(self._folder.read_text(f"_log/commit-{commit}"))
            return Snapshot(
                [PartitionVersion(*part) for part in payload["parts"]], payload["notes"]
            )
        # Treating a table with data but no log as empty would, for example, make a crawl refetch its entire history.
        if self._folder.exists("version=1") and not self._folder.exists("_log"):
            raise FileNotFoundError(
                f"{self._folder.path} has data, but no _log that says which of it is current"
            )
        return Snapshot([], {})

    def _last(self, kind: str) -> int:
        """Return the latest claim or commit number. Numbers are contiguous, so exponential search avoids a listing."""
        last, step = max(self._seen[kind], 1), 1
        if not self._folder.exists(f"_log/{kind}-{last}"):
            # The log is new, or a retention job has removed its oldest files.
            last = max(
                (
                    int(name.partition("-")[2])
                    for name in self._folder.glob(f"_log/{kind}-*[0-9]")
                ),
                default=0,
            )
        while self._folder.exists(f"_log/{kind}-{last + step}"):
            last, step = last + step, step * 2
        while step := step // 2:
            last += step * self._folder.exists(f"_log/{kind}-{last + step}")
        self._seen[kind] = last
        return last

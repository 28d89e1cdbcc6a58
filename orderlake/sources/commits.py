"""A commit log for atomic, idempotent publishing of Spark output.

Plain files have no transactions, so every write goes to a new folder, which becomes visible
once a numbered marker file references it::

    <path>/data/<id>/...                data files written by Spark
    <path>/_commits/<number>            the commit's mode, folder and label
    <path>/_labels/<label>/<number>     index of candidate commits for a label

A partial write leaves no marker and is never read. A label identifies a commit's input, so a
restarted job can tell what it has already processed. Nothing is overwritten or deleted, which
keeps concurrent readers safe. Commit numbers are contiguous, so markers are found without a
directory listing. When two writes overlap, only the first to commit succeeds.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession

from orderlake.sources.filesystem import FileSystem

APPEND = "append"
REPLACE = "replace"
COMPACT = "fold"


class TableNotFound(LookupError):
    """Raised when reading a location that has no commits."""


class ConcurrentWrite(RuntimeError):
    """Raised when another writer commits to the same location during a write."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one published folder.

    An ``APPEND`` adds to earlier commits and a ``REPLACE`` supersedes them all. A ``COMPACT``
    supersedes those since the last ``REPLACE``. ``rests_on`` is the number of the latest earlier
    commit that remains live, or 0 if there is none.
    """

    number: int
    mode: str
    folder: str
    label: str
    rests_on: int


class CommitLog:
    """An append-only log of the folders published under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._known_number = 0
        self._commit = lru_cache(maxsize=1024)(self._read_marker)

    def exists(self) -> bool:
        """Return whether the log has any commits."""
        return bool(self._known_number or self.last_number())

    def commits(self) -> list[Commit]:
        """Return the full commit history, oldest first."""
        return self.commits_after(0)

    def commits_after(self, number: int) -> list[Commit]:
        """Return the commits after ``number``, oldest first. Commits are numbered from 1."""
        return list(map(self._commit, range(number + 1, self.last_number() + 1)))

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty."""
        number, step = self._known_number, 1
        while step:
            if self.files.exists(self._marker(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._known_number = number
        return number

    def latest_commit(self) -> Commit:
        """Return the latest commit, or raise ``TableNotFound`` if there is none."""
        if number := self.last_number():
            return self._commit(number)
        raise TableNotFound(f"Nothing has been published to {self.path}")

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        commits, number = [], self.last_number()
        while number:
            commits.append(self._commit(number))
            number = commits[-1].rests_on
        return commits[::-1]

    def require_live_commits(self) -> list[Commit]:
        """Return ``live_commits``, or raise ``TableNotFound`` if there are none."""
        if commits := self.live_commits():
            return commits
        raise TableNotFound(f"Nothing has been published to {self.path}")

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with the given ``label``, or None if there is none."""
        if label is None:
            return None
        numbers = map(int, self.files.names(self._label_folder(label)))
        commits = (
            self._commit(number) for number in numbers if number <= self.last_number()
        )
        return next((commit for commit in commits if commit.label == label), None)

    def new_folder(self) -> str:
        """Return a unique data folder path, invisible to readers until it is published."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def publish(
        self,
        folder: str,
        mode: str,
        label: str | None = None,
        base_number: int | None = None,
    ) -> None:
        """Atomically commit a folder from ``new_folder``, making it visible to readers.

        ``base_number`` is the latest commit number when the write began. If another writer has
        committed since, this raises ``ConcurrentWrite`` and the folder stays unpublished.
        """
        base_number = self.last_number() if base_number is None else base_number
        folder_id = folder.rpartition("/")[2]
        parent_number = base_number if mode == APPEND else 0
        if mode == COMPACT:
            parent_number = next(
                (c.number for c in self.live_commits() if c.mode == REPLACE), 0
            )
        entry = {
            "mode": mode,
            "id": folder_id,
            "label": label or folder_id,
            "rests_on": parent_number,
        }
        self.files.make_folder(
            f"{self._label_folder(entry['label'])}/{base_number + 1}"
        )
        self.files.create_text(f"{folder}/_commit", json.dumps(entry))
        if not self.files.move(f"{folder}/_commit", self._marker(base_number + 1)):
            raise ConcurrentWrite(f"Another job wrote to {self.path} at the same time.")

    @contextmanager
    def transaction(self, mode: str, label: str | None = None) -> Iterator[str]:
        """Yield a new folder and publish it if the block exits without an error."""
        folder = self.new_folder()
        base_number = self.last_number()
        yield folder
        self.publish(folder, mode, label, base_number)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which a retention job may expire between writes."""
        folders = {
            f"{self.path}/data/{name}" for name in self.files.names(f"{self.path}/data")
        }
        return sorted(folders - {commit.folder for commit in self.live_commits()})

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}"

    def _label_folder(self, label: str) -> str:
        return f"{self.path}/_labels/{hashlib.sha256(label.encode()).hexdigest()}"

    def _read_marker(self, number: int) -> Commit:
        entry = json.loads(self.files.read_text(self._marker(number)))
        folder = f"{self.path}/data/{entry['id']}"
        return Commit(number, entry["mode"], folder, entry["label"], entry["rests_on"])

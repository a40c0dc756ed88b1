"""Atomic commit protocol: write the data first, then create a commit marker.

    <root>/00000007-<label>/...          the immutable output of one write
    <root>/_committed/00000007-<label>   an empty marker file, created when that write completes

Readers rely only on the `_committed` markers. A partial write is therefore invisible and needs no
cleanup, and a job can read a table while writing its next version. Old versions are retained
because readers may still be using them. Each root supports only one concurrent writer per label.
"""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from duewatch.storage.folders import Folder

_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d{8,})-(?P<label>[A-Za-z0-9_.-]+)")


class Version(NamedTuple):
    """The sequence number, writer-assigned label and output path of one write."""

    number: int
    label: str
    path: str


class VersionLog:
    """An ordered log of the versions written under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = Folder(spark, root)
        self._markers = Folder(spark, f"{root}/_committed")

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._parse(self._markers.names())

    def newest(self) -> Version:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"nothing has been committed to {self._root.path}")
        return committed[-1]

    def begin(self, label: str) -> Version:
        """Return a new version numbered after all existing ones, including uncommitted ones."""
        latest = max(
            (version.number for version in self._parse(self._root.names())), default=0
        )
        parsed = self._parse([f"{latest + 1:08d}-{label}"])
        if not parsed:
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-': {label!r}"
            )
        return parsed[0]

    def commit(self, version: Version) -> None:
        """Make a fully written version visible to readers."""
        self._markers.touch(version.path.rpartition("/")[2])

    def _parse(self, names: list[str]) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        return sorted(
            Version(
                int(match["number"]), match["label"], f"{self._root.path}/{match[0]}"
            )
            for match in matches
        )

"""Versioned outputs that later runs replace atomically.

Each run writes a new numbered version to the output directory and commits it with a marker file.
Readers use the latest committed version, so they never see a partial write, and a failed run leaves
the previous output in place. Only one writer per directory is supported at a time.

A process that publishes repeatedly, such as a stream, deletes its own expired versions to keep the
directory small. It never deletes anything else: `VersionedFolder.superseded` lists the versions
left by earlier processes for a cleanup job.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.filesystem import Folder

# Number of versions for which a reader's files are retained, including the version being read.
DEFAULT_RETAINED_VERSIONS = 8

_COMPLETE_MARKER = ".complete"
_RETIRED_LABELS_DIR = "_labels"
# Spark's readers skip names with this prefix.
_HIDDEN_PREFIX = "_"
_NUMBER_WIDTH, _ATTEMPT_WIDTH = 10, 12
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Names of the versions written by this process and not yet deleted, keyed by directory.
_own_versions: defaultdict[str, set[str]] = defaultdict(set)


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    path: str


class VersionedFolder:
    """An output directory of versions named ``<number>-<label>-<attempt>``, numbered from 1.

    The last `history` versions remain readable. If versions build on earlier ones,
    `get_required_parts` returns the version numbers needed to read a given version.
    `remember_labels` retains the labels of deleted versions, at the cost of one empty marker file
    each in a subdirectory that is never listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: int = DEFAULT_RETAINED_VERSIONS,
        get_required_parts: Callable[[int], set[int]] = lambda number: {number},
        remember_labels: bool = False,
    ) -> None:
        if history < 1:
            raise ValueError(
                f"the history must hold at least the current version, not {history}"
            )
        self._folder = Folder(spark, path)
        self._history = history
        self._parts_of = get_required_parts
        self._remember_labels = remember_labels

    def publish(self, write_fn: Callable[[str], None], label: str = "run") -> str:
        """Call `write_fn` on a new path, commit it as the current version, and return the path."""
        number = self.next_number()
        name = _format_version_name(
            number, _validate_label(label), uuid.uuid4().hex[:_ATTEMPT_WIDTH]
        )
        write_fn(self._folder.child(name))
        self._folder.write_text(name + _COMPLETE_MARKER)
        # Tracked versions with this number or higher are stale: the directory must have been emptied.
        earlier_names = {
            own_name
            for own_name in _own_versions[self._folder.path]
            if _parse_version_number(own_name) < number
        }
        _own_versions[self._folder.path] = earlier_names | {name}
        self._remove_own_before(number)
        return self._folder.child(name)

    def current(self) -> Version:
        """Return the latest committed version."""
        return self._require(_format_version_name())

    def numbered(self, number: int) -> Version:
        """Return the committed version with the given number."""
        return self._require(_format_version_name(number))

    def next_number(self) -> int:
        """Return the next version number."""
        latest = self._find(_format_version_name())
        return latest.number + 1 if latest else 1

    def has_label(self, label: str) -> bool:
        """Check whether a committed version has this label, or a deleted one left its marker."""
        version_exists = (
            self._find(_format_version_name(label=_validate_label(label))) is not None
        )
        return version_exists or self._folder.has(_get_label_marker_path(label))

    def superseded(self) -> list[str]:
        """List the data directories superseded by the current version."""
        names = [
            *self._replaced(),
            *self._folder.matches(_HIDDEN_PREFIX + _format_version_name()),
        ]
        return [self._folder.child(name) for name in names]

    def hide_superseded(self) -> None:
        """Rename superseded versions so that recursive reads skip them. No files are deleted."""
        for name in self._replaced():
            self._folder.rename(name, _HIDDEN_PREFIX + name)

    def _replaced(self) -> list[str]:
        active_parts = self._parts_of(self.current().number)
        return [
            name
            for name in self._folder.matches(_format_version_name())
            if _parse_version_number(name) < max(active_parts)
            and _parse_version_number(name) not in active_parts
        ]

    def _remove_own_before(self, current_number: int) -> None:
        retained_numbers = range(
            max(current_number - self._history, 0) + 1, current_number + 1
        )
        required_parts = set().union(*map(self._parts_of, retained_numbers))
        own_names = _own_versions[self._folder.path]
        for name in [
            name
            for name in own_names
            if _parse_version_number(name) not in required_parts
        ]:
            if self._remember_labels and not self._folder.has(
                _get_label_marker_path(_parse_version_label(name))
            ):
                self._folder.write_text(
                    _get_label_marker_path(_parse_version_label(name))
                )
            self._folder.remove(name + _COMPLETE_MARKER)
            self._folder.remove(name)
            own_names.remove(name)

    def _find(self, pattern: str) -> Version | None:
        marker = next(self._folder.matches(pattern + _COMPLETE_MARKER), None)
        if marker is None:
            return None
        name = marker.removesuffix(_COMPLETE_MARKER)
        return Version(_parse_version_number(name), self._folder.child(name))

    def _require(self, pattern: str) -> Version:
        version = self._find(pattern)
        if version is None:
            raise FileNotFoundError(
                f"no complete version matches {self._folder.child(pattern)}"
            )
        return version


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as the directory's current Parquet version and read it back."""
    spark = df.sparkSession
    version_path = VersionedFolder(spark, path).publish(df.write.parquet)
    return spark.read.schema(df.schema).parquet(version_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `publish_table` wrote to a directory."""
    return spark.read.parquet(VersionedFolder(spark, path).current().path)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path for a versioned directory, otherwise `path` unchanged."""
    try:
        return VersionedFolder(spark, path).current().path
    except FileNotFoundError:
        return path


def _format_version_name(
    number: int | None = None, label: str = "*", attempt: str | None = None
) -> str:
    """Return a version name, or a glob pattern with wildcards for any omitted components."""
    digits = (
        "[0-9]" * _NUMBER_WIDTH if number is None else str(number).zfill(_NUMBER_WIDTH)
    )
    return "-".join([digits, label, attempt or "[0-9a-f]" * _ATTEMPT_WIDTH])


def _parse_version_number(name: str) -> int:
    return int(name[:_NUMBER_WIDTH])


def _parse_version_label(name: str) -> str:
    return name[_NUMBER_WIDTH + 1 : -_ATTEMPT_WIDTH - 1]


def _get_label_marker_path(label: str) -> str:
    return f"{_RETIRED_LABELS_DIR}/{label}{_COMPLETE_MARKER}"


def _validate_label(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label takes only ASCII letters, digits, '_', '.' and '-': {label!r}"
        )
    return label

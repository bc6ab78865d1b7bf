"""Versioned model storage with atomic publishing."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from gearwatch.sources.datasets import OutputFolder

_SLOTS = ("even", "odd")
_MANIFEST = "manifest.json"
_AMENDMENTS = "amendments"


class NotTrainedError(FileNotFoundError):
    """Raised when the model directory contains no completed training run."""


class SavedVersion(NamedTuple):
    number: int
    folder: OutputFolder
    manifest: dict


@dataclass(frozen=True)
class ModelStore:
    """Stores versions in two alternating subdirectories. Writing the manifest commits a version.

    An interrupted training run therefore leaves the previous version usable, and a job can keep
    reading a loaded version until it is overwritten two training runs later.
    """

    folder: OutputFolder

    def latest(self) -> SavedVersion | None:
        versions = filter(None, map(self._finished, _SLOTS))
        return max(versions, key=lambda version: version.number, default=None)

    def require(self) -> SavedVersion:
        version = self.latest()
        if version is None:
            raise NotTrainedError(
                f"no trained model in {self.folder.path}; run train first"
            )
        return version

    @contextmanager
    def publish(self, manifest: dict) -> Iterator[OutputFolder]:
        """Yield the directory for a new version, and commit it if the block succeeds."""
        previous = self.latest()
        next_version = previous.number + 1 if previous else 0
        slot_dir = self.folder / _SLOTS[next_version % 2]
        manifest_file = slot_dir.file(_MANIFEST)
        if manifest_file.exists():
            manifest_file.write_bytes(b"")
        yield slot_dir
        manifest_file.write_bytes(
            json.dumps({**manifest, "version": next_version}, indent=2).encode()
        )

    def save(self, manifest: dict, files: dict[str, bytes] | None = None) -> None:
        """Publish a version consisting of a manifest and optional small files."""
        with self.publish(manifest) as folder:
            for name, content in (files or {}).items():
                folder.file(name).write_bytes(content)

    def amendment(self) -> SavedVersion | None:
        """Return the most recent amendment to the latest version, if any."""
        version = self.require()
        amendment = ModelStore(version.folder / _AMENDMENTS).latest()
        return (
            amendment
            if amendment and amendment.manifest["amends"] == version.number
            else None
        )

    def amend(self) -> AbstractContextManager[OutputFolder]:
        """Like ``publish``, but amend the latest version, superseding any earlier amendment."""
        version = self.require()
        return ModelStore(version.folder / _AMENDMENTS).publish(
            {"amends": version.number}
        )

    def _finished(self, slot: str) -> SavedVersion | None:
        folder = self.folder / slot
        try:
            manifest = json.loads(folder.file(_MANIFEST).read_bytes())
        except json.JSONDecodeError:
            return None
        return SavedVersion(manifest["version"], folder, manifest)

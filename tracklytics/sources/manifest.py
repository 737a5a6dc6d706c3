"""Versioned JSON manifests, stored alongside a table's data, that list its current segments."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from tracklytics.functions.times import unix_day
from tracklytics.sources.files import HadoopFileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSegment:
    """The directory created by one write for one partition, with writer-supplied metadata."""

    write: str
    partition: str
    summary: Mapping[str, int] = field(default_factory=dict, compare=False)

    @property
    def day_no(self) -> int:
        """The partition date as days since the Unix epoch. The date must not be null."""
        return unix_day(date.fromisoformat(self.partition))


@dataclass(frozen=True)
class Manifest:
    """One version of a table. ``progress`` holds the positions committed by its writers."""

    version: int = 0
    columns: str = ""
    key: tuple[str, ...] = ()
    parts: tuple[PartitionSegment, ...] = ()
    progress: Mapping[str, int] = field(default_factory=dict)

    def has_reached(self, progress: Mapping[str, int] | None) -> bool:
        """Return whether any position in ``progress``, or a later one, has been committed."""
        common_names = self.progress.keys() & (progress or {})
        return any(self.progress[name] >= progress[name] for name in common_names)

    def parts_in(self, partitions: Iterable[str]) -> list[PartitionSegment]:
        """Return the segments in the given partitions."""
        partition_set = set(partitions)
        return [segment for segment in self.parts if segment.partition in partition_set]

    def parts_on(self, days: Iterable[date] | None) -> list[PartitionSegment]:
        """Return the segments for the given dates, or all segments if ``days`` is None."""
        return (
            list(self.parts)
            if days is None
            else self.parts_in(map(date.isoformat, days))
        )


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def is_current(fs: HadoopFileSystem, version: int) -> bool:
    """Check if ``version`` is the latest. Avoids listing manifests: streams add one per batch."""
    if version == 0:
        return fs.last_name("_manifests/*.json") is None
    return fs.exists(_manifest_path(version)) and not fs.exists(
        _manifest_path(version + 1)
    )


def read_manifest(fs: HadoopFileSystem) -> Manifest:
    """Read the latest manifest, or return an empty one if the table does not exist yet."""
    name = fs.last_name("_manifests/*.json")
    if name is None:
        return Manifest()
    data = json.loads(fs.read_text(f"_manifests/{name}"))
    segments = tuple(
        PartitionSegment(p["write"], p["partition"], p["summary"])
        for p in data["parts"]
    )
    return Manifest(**{**data, "key": tuple(data["key"]), "parts": segments})


def publish_manifest(fs: HadoopFileSystem, manifest: Manifest) -> None:
    """Publish ``manifest`` as current. Raises ``FileExistsError`` on a version conflict."""
    if not is_current(fs, manifest.version - 1):
        raise FileExistsError(f"{fs.root}/{_manifest_path(manifest.version)}")
    fs.create_text(_manifest_path(manifest.version), json.dumps(asdict(manifest)))


def unused_paths(fs: HadoopFileSystem) -> list[str]:
    """List old manifests and unreferenced directories (superseded, orphaned or being written)."""
    manifest = read_manifest(fs)
    if manifest.version == 0:
        raise ValueError(f"There is no table at {fs.root}.")
    live_segments = set(manifest.parts)
    live_write_ids = {segment.write for segment in manifest.parts}
    unused = [f"_manifests/{name}" for name in fs.names("_manifests/*.json")[:-1]]
    for write_dir in fs.names("data/write=*"):
        write_id = write_dir.removeprefix("write=")
        partition_dirs = fs.names(f"data/{write_dir}/*=*")
        stale_dirs = [
            name
            for name in partition_dirs
            if PartitionSegment(write_id, name.partition("=")[2]) not in live_segments
        ]
        unused += (
            [f"data/{write_dir}/{n}" for n in stale_dirs]
            if write_id in live_write_ids
            else [f"data/{write_dir}"]
        )
    return [f"{fs.root}/{path}" for path in unused]

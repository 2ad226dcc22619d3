"""Atomic publishing of multiple tables as numbered versions.

A job writes only to its own directories, which are invisible to readers. It then commits by renaming a small JSON file
to ``_versions/<number>.json``. This *commit marker* lists every table's segments, both new and inherited. Readers
therefore see a complete version wherever the job stops, and an opened version remains a consistent snapshot.

The rename must be atomic for readers, as it is on HDFS, on POSIX file systems and for one object in an object store.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from deckmeta.sources.folder import Folder, resolve_hadoop_path
from deckmeta.sources.segments import (
    FEWEST_SHARDS,
    TableLayout,
    Selection,
    StoredTable,
    compute_shard_count,
    write_table,
)

_log = logging.getLogger(__name__)

_MARKER_DIR = "_versions"
_MERGED_FILE_BYTES = 128 << 20
_WRITE_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{12}")


class ConflictError(RuntimeError):
    """Another job published first. None of this job's changes are visible, so it is safe to retry."""


class Version:
    """A snapshot of a folder's tables as published by one job. Version 0 is the empty folder."""

    def __init__(
        self,
        folder: Folder,
        number: int,
        tables: Mapping[str, StoredTable],
        properties: Mapping,
    ):
        self.folder = folder
        self.number = number
        self.tables = dict(tables)
        self.properties = dict(properties)

    def read(self, name: str, selection: Selection | None = None) -> DataFrame:
        """Read a table, optionally pruning segments and filtering rows by ``selection``."""
        table = self.tables[name]
        return (
            selection.filter(table.read(self.folder, selection.among(table.segments)))
            if selection
            else table.read(self.folder)
        )

    def section(self, prefix: str) -> dict[str, StoredTable]:
        """Return the tables named ``<prefix>/...``, keyed by name without the prefix."""
        matching_tables = {
            name: table
            for name, table in self.tables.items()
            if name.startswith(f"{prefix}/")
        }
        return {
            name.removeprefix(f"{prefix}/"): table
            for name, table in matching_tables.items()
        }

    def owners(self) -> list[str]:
        """Return the names of tables that own their segments, excluding views over another table's files."""
        first_segments = {
            name: table.segments[0]
            for name, table in self.tables.items()
            if table.segments
        }
        return [
            name
            for name, segment in first_segments.items()
            if segment.write.rpartition("/")[0] == name
        ]

    def paths(self, prefix: str = "") -> set[str]:
        """Return the segment paths of all tables whose names start with ``prefix``."""
        tables = [
            table for name, table in self.tables.items() if name.startswith(prefix)
        ]
        return {segment.path for table in tables for segment in table.segments}


class DraftVersion(Version):
    """The next, uncommitted version. It can be read like any other, and threads may write to different tables."""

    def __init__(self, base: Version):
        super().__init__(base.folder, base.number + 1, base.tables, base.properties)
        self.base, self.written = base, []

    def new_paths(self) -> frozenset[str]:
        """Return the segment paths added since the base version."""
        return frozenset(self.paths() - self.base.paths())

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        shards: int = FEWEST_SHARDS,
    ) -> None:
        """Create or overwrite a table."""
        self.tables[name] = self._write(name, rows, layout, shards)

    def update(
        self,
        name: str,
        insert_df: DataFrame,
        leaving: Selection | None = None,
        shards: int = FEWEST_SHARDS,
    ) -> None:
        """Delete rows matching ``leaving`` and append ``insert_df``. Only segments with deleted rows are rewritten."""
        table = self.tables[name]
        affected_segments = table.locate(self.folder, leaving) if leaving else {}
        if affected_segments:
            insert_df = leaving.filter(
                table.read(self.folder, list(affected_segments)), keep=False
            ).unionByName(insert_df)
        written_table = self._write(
            name,
            insert_df,
            table.layout,
            max([shards, *(segment.shards for segment in affected_segments)]),
        )
        segments = (
            tuple(
                segment
                for segment in table.segments
                if segment not in affected_segments
            )
            + written_table.segments
        )
        self.tables[name] = table._replace(
            segments=segments,
            rows=table.rows - sum(affected_segments.values()) + written_table.rows,
        )

    def merge_small(self, name: str) -> None:
        """Compact a table's ``small_segments`` into one write, and update any tables that share its files."""
        table = self.tables[name]
        if not (small_segments := set(table.small_segments())):
            return
        total_bytes = sum(self.folder.size(segment.path) for segment in small_segments)
        shard_count = compute_shard_count(
            total_bytes, _MERGED_FILE_BYTES * max(table.layout.buckets, 1)
        )
        df = table.read(self.folder, sorted(small_segments))
        compacted_table = self._write(
            name,
            df if table.layout.shard_by else df.hint("rebalance"),
            table.layout,
            shard_count,
        )
        segments = (
            tuple(
                segment for segment in table.segments if segment not in small_segments
            )
            + compacted_table.segments
        )
        for other_name, other_table in list(self.tables.items()):
            if other_table.segments == table.segments:
                self.tables[other_name] = other_table._replace(segments=segments)

    def share(self, name: str, source: str, schema: str) -> None:
        """Register a table as a view over the current files of ``source``, projected to ``schema``."""
        table = self.tables[source]
        self.tables[name] = table._replace(
            schema=schema, layout=table.layout._replace(buckets=0)
        )

    def _write(
        self, name: str, rows: DataFrame, layout: TableLayout, shards: int
    ) -> StoredTable:
        path = f"{name}/v{self.number:06d}-{uuid.uuid4().hex[:12]}"
        self.written.append(path)
        table = write_table(rows, self.folder, path, layout, shards)
        _log.info("Wrote %d rows to %s.", table.rows, self.folder.location(path))
        return table


class Versions:
    """The published versions of a folder."""

    def __init__(self, folder: Folder):
        self.folder, self._written = folder, []

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        markers = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in self.folder.names(_MARKER_DIR)
        )
        return sorted(int(marker[1]) for marker in markers if marker)

    def open(self, number: int | None = None) -> Version:
        """Open the given version, or the latest by default."""
        number = max(self.numbers(), default=0) if number is None else number
        if number == 0:
            return Version(self.folder, 0, {}, {})
        if not self.folder.has(_marker_path(number)):
            raise LookupError(f"{self.folder.path} has no version {number}.")
        marker = json.loads(self.folder.read_text(_marker_path(number)))
        tables = {
            name: StoredTable.from_json(entry)
            for name, entry in marker["tables"].items()
        }
        return Version(self.folder, number, tables, marker["properties"])

    @contextmanager
    def publish(self, job: str) -> Iterator[DraftVersion]:
        """Yield a draft of the next version, and commit it if the block succeeds and made changes.

        If the block raises, the directories it wrote are deleted and no version number is consumed.
        """
        draft = DraftVersion(self.open())
        try:
            yield draft
        except Exception:
            self._remove(draft.written)
            raise
        self._written += draft.written
        if (draft.tables, draft.properties) == (
            draft.base.tables,
            draft.base.properties,
        ):
            draft.number = draft.base.number
            return self._remove(draft.written)
        draft.properties |= {
            "job": job,
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
        }
        tables = {name: table.to_json() for name, table in sorted(draft.tables.items())}
        marker = json.dumps(
            {"version": draft.number, "properties": draft.properties, "tables": tables}
        )
        if not self.folder.create_text(_marker_path(draft.number), marker):
            self._remove(draft.written)
            raise ConflictError(
                f"Another job has published version {draft.number} of {self.folder.path}."
            )
        _log.info("Published version %d of %s.", draft.number, self.folder.path)

    def restore(self, number: int) -> Version:
        """Republish an earlier version under a new number without copying data."""
        target_version = self.open(number)
        if not all(map(self.folder.has, target_version.paths())):
            raise LookupError(
                f"Files of version {number} of {self.folder.path} are gone."
            )
        with self.publish(f"restore {number}") as draft:
            draft.tables, draft.properties = (
                target_version.tables,
                target_version.properties,
            )
        return draft

    def superseded(self, keep: int = 1) -> list[str]:
        """List directories not referenced by the latest ``keep`` versions, for external cleanup.

        Includes orphaned output from killed jobs, but excludes anything a running job could still publish.
        """
        retained_versions = [
            self.open(number) for number in self.numbers()[-max(keep, 1) :]
        ]
        referenced_paths = {
            path for version in retained_versions for path in version.paths()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidates = []
        for table_name in sorted(
            {name for version in retained_versions for name in version.tables}
        ):
            for dir_match in filter(
                None, map(_WRITE_DIR_PATTERN.fullmatch, self.folder.names(table_name))
            ):
                path = f"{table_name}/{dir_match[0]}"
                if path in referenced_parents:
                    candidates += [
                        f"{path}/{name}"
                        for name in self.folder.names(path)
                        if name.startswith("shard=")
                    ]
                elif int(dir_match[1]) <= retained_versions[-1].number:
                    candidates.append(path)
        return [
            self.folder.location(path)
            for path in candidates
            if path not in referenced_paths
        ]

    def release_own(self) -> None:
        """Delete directories written through this instance that the current version does not reference."""
        referenced_paths = {
            directory
            for path in self.open().paths()
            for directory in (path, path.rpartition("/")[0])
        }
        self._remove([path for path in self._written if path not in referenced_paths])
        self._written = [path for path in self._written if path in referenced_paths]

    def _remove(self, owned_paths: list[str]) -> None:
        for path in owned_paths:
            file_system, hadoop_path = resolve_hadoop_path(
                self.folder.spark, self.folder.location(path)
            )
            file_system.delete(hadoop_path, True)


def _marker_path(number: int) -> str:
    return f"{_MARKER_DIR}/{number:06d}.json"

"""Incrementally sync the dashboard database with a published warehouse, at a cost proportional to the changes.

The database stores a stamp identifying its current version. Segments are immutable, so only those present in
exactly one of the two versions need to be compared.
"""

import hashlib
import logging
from functools import partial

from deckmeta.plans import history, warehouse
from deckmeta.sources.database import Database, DivergedError, Patch
from deckmeta.sources.folder import run_concurrently
from deckmeta.sources.scratch import materialize
from deckmeta.sources.staging_area import TOURNAMENT_LAYOUT, select_tournaments
from deckmeta.sources.versions import Version, Versions

_log = logging.getLogger(__name__)


def sync_database(version: Version, database: Database) -> dict[str, int]:
    """Sync the database to ``version``, whether older or newer than its own, and return the rows written per table.

    Changed tournaments are replaced, as is any changed table not sharded by tournament, all in one transaction.
    Falls back to a full reload if the database holds no version from this folder, if the files needed for the diff
    no longer exist, or if the row count of a patched table was changed externally.
    """
    tables = warehouse.warehouse_tables(version)
    if not tables:
        raise LookupError(
            f"Version {version.number} of {version.folder.path} has no warehouse."
        )
    if db_version := _find_comparable_version(database.stamp(), version):
        patch_results = run_concurrently(
            version.folder.spark,
            *(partial(_compute_patch, db_version, version, name) for name in tables),
        )
        patches = {name: patch for name, patch in zip(tables, patch_results) if patch}
        try:
            database.patch(patches, _version_stamp(db_version), _version_stamp(version))
        except DivergedError as error:
            _log.warning("%s The whole warehouse is loaded again.", error)
        else:
            _log.info(
                "Patched %d tables from version %d to %d.",
                len(patches),
                db_version.number,
                version.number,
            )
            return {name: patch.rows.count() for name, patch in patches.items()}
    row_counts = {
        name: table.rows for name, table in version.section("warehouse").items()
    }
    database.replace_all(
        tables, warehouse.UNIQUE_KEYS, row_counts, _version_stamp(version)
    )
    _log.info(
        "Loaded all %d rows of version %d.", sum(row_counts.values()), version.number
    )
    return row_counts


def _version_stamp(version: Version) -> str:
    """Return the version number plus a hash that distinguishes it from same-numbered versions in other folders."""
    paths = "\n".join(sorted(version.paths("warehouse/")))
    return f"{version.number}-{hashlib.sha256(paths.encode()).hexdigest()}"


def _find_comparable_version(stamp: str | None, wanted: Version) -> Version | None:
    """Return the stamped version if its schemas match ``wanted`` and its replaced segments still exist, else None."""
    version_store = Versions(wanted.folder)
    number = (stamp or "").partition("-")[0]
    if number not in map(str, version_store.numbers()):
        return None
    db_version = version_store.open(int(number))
    old_schemas, new_schemas = (
        {name: table.schema for name, table in version.section("warehouse").items()}
        for version in (db_version, wanted)
    )
    replaced_paths = db_version.paths("warehouse/") - wanted.paths("warehouse/")
    return (
        db_version
        if _version_stamp(db_version) == stamp
        and old_schemas == new_schemas
        and all(map(wanted.folder.has, replaced_paths))
        else None
    )


def _compute_patch(shown: Version, wanted: Version, name: str) -> Patch | None:
    """Return the patch that updates a table from version ``shown`` to ``wanted``, or None if its rows are unchanged."""
    table_key = f"warehouse/{name}"
    folder = wanted.folder
    old_table = shown.tables[table_key]
    new_table = wanted.tables[table_key]
    old_segments = set(old_table.segments)
    new_segments = set(new_table.segments)
    if old_segments == new_segments:
        return None
    before = old_table.read(folder, sorted(old_segments - new_segments))
    after = new_table.read(folder, sorted(new_segments - old_segments))
    changes = history.table_changes({name: before}, {name: after}).filter(
        "rows_added + rows_removed > 0"
    )
    if new_table.layout.shard_by != TOURNAMENT_LAYOUT.shard_by:
        return (
            None
            if changes.isEmpty()
            else Patch(wanted.read(table_key), None, new_table.rows)
        )
    changed_tournaments = select_tournaments(changes.select("tournament_id"))
    return (
        Patch(
            materialize(wanted.read(table_key, changed_tournaments)),
            changed_tournaments.keys,
            new_table.rows,
        )
        if changed_tournaments.shards
        else None
    )

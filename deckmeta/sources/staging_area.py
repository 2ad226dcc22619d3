"""Staging tables for one version of an output folder.

Tables are sharded by tournament, so updating one tournament leaves the other shards untouched. Within a shard, a large
tournament is bucketed by entry or by match, so the warehouse build can group an entry's deck lines or a match's seats
without a shuffle. Every stored row references its source load (a single ingestion of one file).
"""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import union_all
from deckmeta.schemas import ENTRY_KEYS, INPUT_SCHEMAS, STAGED_CARD_SCHEMA
from deckmeta.sources.folder import Folder, empty_table, run_concurrently
from deckmeta.sources.segments import TableLayout, Selection, compute_shard_count
from deckmeta.sources.versions import Version, Versions

# Maps each tournament staging table to the flat input table whose columns it contains.
TOURNAMENT_TABLES = {
    "wrk_tournaments": "tournaments",
    "wrk_decklists": "deck_lines",
    "wrk_matches": "tournament_matches",
    "wrk_match_results": "match_results",
    "wrk_entrants": "entrants",
}
_STAGING_TABLE_NAMES = {
    input_name: name for name, input_name in TOURNAMENT_TABLES.items()
} | {"match_loads": "match_loads"}
STAGED_INPUTS = {*_STAGING_TABLE_NAMES, "card_records"}

TOURNAMENT_LAYOUT = TableLayout("tournament_id", ["tournament_id"], packed=True)
_BUCKET_KEYS = {
    "wrk_decklists": list(ENTRY_KEYS),
    "wrk_matches": ["match_id"],
    "wrk_match_results": ["match_id"],
}
# Approximate deck lines per entry. Files are sized by entry count.
LINES_PER_ENTRY = 12
_ENTRIES_PER_FILE = 100_000
# The task that reads a bucket should be able to sort its deck lines or seats without spilling to disk.
_ENTRIES_PER_BUCKET_RANGE = (5_000, 400_000)
_LONG_SELECTION = 10_000


def select_tournaments(keys_df: DataFrame) -> Selection:
    """Build a selection on ``tournament_id`` and any other columns of ``keys_df``."""
    return Selection.of(keys_df, TOURNAMENT_LAYOUT.shard_by)


class StagingArea:
    """The five tournament tables, the load log and the card catalog. Writable when backed by a draft version."""

    def __init__(self, version: Version):
        self._version = version
        self._spark = version.folder.spark

    @classmethod
    def current(cls, folder: Folder) -> "StagingArea":
        """Open the latest published staging area, given an output folder or its ``staging`` subdirectory."""
        path = folder.path.rstrip("/")
        version = Versions(folder).open()
        if not version.number and path.rpartition("/")[2] == "staging":
            version = Versions(
                Folder(folder.spark, path.removesuffix("staging") or ".")
            ).open()
        return cls(version)

    @property
    def exists(self) -> bool:
        return "staging/wrk_tournaments" in self._version.tables

    @property
    def identity(self) -> str | None:
        """A fingerprint of the staged data based on its segment paths, or None if staging does not exist."""
        paths = "\n".join(sorted(self._version.paths("staging/")))
        return hashlib.sha256(paths.encode()).hexdigest() if self.exists else None

    @property
    def last_match_id(self) -> int:
        """The highest match id assigned since the last full load. Ids of deleted matches are not reused."""
        return self._version.properties.get("last_match_id", 0)

    @property
    def is_imported(self) -> bool:
        """Whether the last full load came from flat tables, whose rows have no source file."""
        return self._version.properties.get("imported", False)

    @property
    def has_outgrown_buckets(self) -> bool:
        """Whether updates have grown the buckets, each read by one task, beyond twice the full-load size limit."""
        decklists_table = self._version.tables.get("staging/wrk_decklists")
        return (
            self.exists
            and decklists_table.rows
            > 2
            * max(_ENTRIES_PER_BUCKET_RANGE)
            * LINES_PER_ENTRY
            * decklists_table.layout.buckets
        )

    def stored(self, name: str) -> DataFrame:
        """Read a staging table, including its lineage columns."""
        return self._version.read(f"staging/{name}")

    def input_table(self, name: str, selection: Selection | None = None) -> DataFrame:
        """Read one of ``STAGED_INPUTS`` from staging with its input schema, for all or selected tournaments."""
        if name == "card_records":
            records_df = self.read_cards().select(
                F.xxhash64("full_url").alias("record_pos"), "*"
            )
            return records_df.withColumn("hp", F.col("hp").cast("string"))
        if not self.exists:
            return empty_table(self._spark, INPUT_SCHEMAS[name])
        columns = [column.split()[0] for column in INPUT_SCHEMAS[name].split(",")]
        df = self._version.read(
            f"staging/{_STAGING_TABLE_NAMES[name]}", selection
        ).select(*columns)
        return df.dropna(subset="load_id") if name == "match_loads" else df

    def simplify(self, tournaments: Selection) -> Selection:
        """Convert a large selection that covers most staged tournaments to an exclusion list."""
        if tournaments.size <= max(
            _LONG_SELECTION, self._version.tables["staging/wrk_tournaments"].rows // 2
        ):
            return tournaments
        return tournaments.by_exclusion(
            union_all(
                self.stored(name).select("tournament_id") for name in TOURNAMENT_TABLES
            )
        )

    def read_tournaments(self) -> dict[str, DataFrame]:
        return {
            name: self.input_table(input_name)
            for name, input_name in TOURNAMENT_TABLES.items()
        }

    def read_cards(self) -> DataFrame:
        is_stored = "staging/tcg_cards" in self._version.tables
        return (
            self.stored("tcg_cards")
            if is_stored
            else empty_table(self._spark, STAGED_CARD_SCHEMA)
        )

    def buckets_for(self, entries: int) -> int:
        """Return the bucket count for a full load with the given number of entries.

        Each bucket is read by one task, so use one bucket per core unless that would make them too small or too large.
        """
        max_buckets, min_buckets = (
            entries // size + 1 for size in _ENTRIES_PER_BUCKET_RANGE
        )
        return max(
            min_buckets, min(self._spark.sparkContext.defaultParallelism, max_buckets)
        )

    def replace_tournaments(
        self, tables: Mapping[str, DataFrame], entries: int
    ) -> None:
        """Overwrite the given tournament tables, sizing their layout by the entry count."""
        bucket_count = self.buckets_for(entries)

        def replace_table(name: str) -> None:
            is_bucketed = name in _BUCKET_KEYS
            layout = (
                TOURNAMENT_LAYOUT._replace(
                    sort_by=_BUCKET_KEYS[name], buckets=bucket_count
                )
                if is_bucketed
                else TOURNAMENT_LAYOUT
            )
            self._version.replace(
                f"staging/{name}",
                tables[name],
                layout,
                estimate_shard_count(entries, layout),
            )

        run_concurrently(
            self._spark, *(partial(replace_table, name) for name in tables)
        )

    def update_tournaments(
        self,
        tables: Mapping[str, DataFrame],
        entries: int,
        leaving: Selection | None = None,
    ) -> None:
        """Delete rows matching ``leaving`` from the given tables and append new rows, sizing the write by ``entries``."""

        def update_table(name: str) -> None:
            shard_count = estimate_shard_count(
                entries, self._version.tables[f"staging/{name}"].layout
            )
            self._version.update(f"staging/{name}", tables[name], leaving, shard_count)

        run_concurrently(self._spark, *(partial(update_table, name) for name in tables))

    def lay_out_anew(self) -> None:
        """Rewrite the tournament tables with shard and bucket counts suited to their current size."""
        entries = self._version.tables["staging/wrk_decklists"].rows // LINES_PER_ENTRY
        self.replace_tournaments(
            {name: self.stored(name) for name in TOURNAMENT_TABLES}, entries
        )
        self.note_load(self.last_match_id, self.is_imported)

    def note_load(self, last_match_id: int, is_imported: bool) -> None:
        """Record load metadata after the tournament tables change, and expose each match's load as ``match_loads``."""
        self._version.properties |= {
            "last_match_id": last_match_id,
            "imported": is_imported,
        }
        self._version.share(
            "staging/match_loads", "staging/wrk_matches", INPUT_SCHEMAS["match_loads"]
        )

    def replace_cards(self, cards: DataFrame) -> None:
        self._version.replace("staging/tcg_cards", cards)

    def revise_cards(self, cards: DataFrame) -> None:
        """Overwrite the card catalog only if it has changed."""
        existing_df = self.read_cards()
        if (
            not cards.exceptAll(existing_df)
            .union(existing_df.exceptAll(cards))
            .isEmpty()
        ):
            self.replace_cards(cards)

    def add_cards(self, cards: DataFrame) -> None:
        """Insert printings that are not already in the catalog."""
        existing_df = self.read_cards()
        new_cards_df = cards.join(existing_df, "full_url", "left_anti")
        if not new_cards_df.isEmpty():
            self.replace_cards(existing_df.unionByName(new_cards_df))


def estimate_shard_count(entries: int, layout: TableLayout = TOURNAMENT_LAYOUT) -> int:
    """Estimate the shard count that meets the target file size for the given number of entries."""
    return compute_shard_count(entries, _ENTRIES_PER_FILE * max(layout.buckets, 10))

"""Shared definitions of the tables that the warehouse and all reports are derived from."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.functions.scores import RECORD_OUTCOMES
from deckmeta.operators import catalog, decks, matchups, outcomes, tournaments
from deckmeta.operators.outcomes import Matches
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.folder import Folder
from deckmeta.sources.segments import Selection
from deckmeta.sources.staging_area import STAGED_INPUTS, StagingArea
from deckmeta.sources.tables import read_table


@dataclass
class Metagame:
    """Lazy views over the flat tables. ``table`` loads them by name, with the staged catalog available as ``cards``.

    A view can be overridden by assignment, e.g. with a materialized copy; views first accessed later use the override.
    ``staging`` identifies the source staging version, and is set only if the tables match it exactly.
    """

    table: Callable[[str], DataFrame]
    staging: str | None = None

    @classmethod
    def of(cls, **tables: DataFrame) -> "Metagame":
        """Create an instance from the given DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Metagame":
        """Read a folder's staging area, falling back to its Parquet input tables. Only accessed tables must exist."""
        staged = cls.from_staging(StagingArea.current(Folder(spark, folder)))

        def load_table(name: str) -> DataFrame:
            if staged.staging and name in {*STAGED_INPUTS, "cards"}:
                return staged.table(name)
            if name == "cards":
                return catalog.stage_cards(read_table(spark, folder, "card_records"))
            return read_table(spark, folder, name)

        return cls(cache(load_table), staged.staging)

    @classmethod
    def from_staging(
        cls, staging: StagingArea, selection: Selection | None = None
    ) -> "Metagame":
        """Read one version of the staging tables, optionally filtered to the selected tournaments."""

        def load_table(name: str) -> DataFrame:
            return (
                staging.read_cards()
                if name == "cards"
                else staging.input_table(name, selection)
            )

        return cls(cache(load_table), None if selection else staging.identity)

    def with_tables(self, **tables: DataFrame) -> "Metagame":
        """Return a new instance with the given tables overridden."""
        return Metagame(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    @cached_property
    def flagged_cards(self) -> DataFrame:
        """The staged catalog with ``is_last_evolution``."""
        return catalog.flag_last_evolution(self.table("cards"))

    @cached_property
    def archetypes(self) -> DataFrame:
        """Each entry's ``deck`` name and the ``card_urls`` it is derived from."""
        return decks.assign_deck_archetypes(
            self.table("deck_lines"), self.flagged_cards
        )

    @cached_property
    def decks(self) -> DataFrame:
        """Each entry's ``deck``, which may be null."""
        return self.archetypes.drop("card_urls")

    @cached_property
    def entries(self) -> DataFrame:
        """The entries with a non-null ``deck``."""
        return self.decks.filter(F.col("deck").isNotNull())

    @cached_property
    def dated_entries(self) -> DataFrame:
        """``entries`` with ``played_at``, limited to tournaments that have a header."""
        return self.with_tournament(self.entries)

    @cached_property
    def placed_entries(self) -> DataFrame:
        """``entries`` with ``final_placing`` and ``country``, where known."""
        return self.entries.join(self.entrants, list(ENTRY_KEYS), "left")

    @cached_property
    def lists(self) -> DataFrame:
        """Each entry's cleaned decklist, as ``cards``."""
        return decks.build_decklists(self.table("deck_lines"), self.table("cards"))

    @cached_property
    def numbered_cards(self) -> DataFrame:
        """The printings that have a name, with the ``card_id`` assigned to that name."""
        return catalog.assign_card_ids(self.table("cards"))

    @cached_property
    def builds(self) -> DataFrame:
        """``lists`` with card ids instead of names: the compact encoding used by models and searches."""
        return decks.build_decklists(
            self.table("deck_lines"), self.numbered_cards, "card_id"
        )

    @cached_property
    def tournaments(self) -> DataFrame:
        """One row per tournament that has a header."""
        return tournaments.tournament_facts(self.table("tournaments"))

    @cached_property
    def entrants(self) -> DataFrame:
        """One row per player and tournament, with or without a decklist."""
        return tournaments.aggregate_entrants(self.table("entrants"))

    @cached_property
    def latest_sets(self) -> DataFrame:
        """Each tournament's latest set, matched by card name."""
        return tournaments.latest_sets(self.table("deck_lines"), self.table("cards"))

    @cached_property
    def matches(self) -> Matches:
        """The seats of every match. This is the only view that triggers a Spark job, to check for oversized matches."""
        return outcomes.group_matches(
            self.table("match_results"), self.table("tournament_matches")
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """One labelled result per match and player."""
        return outcomes.label_outcomes(self.matches)

    @cached_property
    def records(self) -> DataFrame:
        """Each player's wins, losses and draws in each tournament."""
        return outcomes.aggregate_entry_results(self.outcomes)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per known match between exactly two players."""
        return outcomes.get_two_player_matches(self.matches)

    @cached_property
    def matchups(self) -> DataFrame:
        """Deck-versus-deck counts per tournament."""
        return matchups.compute_matchup_stats(self.matches, self.decks)

    @cached_property
    def meetings(self) -> DataFrame:
        """Unaggregated deck-versus-deck counts, for reports that group by other keys."""
        return matchups.meetings(self.matches, self.decks)

    @cached_property
    def head_to_head(self) -> DataFrame:
        """Matchup counts between named archetypes across all tournaments."""
        return matchups.head_to_head(self.meetings)

    def with_tournament(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``played_at``, ``field_size`` and ``organizer``; an inner join drops tournaments without a header."""
        return lookup_join(df, self.tournaments, ["tournament_id"], how)

    def with_record(self, entries: DataFrame) -> DataFrame:
        """Add ``wins``, ``losses`` and ``draws``, which default to 0 for entries without matches."""
        return entries.join(self.records, list(ENTRY_KEYS), "left").fillna(
            0, list(RECORD_OUTCOMES)
        )

    def with_era(self, df: DataFrame) -> DataFrame:
        """Add ``extension_max``, keeping only rows whose tournament has both a header and a latest set."""
        eras = self.latest_sets.join(
            self.tournaments, "tournament_id", "left_semi"
        ).drop("extension_order")
        return lookup_join(df, eras, ["tournament_id"])

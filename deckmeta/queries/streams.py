"""Queries that backfill a streaming job from historical input data and return its output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deckmeta.plans.metagame import Metagame
from deckmeta.sources.folder import Folder, empty_table
from deckmeta.sources.scratch import materialize, new_folder
from deckmeta.sources.tables import read_for_parsing, read_table
from deckmeta.sources.versions import Versions
from deckmeta.streaming import decklists, matches, tournaments, warehouse
from deckmeta.streaming.runner import replay
from deckmeta.streaming.tournaments import RunningTotal

_MATCHUPS_SCHEMA = "tournament_id STRING, deck1 STRING, deck2 STRING, total_match BIGINT, match_win BIGINT, match_loose BIGINT"


def stream_ingest_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest tournament files in arrival order, deduplicated by tournament, and return the ingest log."""
    output = new_folder(spark, "ingest")
    _replay_ingestion(folder, output)
    return tournaments.read_ingest_log(output)


def stream_matchup_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall deck matchup totals, updated incrementally as files arrive."""
    return _compute_running_total(spark, folder, tournaments.matchup_totals)


def stream_weekly_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries per archetype and week played, updating the counts for late-arriving files."""
    return _compute_running_total(spark, folder, tournaments.weekly_archetypes)


def stream_match_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's winners and losers, updated as each seat's result arrives."""
    output = new_folder(spark, "outcomes")
    known_matches = read_table(spark, folder, "tournament_matches")
    results = read_table(spark, folder, "match_results")
    replay(
        results,
        lambda stream: matches.track_match_outcomes(stream, known_matches, output),
    )
    return matches.match_outcomes(output).read()


def stream_page_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's decklist, replaced whenever a newer version of its page arrives."""
    output = new_folder(spark, "decklists")
    replay(
        read_for_parsing(spark, folder, "site_pages"),
        lambda stream: decklists.track_decklists(stream, output),
    )
    return decklists.page_decklists(output).read()


def stream_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a full warehouse version per micro-batch of files, and return the latest version's matchups."""
    output = new_folder(spark, "warehouse")
    card_records = read_table(spark, folder, "card_records")
    files = read_for_parsing(spark, folder, "tournament_files")
    replay(
        files,
        lambda stream: warehouse.stream_files_to_warehouse(
            stream, card_records, output
        ),
        arrival="modified_at",
    )
    version = Versions(output).open()
    return (
        version.read("warehouse/stats_decks")
        if version.number
        else empty_table(spark, _MATCHUPS_SCHEMA)
    )


def _compute_running_total(
    spark: SparkSession,
    folder: str,
    build_total: Callable[[Folder, DataFrame], RunningTotal],
) -> DataFrame:
    output = new_folder(spark, "totals")
    total = build_total(
        output, materialize(Metagame.from_tables(spark, folder).flagged_cards)
    )
    _replay_ingestion(folder, output, [total])
    return total.table.read()


def _replay_ingestion(
    folder: str, output: Folder, totals: Sequence[RunningTotal] = ()
) -> None:
    files = read_for_parsing(output.spark, folder, "tournament_files")
    replay(
        files,
        lambda stream: tournaments.ingest_tournaments(stream, output, totals),
        arrival="modified_at",
    )

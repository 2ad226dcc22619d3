"""Streaming ingestion of tournament files, with running totals updated from the ingested documents."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.functions.dates import parse_event_time, week_start
from deckmeta.operators import decks, matchups, outcomes, staging
from deckmeta.operators.checked import accepted
from deckmeta.operators.documents import document_count_columns, parse_files
from deckmeta.operators.relational import first_per_key, lookup_join
from deckmeta.sources.batch_table import BatchTable, KeyedTable
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.key_index import KeyIndex
from deckmeta.sources.quarantine import quarantine
from deckmeta.sources.scratch import RollingScratch
from deckmeta.streaming.runner import run_available_batches

LATE_AFTER_HOURS = 168


class RunningTotal(NamedTuple):
    """A counter table and the function that computes its increments from a batch of new documents."""

    table: KeyedTable
    increments: Callable[[DataFrame], DataFrame]


def get_documents_sink(output: Folder) -> BatchTable:
    """Return the sink of ``ingest_tournaments``: one full document per tournament, with its source file."""
    return BatchTable(
        output,
        "ingested",
        f"file_path STRING, modified_at TIMESTAMP_NTZ, {schemas.DOCUMENT_SCHEMA}",
    )


def ingest_tournaments(
    files_df: DataFrame, output: Folder, totals: Sequence[RunningTotal] = ()
) -> None:
    """Ingest the first accepted file of each tournament from a stream of files, and update the totals.

    Batches are deduplicated against an index of ingested ids to avoid scanning the sink. Unlike a watermark, the
    index detects duplicates no matter how late they arrive. Pass the same ``totals`` on every run.
    """
    sink = get_documents_sink(output)
    scratch = RollingScratch()
    index = KeyIndex(output / "ingested_ids", sink, "id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = scratch.write(parse_files(batch_df))
        new_df = index.unseen(accepted(parsed_df).drop("body"), before=batch_id)
        documents_df, _ = run_concurrently(
            output.spark,
            partial(
                sink.commit,
                first_per_key(new_df, ["id"], "modified_at", "file_path"),
                batch_id,
            ),
            partial(
                quarantine,
                parsed_df,
                output,
                f"streamed_files/batch={batch_id}",
                ["file_path", "body"],
            ),
        )
        for total in totals:
            total.table.add(total.increments(documents_df), batch_id)

    run_available_batches(files_df, output, "ingested", write_batch)


def matchup_totals(output: Folder, flagged_cards: DataFrame) -> RunningTotal:
    """Return the running total of deck-versus-deck counts over all ingested tournaments."""

    def compute_increments(documents_df: DataFrame) -> DataFrame:
        archetypes_df = decks.assign_deck_archetypes(
            staging.stage_decklists(documents_df), flagged_cards
        )
        matches = outcomes.split_matches_by_size(
            staging.build_seated_matches(documents_df),
            outcomes.has_large_matches(documents_df),
        )
        return matchups.meetings(matches, archetypes_df).drop("tournament_id")

    schema = "deck1 STRING, deck2 STRING, total_match BIGINT, match_win BIGINT, match_loose BIGINT"
    return RunningTotal(
        KeyedTable(output, "matchup_totals", schema, ["deck1", "deck2"]),
        compute_increments,
    )


def weekly_archetypes(output: Folder, flagged_cards: DataFrame) -> RunningTotal:
    """Return the running total of entries per archetype and event week.

    A late-arriving file updates its event week and is also counted in ``late_entries``.
    """

    def compute_increments(documents_df: DataFrame) -> DataFrame:
        played_at = parse_event_time(F.col("date"))
        is_late = F.col("modified_at") > played_at + F.make_dt_interval(
            hours=F.lit(LATE_AFTER_HOURS)
        )
        arrivals_df = documents_df.select(
            F.col("id").alias("tournament_id"),
            week_start(played_at).alias("week_start"),
            is_late.alias("is_late"),
        )
        archetypes_df = decks.assign_deck_archetypes(
            staging.stage_decklists(documents_df), flagged_cards
        )
        return lookup_join(
            archetypes_df.dropna(subset="deck"), arrivals_df, ["tournament_id"]
        ).select(
            "week_start",
            "deck",
            F.lit(1).alias("entries"),
            F.col("is_late").cast("int").alias("late_entries"),
        )

    schema = "week_start DATE, deck STRING, entries BIGINT, late_entries BIGINT"
    return RunningTotal(
        KeyedTable(output, "weekly_archetypes", schema, ["week_start", "deck"]),
        compute_increments,
    )


def read_ingest_log(output: Folder) -> DataFrame:
    """Return one row per ingested tournament, with its source file, date and record counts."""
    documents_df = get_documents_sink(output).read()
    log_df = documents_df.select(
        F.col("id").alias("tournament_id"),
        "file_path",
        "modified_at",
        parse_event_time(F.col("date")).alias("tournament_date"),
        *document_count_columns(),
    )
    return log_df.drop("decklist_count")

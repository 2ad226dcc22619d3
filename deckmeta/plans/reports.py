"""Build the dashboard's report tables from flat tables, staging tables or the raw collected files."""

from functools import partial

from pyspark.sql import DataFrame

from deckmeta.analytics import archetypes, players
from deckmeta.functions.scores import RECORD_OUTCOMES
from deckmeta.plans.loading import parse_loads, replace_staging
from deckmeta.plans.metagame import Metagame
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.scratch import materialize_all
from deckmeta.sources.versions import Version, Versions


def entry_records(game: Metagame) -> DataFrame:
    """Return each entry's archetype, date, placing and match record."""
    facts = game.with_tournament(game.with_record(game.placed_entries), "left")
    return facts.select(
        *ENTRY_KEYS, "deck", "played_at", "final_placing", *RECORD_OUTCOMES
    )


def top_cut_conversion(game: Metagame) -> DataFrame:
    """Compute how often each archetype reaches the top eight or wins in larger tournaments."""
    return archetypes.top_cut_conversion(game.with_tournament(game.placed_entries))


def player_careers(game: Metagame) -> DataFrame:
    """Summarize each player's tournaments, titles, match record and most-played archetype."""
    appearances = game.with_record(
        game.entrants.join(game.decks, list(ENTRY_KEYS), "left")
    )
    return players.summarize_careers(game.with_tournament(appearances, "left"))


def files_to_reports(
    files: DataFrame, card_records: DataFrame, output: Folder
) -> dict[str, DataFrame]:
    """Publish new staging tables and their three reports as one version, and return the reports read back from it."""
    with Versions(output).publish("files_to_reports") as draft:
        game = Metagame.from_staging(
            replace_staging(draft, parse_loads(files), card_records)
        )
        game.decks, game.records, game.entrants = materialize_all(
            game.decks, game.records, game.entrants
        )
        tables = {
            report.__name__: report(game)
            for report in (entry_records, top_cut_conversion, player_careers)
        }
        run_concurrently(
            output.spark,
            *(
                partial(draft.replace, f"dashboard/{name}", tables[name])
                for name in tables
            ),
        )
    return read_report_tables(draft)


def read_report_tables(version: Version) -> dict[str, DataFrame]:
    """Read a version's report tables, keyed by name. They reflect the last ``files_to_reports`` run, if any."""
    return {
        name: table.read(version.folder)
        for name, table in version.section("dashboard").items()
    }

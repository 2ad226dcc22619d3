"""Data repair jobs. They write corrected copies of the match tables and audit reports, and never modify their inputs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators import repairs
from deckmeta.plans.metagame import Metagame
from deckmeta.plans.warehouse import derive_warehouse
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.scratch import materialize


def remove_duplicate_loads(
    game: Metagame, load_log: DataFrame, output: Folder
) -> tuple[Metagame, DataFrame]:
    """Write deduplicated match tables to ``cleaned`` and quarantine each tournament's later loads.

    Returns a ``Metagame`` backed by the cleaned tables, and a report covering every load.
    """
    tables = {
        name: game.table(name) for name in ("tournament_matches", "match_results")
    }
    classified = materialize(
        repairs.classify_loads(tables["tournament_matches"], load_log)
    )
    conflicts = (
        classified.filter("contested")
        .select("match_id", "load_id", "kept_load_id", "action")
        .distinct()
    )
    results = materialize(tables["match_results"].join(conflicts, "match_id", "left"))
    is_removed = F.col("action").eqNullSafe("removed")
    reason = F.lit("double_load").alias("reason")
    retained, quarantined = {}, {}
    for name, df in zip(tables, (classified, results)):
        columns = tables[name].columns
        retained[name] = df.filter(~is_removed).select(*columns)
        quarantined[f"reloaded_{name}"] = df.filter(is_removed).select(
            *columns, "load_id", "kept_load_id", reason
        )
    build_report = partial(
        repairs.describe_loads, classified, results, results.dropna(subset="action")
    )
    cleaned, _, report = run_concurrently(
        output.spark,
        partial((output / "cleaned").replace_all, retained),
        partial((output / "quarantine").replace_all, quarantined),
        lambda: output.replace("reports/loads", build_report()),
    )
    return game.with_tables(**cleaned), report


def repair_player_ids(game: Metagame, output: Folder) -> tuple[Metagame, DataFrame]:
    """Write ``repaired/match_results`` with corrected player IDs, plus reports of changed and unresolved IDs.

    Returns a ``Metagame`` backed by the repaired results, and those results with ``original_id`` and ``status``.
    """
    results = game.table("match_results")
    entries = (
        game.table("entrants")
        .select(*ENTRY_KEYS)
        .union(game.table("deck_lines").select(*ENTRY_KEYS))
        .distinct()
    )
    corrected = repairs.mend_player_ids(
        results, game.table("tournament_matches"), entries
    )
    corrected = materialize(corrected.sortWithinPartitions("match_id"))
    status = F.col("status")
    changed = corrected.filter(status == "repaired").drop("score", "status", "is_first")
    unresolved = corrected.filter(status.isin("ambiguous", "unknown")).groupBy(
        *ENTRY_KEYS, status
    )
    written = output.replace_all(
        {
            "repaired/match_results": corrected.filter("is_first").drop("is_first"),
            "reports/changed_player_ids": changed.distinct(),
            "reports/unresolved_player_ids": unresolved.agg(
                F.count_distinct("match_id").alias("match_count")
            ),
        }
    )
    repaired = written["repaired/match_results"]
    return game.with_tables(match_results=repaired.select(*results.columns)), repaired


def repair_warehouse(
    game: Metagame, load_log: DataFrame, output: Folder
) -> dict[str, DataFrame]:
    """Remove duplicate loads, repair player IDs, and rebuild the seven derived tables from the result."""
    cleaned, _ = remove_duplicate_loads(game, load_log, output)
    repaired, _ = repair_player_ids(cleaned, output)
    return derive_warehouse(repaired, output)

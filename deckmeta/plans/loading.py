"""Full and incremental jobs that load tournament files and card records into persisted tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.operators import catalog, staging
from deckmeta.operators.checked import accepted
from deckmeta.operators.documents import (
    document_count_columns,
    ingest_total_aggregates,
    parse_files,
)
from deckmeta.operators.relational import (
    first_per_key,
    lookup_join,
    lookup_join_by_id,
    union_all,
    estimate_task_count,
)
from deckmeta.plans.strict import faults_of, require_no_faults
from deckmeta.sources.folder import Folder, empty_table, run_concurrently
from deckmeta.sources.metrics import measure
from deckmeta.sources.quarantine import quarantine, screen
from deckmeta.sources.rejects import forget_rejects, replace_rejects, revise_rejects
from deckmeta.sources.scratch import materialize
from deckmeta.sources.segments import Selection, mark_prepartitioned
from deckmeta.sources.staging_area import (
    LINES_PER_ENTRY,
    TOURNAMENT_TABLES,
    StagingArea,
)
from deckmeta.sources.versions import DraftVersion, Versions

_log = logging.getLogger(__name__)

_FILE_QUARANTINE_COLUMNS = ("file_path", "body")
# Lineage columns of each staging table. They are null for imported rows.
_LINEAGE_COLUMNS = {
    "wrk_tournaments": "load_id BIGINT, file_path STRING, modified_at TIMESTAMP_NTZ",
    "wrk_decklists": "load_id BIGINT",
    "wrk_entrants": "load_id BIGINT",
    "wrk_matches": "file_path STRING, match_pos INT, load_id BIGINT, loaded_at TIMESTAMP_NTZ",
    "wrk_match_results": "load_id BIGINT",
}
# One match row plus, typically, two result rows.
_ROWS_PER_MATCH = 3


class Loads(NamedTuple):
    """Materialized documents with ``load_id`` and validation results, plus ingest totals measured during the write."""

    checked: DataFrame
    totals: dict[str, int]

    @classmethod
    def of(cls, checked: DataFrame) -> "Loads":
        return cls(*measure(checked, materialize, **ingest_total_aggregates()))

    @property
    def documents(self) -> DataFrame:
        return accepted(self.checked)

    def quarantine(self, output: Folder, name: str = "tournament_files") -> "Loads":
        """Quarantine the rejected files under ``name``."""
        quarantine(self.checked, output, name, _FILE_QUARANTINE_COLUMNS)
        return self

    def set_aside(self, draft: DraftVersion) -> None:
        """Quarantine the rejected files of a full load, and record them in its draft version."""
        replace_rejects(draft, self.quarantine(draft.folder).checked)


def load_id() -> Column:
    """Return a file's load id: a hash of its path and content, so it changes whenever the file does."""
    return F.xxhash64("file_path", "body").alias("load_id")


def parse_loads(files: DataFrame) -> Loads:
    """Parse every file once, and log the ingest totals."""
    parsed = Loads.of(parse_files(files.withColumn("load_id", load_id()), "load_id"))
    _log.info(
        "Read %(rows)d files and rejected %(rejected)d. "
        "The others hold %(players)d players, %(decklists)d decklists, %(lines)d lines and %(matches)d matches.",
        parsed.totals,
    )
    return parsed


def load_cards(
    records: DataFrame, output: Folder, name: str = "card_records"
) -> DataFrame:
    """Quarantine invalid card records under ``name`` and return the staged catalog."""
    quarantine(catalog.validate_card_records(records), output, name, records.columns)
    return catalog.stage_cards(records)


def validate_files(files: DataFrame, output: Folder) -> DataFrame:
    """Quarantine the files that would fail to load, and return the validation result for every file."""
    checked = materialize(
        parse_files(files).select(*_FILE_QUARANTINE_COLUMNS, "reason")
    )
    quarantine(checked, output, "tournament_files", _FILE_QUARANTINE_COLUMNS)
    return checked.select(
        "file_path", F.col("reason").isNull().alias("accepted"), "reason"
    )


def compact_files(files: DataFrame, output: Folder) -> DataFrame:
    """Overwrite ``documents`` with one nested row per accepted file, and return the persisted table."""
    documents = screen(
        parse_files(files), output, "tournament_files", _FILE_QUARANTINE_COLUMNS
    ).drop("modified_at", "body")
    return output.replace("documents", documents.hint("rebalance"))


def load_staging_tables(
    files: DataFrame, card_records: DataFrame, output: Folder, strict: bool = False
) -> dict[str, DataFrame]:
    """Publish a full refresh of ``staging`` and return the five persisted tables that the warehouse is derived from.

    The entrants and the load log are also staged. If ``strict``, any rejected file or card record fails the
    whole refresh.
    """
    parsed = parse_loads(files)
    if strict:
        card_errors = faults_of(
            catalog.validate_card_records(card_records),
            F.format_string("record %d", "record_pos"),
        )
        errors = faults_of(parsed.checked, F.col("file_path")).union(card_errors)
        staging_tables = _build_entry_tables(parsed.documents) | _build_match_tables(
            parsed.documents, staging.allocate_match_id_ranges(parsed.documents)
        )
        valid_tables = _get_warehouse_inputs(
            staging_tables, catalog.stage_cards(card_records)
        ).values()
        require_no_faults("load_staging_tables", errors, valid_tables, output)
    with Versions(output).publish("load_staging_tables") as draft:
        area = replace_staging(draft, parsed, card_records)
    return _get_warehouse_inputs(area.read_tournaments(), area.read_cards())


def import_flat_tables(
    tables: Mapping[str, DataFrame], output: Folder, cards: DataFrame | None = None
) -> None:
    """Publish ``staging`` from externally loaded flat tables, keyed by name. Omitted tables default to empty.

    New match ids continue from the highest id in use, including orphaned results, so no new match joins to an orphan.
    """
    empty_tables = {
        input_name: empty_table(output.spark, schemas.INPUT_SCHEMAS[input_name])
        for input_name in TOURNAMENT_TABLES.values()
    }
    staging_tables = {
        name: {**empty_tables, **tables}[input_name]
        for name, input_name in TOURNAMENT_TABLES.items()
    }
    used_ids = union_all(
        staging_tables[name].select("match_id")
        for name in ("wrk_matches", "wrk_match_results")
    )
    last_match_id, row_count = used_ids.agg(
        F.coalesce(F.max("match_id"), F.lit(0)), F.count("*")
    ).first()
    task_count = estimate_task_count(output.spark, row_count // _ROWS_PER_MATCH)
    entry_count = staging_tables["wrk_decklists"].count() // LINES_PER_ENTRY
    with Versions(output).publish("import_flat_tables") as draft:
        area = StagingArea(draft)
        results, matches = (
            staging_tables["wrk_match_results"],
            staging_tables["wrk_matches"],
        )
        results = lookup_join_by_id(
            results, matches, "match_id", task_count, area.buckets_for(entry_count)
        )
        staging_tables["wrk_match_results"] = mark_prepartitioned(results)
        for name, lineage_schema in _LINEAGE_COLUMNS.items():
            staging_tables[name] = staging_tables[name].unionByName(
                empty_table(output.spark, lineage_schema), allowMissingColumns=True
            )
        area.replace_tournaments(staging_tables, entry_count)
        area.note_load(last_match_id, is_imported=True)
        forget_rejects(draft)
        if cards is not None:
            area.replace_cards(cards)


def append_new_tournaments(files: DataFrame, output: Folder) -> DataFrame:
    """Append tournaments not yet in ``staging``, each from its earliest accepted file, continuing the match id sequence.

    Writes and returns a report of each accepted file's ``action`` (known, appended or repeat) and added row counts.
    """
    with Versions(output).publish("append_new_tournaments") as draft:
        return stage_new_tournaments(draft, files)


def replace_staging(
    draft: DraftVersion, parsed: Loads, card_records: DataFrame
) -> StagingArea:
    """Run the full refresh of ``load_staging_tables`` within an existing draft version."""
    area, output = StagingArea(draft), draft.folder
    run_concurrently(
        output.spark,
        partial(stage_all, area, parsed),
        partial(parsed.set_aside, draft),
        lambda: area.replace_cards(load_cards(card_records, output)),
    )
    return area


def stage_all(area: StagingArea, parsed: Loads) -> None:
    """Overwrite a draft's tournament staging tables from the accepted files, with match ids starting at 1."""
    _write_staging_tables(parsed, 0, area.replace_tournaments)
    area.note_load(parsed.totals["matches"], is_imported=False)


def update_staging(
    area: StagingArea, parsed: Loads, leaving: Selection | None = None
) -> DataFrame:
    """Stage the accepted files in a draft, delete the rows selected by ``leaving``, and return the new match id ranges."""
    write_tables = (
        partial(area.update_tournaments, leaving=leaving)
        if area.exists
        else area.replace_tournaments
    )
    id_ranges = _write_staging_tables(parsed, area.last_match_id, write_tables)
    area.note_load(area.last_match_id + parsed.totals["matches"], area.is_imported)
    return id_ranges


def stage_new_tournaments(draft: DraftVersion, files: DataFrame) -> DataFrame:
    """Run the incremental load of ``append_new_tournaments`` within an existing draft version."""
    area, output = StagingArea(draft), draft.folder
    parsed = parse_loads(files).quarantine(
        output, f"appended_files/version={draft.number}"
    )
    actions, _ = run_concurrently(
        output.spark,
        partial(
            materialize,
            _classify_file_actions(parsed.documents, area.input_table("tournaments")),
        ),
        partial(revise_rejects, draft, parsed.checked, offered=parsed.checked),
    )
    new_documents = _select_files_to_append(actions).filter(parsed.documents)
    new_loads = Loads.of(new_documents.withColumn("reason", F.lit(None).cast("string")))
    id_ranges = update_staging(area, new_loads)
    added_counts = new_loads.documents.select(
        "file_path",
        *document_count_columns(),
        staging.result_count().alias("result_count"),
    )
    report = (
        actions.join(added_counts, "file_path", "left")
        .join(id_ranges.select("file_path", "first_match_id"), "file_path", "left")
        .select(
            *actions.columns,
            F.coalesce("line_count", F.lit(0)).cast("long").alias("lines_added"),
            F.coalesce("match_count", F.lit(0)).cast("long").alias("matches_added"),
            F.coalesce("result_count", F.lit(0)).alias("results_added"),
            "first_match_id",
        )
    )
    return output.replace("reports/appended_files", report)


def merge_cards(records: DataFrame, output: Folder, origin: str) -> DataFrame:
    """Insert the printings not yet in ``catalog``, tagged with their ``origin``, and return the full catalog.

    Existing printings are never updated, so the merge is idempotent: a rerun inserts only what is still missing.
    """
    schema = f"{schemas.STAGED_CARD_SCHEMA}, origin STRING"
    existing_cards = output.read_or_empty("catalog", schema)
    new_cards = load_cards(records, output, f"{origin}_card_records").join(
        existing_cards, "full_url", "left_anti"
    )
    output.append("catalog", new_cards.withColumn("origin", F.lit(origin)))
    return output.read("catalog", schema)


def _write_staging_tables(
    parsed: Loads,
    last_match_id: int,
    write_tables: Callable[[Mapping[str, DataFrame], int], None],
) -> DataFrame:
    """Write the entry tables in parallel with match id allocation and the match tables. Return the id ranges."""
    documents = parsed.documents
    entry_count = parsed.totals["players"]

    def write_matches() -> DataFrame:
        id_ranges = materialize(
            staging.allocate_match_id_ranges(documents, last_match_id)
        )
        write_tables(_build_match_tables(documents, id_ranges), entry_count)
        return id_ranges

    id_ranges, _ = run_concurrently(
        documents.sparkSession,
        write_matches,
        partial(write_tables, _build_entry_tables(documents), entry_count),
    )
    return id_ranges


def _build_entry_tables(documents: DataFrame) -> dict[str, DataFrame]:
    return {
        "wrk_tournaments": staging.stage_tournaments(
            documents, "load_id", "file_path", "modified_at"
        ),
        "wrk_decklists": staging.stage_decklists(documents, "load_id"),
        "wrk_entrants": staging.stage_entrants(documents, "load_id"),
    }


def _build_match_tables(
    documents: DataFrame, id_ranges: DataFrame
) -> dict[str, DataFrame]:
    """Build the match tables. ``loaded_at`` is the file's modification time, so it is deterministic across restarts."""
    load_metadata = documents.select(
        "file_path", "load_id", F.col("modified_at").alias("loaded_at")
    )
    seated_matches = staging.build_seated_matches(documents, id_ranges, "load_id")
    return {
        "wrk_matches": staging.stage_matches(
            id_ranges.join(load_metadata, "file_path"), "load_id", "loaded_at"
        ),
        "wrk_match_results": staging.stage_match_results(
            seated_matches, "tournament_id", "load_id"
        ),
    }


def _get_warehouse_inputs(
    staging_tables: dict[str, DataFrame], cards: DataFrame
) -> dict[str, DataFrame]:
    return {
        name: df for name, df in staging_tables.items() if name != "wrk_entrants"
    } | {"tcg_cards": cards}


def _classify_file_actions(documents: DataFrame, headers: DataFrame) -> DataFrame:
    files = documents.select(
        "file_path", "modified_at", F.col("id").alias("tournament_id")
    )
    new_tournaments = first_per_key(
        files, ["tournament_id"], "modified_at", "file_path"
    ).join(headers.select("tournament_id").distinct(), "tournament_id", "left_anti")
    chosen_paths = new_tournaments.select(
        "tournament_id", F.col("file_path").alias("chosen_path")
    )
    action = (
        F.when(F.col("chosen_path").isNull(), "known")
        .when(F.col("chosen_path") == F.col("file_path"), "appended")
        .otherwise("repeat")
    )
    return lookup_join(files, chosen_paths, ["tournament_id"], "left").select(
        "file_path", "tournament_id", action.alias("action")
    )


def _select_files_to_append(actions: DataFrame) -> Selection:
    """Select the files to append. If there are too many to broadcast, select by excluding the other files instead."""
    selection = Selection.of(
        actions.filter(F.col("action") == "appended").select("file_path"), "file_path"
    )
    return (
        selection
        if selection.is_short
        else selection.by_exclusion(actions.select("file_path"))
    )

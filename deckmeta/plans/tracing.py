"""Trace each tournament through the pipeline (listing, file, staging) to find where ingestion stalled."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.extract.listings import extract_collected_ids
from deckmeta.operators.checked import accepted, first_failure_reason, rejected
from deckmeta.operators.documents import parse_files
from deckmeta.operators.relational import union_all
from deckmeta.plans.collection import harvest_tournaments
from deckmeta.plans.metagame import Metagame
from deckmeta.settings import DEFAULT_SITES, Sites
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.scratch import materialize

_COUNT_COLUMNS = (
    "accepted_files",
    "rejected_files",
    "header_rows",
    "line_rows",
    "match_rows",
)


def trace_tournaments(
    fetches: DataFrame,
    files: DataFrame,
    game: Metagame,
    output: Folder,
    sites: Sites = DEFAULT_SITES,
    prefix: str = "output/",
) -> DataFrame:
    """Return file counts, row counts and ``state`` per tournament that is listed, has a file or has staged rows.

    Accepted files are keyed by the ID they contain, rejected files by the ID in their path ``<prefix><id>.json``.
    Tournaments that are not loaded are written to ``reports/open_tournaments``. The first matching state applies:

    - ``loaded``: it has a staged header;
    - ``to_load``: it has an accepted file;
    - ``recollect``: a file named after its ID blocks collection but does not load this tournament;
    - ``to_collect``: its pages are complete;
    - ``no_decklists``: its standings are valid, but no player published a decklist;
    - ``held_back``: it is listed, but a page is missing or invalid;
    - ``headless``: it only has orphaned deck lines or matches.
    """
    collected_ids = materialize(extract_collected_ids(files, prefix).distinct())
    extracted, validated_files = run_concurrently(
        output.spark,
        partial(harvest_tournaments, fetches, collected_ids, sites),
        partial(
            materialize,
            parse_files(files).select(
                "file_path", F.col("id").alias("tournament_id"), "reason"
            ),
        ),
    )
    sources = {
        "listings": accepted(extracted.listed),
        "accepted_files": accepted(validated_files),
        "rejected_files": extract_collected_ids(rejected(validated_files), prefix),
        "header_rows": game.table("tournaments"),
        "line_rows": game.table("deck_lines"),
        "match_rows": game.table("tournament_matches"),
        "named_files": collected_ids,
        "documents": accepted(extracted.documents).withColumnRenamed(
            "id", "tournament_id"
        ),
        "bare_standings": accepted(extracted.standings).filter(
            ~F.exists("players", lambda player: player["has_decklist"])
        ),
    }
    # A union and one aggregation replace eight outer joins, and partial aggregation limits skew from hot tournament IDs.
    combined = union_all(
        df.select("tournament_id", F.lit(kind).alias("kind"))
        for kind, df in sources.items()
    )
    counts = combined.groupBy("tournament_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in sources)
    )
    has_rows = {kind: F.col(kind) > 0 for kind in sources}
    state = first_failure_reason(
        loaded=has_rows["header_rows"],
        to_load=has_rows["accepted_files"],
        recollect=has_rows["named_files"],
        to_collect=has_rows["documents"],
        no_decklists=has_rows["listings"] & has_rows["bare_standings"],
        held_back=has_rows["listings"],
        headless=F.lit(True),
    )
    tournaments = counts.filter(F.greatest("listings", *_COUNT_COLUMNS) > 0).withColumn(
        "is_listed", has_rows["listings"]
    )
    report = materialize(
        tournaments.select(
            "tournament_id", "is_listed", *_COUNT_COLUMNS, state.alias("state")
        )
    )
    not_loaded = report.filter(F.col("state") != "loaded")
    output.replace(
        "reports/open_tournaments", not_loaded.select("tournament_id", "state")
    )
    return report

"""Data quality reports for issues that ingestion silently ignores.

Ingestion keeps the first file per tournament and the first record per printing, matches ids exactly, and
double-counts a tournament that is loaded twice. These reports show where those rules affect the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.text import null_to_empty
from deckmeta.functions.urls import normalize_player_id, extract_set_code
from deckmeta.operators.relational import first_per_key, lookup_join
from deckmeta.schemas import CARD_FIELDS, ENTRY_KEYS, HEADER_FIELDS
from deckmeta.settings import DEFAULT_SITES, Sites
from deckmeta.sources.scratch import materialize


def detect_catalog_drift(
    cards: DataFrame, card_pages: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Return one row per field that differs between a stored printing and its page, ignoring error pages."""
    pages = card_pages.filter(F.col("name") != "").withColumn(
        "full_url", F.concat(F.lit(sites.card_site), "url")
    )

    def build_comparison(field: str) -> Column:
        stored = null_to_empty(F.col(f"stored.{field}").cast("string"))
        return F.struct(
            F.lit(field).alias("field"),
            stored.alias("stored"),
            F.col(f"page.{field}").alias("on_page"),
        )

    comparisons = F.array(
        *(build_comparison(field) for field in CARD_FIELDS if field != "full_url")
    )
    fields = (
        cards.alias("stored")
        .join(pages.alias("page"), "full_url")
        .select("full_url", F.inline(comparisons))
    )
    return fields.filter(F.col("stored") != F.col("on_page"))


def find_file_revisions(documents: DataFrame) -> DataFrame:
    """Return each later file of a tournament, flagging the sections that differ from the tournament's first file."""
    sections = {
        "header": F.struct(*HEADER_FIELDS),
        "players": F.col("players"),
        "matches": F.col("matches"),
    }
    digests = [
        F.md5(F.to_json(section)).alias(name) for name, section in sections.items()
    ]
    files = materialize(documents.select("id", "file_path", "modified_at", *digests))
    first_files = first_per_key(files, ["id"], "modified_at", "file_path").select(
        "id", F.struct("*").alias("first")
    )
    revisions = lookup_join(files, first_files, ["id"]).filter(
        F.col("file_path") != F.col("first.file_path")
    )
    return revisions.select(
        "file_path",
        F.col("id").alias("tournament_id"),
        F.col("first.file_path").alias("first_file_path"),
        *(
            (F.col(name) != F.col("first")[name]).alias(f"{name}_changed")
            for name in sections
        ),
    )


def find_unmatched_players(outcomes: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return players with ``results`` in a tournament but no matching entrant, who therefore cannot join to a deck.

    ``likely_entrant`` is set when exactly one entrant has the same normalized id, which ignores ASCII case, leading
    and trailing whitespace, and the escaping of ``nul``.
    """
    normalized_id = normalize_player_id(F.col("player_id"))
    grouped_entrants = entrants.groupBy(
        "tournament_id", normalized_id.alias("loose_id")
    )
    id_variants = grouped_entrants.agg(F.collect_set("player_id").alias("ids"))
    players = (
        outcomes.dropna(subset="tournament_id")
        .groupBy(*ENTRY_KEYS)
        .agg(F.count("*").alias("results"))
    )
    joined = players.withColumn("loose_id", normalized_id).join(
        id_variants, ["tournament_id", "loose_id"], "left"
    )
    unmatched = joined.filter(
        ~F.array_contains("ids", F.col("player_id")).eqNullSafe(True)
    )
    return unmatched.select(
        *ENTRY_KEYS,
        "results",
        F.when(F.size("ids") == 1, F.get("ids", 0)).alias("likely_entrant"),
    )


def detect_duplicate_loads(regular_matches: DataFrame, headers: DataFrame) -> DataFrame:
    """Return tournaments that appear to have been reloaded under new match ids, for use when no load log exists.

    A tournament is flagged if every two-player match has a duplicate with the same players and scores. A load may
    drop a few results, so if the header is also duplicated, a majority of duplicated matches is sufficient.
    """
    duels = regular_matches.filter(
        (F.size("seats") == 2) & F.col("tournament_id").isNotNull()
    )
    occurrences = duels.groupBy(
        "tournament_id", "seats.player_id", "seats.score"
    ).count()
    counts = occurrences.groupBy("tournament_id").agg(
        F.sum("count").alias("match_count"),
        F.count("*").alias("distinct_matches"),
        F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("matches_with_twin"),
    )
    match_count = F.col("match_count")
    duplicate_count = F.col("matches_with_twin")
    is_reloaded = (duplicate_count == match_count) | (
        (F.col("count") > 1) & (2 * duplicate_count > match_count)
    )
    with_headers = counts.join(
        headers.groupBy("tournament_id").count(), "tournament_id", "left"
    )
    return with_headers.filter(is_reloaded).drop("count")


def compute_catalog_coverage(
    set_index: DataFrame,
    cards: DataFrame,
    lines: DataFrame,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Count, per set code, the cards listed in the site index, stored in the catalog, and played but not stored."""
    stored = cards.select(F.col("full_url").alias("card_url"))
    unmatched = (
        lines.select(*ENTRY_KEYS, "card_url")
        .dropna(subset="card_url")
        .join(stored, "card_url", "left_anti")
    )
    set_code = extract_set_code(F.col("card_url"), sites.card_site).alias("set_code")
    gaps = unmatched.groupBy(set_code).agg(
        F.count_distinct("card_url").alias("missing_printings"),
        F.count_distinct(*ENTRY_KEYS).alias("affected_lists"),
    )
    coverage = (
        set_index.select("set_code", F.lit(True).alias("in_index"), "listed_cards")
        .join(
            stored.groupBy(set_code).agg(F.count("*").alias("stored_printings")),
            "set_code",
            "full",
        )
        .join(gaps, "set_code", "full")
    )
    return (
        coverage.dropna(subset="set_code")
        .fillna(False)
        .fillna(0, ["stored_printings", *gaps.columns[1:]])
    )

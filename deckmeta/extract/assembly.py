"""Assemble tournament documents from parsed pages and identify the pages that still need to be fetched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.extract import pairings
from deckmeta.extract.players import explode_standings
from deckmeta.functions import urls
from deckmeta.functions.arrays import collect_in_order
from deckmeta.operators.checked import accepted
from deckmeta.operators.fetches import with_is_stored
from deckmeta.operators.relational import union_all
from deckmeta.schemas import ENTRY_KEYS, HEADER_FIELDS
from deckmeta.settings import DEFAULT_SITES, Sites


def filter_players_with_decklist(headers: DataFrame, standings: DataFrame) -> DataFrame:
    """Return the standings rows that link to a decklist for the given tournaments."""
    return explode_standings(
        accepted(standings).join(headers, "tournament_id", "left_semi")
    ).filter("has_decklist")


def assemble_tournaments(
    headers: DataFrame,
    standings: DataFrame,
    decklists: DataFrame,
    rounds: DataFrame,
    pairings_pages: DataFrame,
) -> DataFrame:
    """Combine validated pages into one nested document per header, with its validation result.

    A missing or invalid page rejects the whole tournament and is reported in ``url``. The tournament can be retried
    after the next crawl. Tournaments with no published decklists are omitted.
    """
    round_matches = pairings.join_round_matches(
        accepted(rounds).join(headers, "tournament_id", "left_semi"), pairings_pages
    )
    ordered_matches = F.flatten(collect_in_order(F.col("round_pos"), F.col("matches")))
    matches = round_matches.groupBy("tournament_id").agg(
        F.transform(
            ordered_matches, lambda results: F.struct(results.alias("match_results"))
        ).alias("matches")
    )
    validation = F.struct("url", "reason")
    joined = (
        headers.join(
            standings.select("tournament_id", validation.alias("standings")),
            "tournament_id",
            "left",
        )
        .join(
            pairings.summarize_round_validation(rounds).select(
                "tournament_id", validation.alias("rounds")
            ),
            "tournament_id",
            "left",
        )
        .join(
            _build_rosters(filter_players_with_decklist(headers, standings), decklists),
            "tournament_id",
            "left",
        )
        .join(matches, "tournament_id", "left")
        .withColumnRenamed("tournament_id", "id")
    )
    standings_error = _page_error(
        F.col("standings"), urls.standings_url(F.col("id")), "standings_page_absent"
    )
    rounds_error = _page_error(
        F.col("rounds"), urls.landing_url(F.col("id")), "landing_page_absent"
    )
    first_error = F.coalesce(standings_error, "decklist_fault", rounds_error)
    return joined.filter(
        standings_error.isNotNull() | F.col("players").isNotNull()
    ).select(
        *HEADER_FIELDS,
        "players",
        "matches",
        first_error["url"].alias("url"),
        first_error["reason"].alias("reason"),
    )


def build_crawl_urls(
    pagination: DataFrame,
    listings: DataFrame,
    players: DataFrame,
    rounds: DataFrame,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return each ``kind`` and ``url`` to crawl; ``players`` holds the players with a decklist in new tournaments."""
    tournament_id = F.col("tournament_id")
    pending_ids = players.select(tournament_id).distinct()
    sources = [
        ("list", pagination.sparkSession.range(1), F.lit(sites.first_list_url)),
        ("list", pagination.dropna(subset="next_url"), F.col("next_url")),
        ("standings", listings, urls.standings_url(tournament_id)),
        ("decklist", players, urls.decklist_url(tournament_id, F.col("player_id"))),
        ("pairings", pending_ids, urls.landing_url(tournament_id)),
        (
            "pairings",
            rounds.join(pending_ids, "tournament_id", "left_semi"),
            F.col("url"),
        ),
    ]
    return union_all(
        df.select(F.lit(kind).alias("kind"), url.alias("url"))
        for kind, df, url in sources
    ).distinct()


def with_fetch_status(crawl_urls: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Add ``is_stored`` and ``needs_fetch`` to the crawl URLs. List pages change, so they are always refetched."""
    flagged_urls = with_is_stored(crawl_urls, stored_pages)
    return flagged_urls.withColumn(
        "needs_fetch", ~F.col("is_stored") | (F.col("kind") == "list")
    )


def _build_rosters(players: DataFrame, decklists: DataFrame) -> DataFrame:
    """Aggregate ``players`` and decklists per tournament; set ``decklist_fault`` if a page is missing or invalid."""
    pages = decklists.select(
        *ENTRY_KEYS, "decklist", F.struct("url", "reason").alias("verdict")
    )
    player = F.struct(
        *(
            F.col(f"player_{field}").alias(field)
            for field in ("id", "name", "placing", "country")
        ),
        "decklist",
    )
    decklist_error = _page_error(
        F.col("verdict"),
        urls.decklist_url(*map(F.col, ENTRY_KEYS)),
        "decklist_page_absent",
    )
    return (
        players.join(pages, list(ENTRY_KEYS), "left")
        .groupBy("tournament_id")
        .agg(
            collect_in_order(F.col("row_pos"), player).alias("players"),
            F.min(decklist_error).alias("decklist_fault"),
        )
    )


def _page_error(
    validation: Column, expected_url: Column, missing_reason: str
) -> Column:
    """Return the ``url`` and ``reason`` of a missing (null ``validation``) or invalid page, or null if it is valid."""
    missing_error = F.struct(
        expected_url.alias("url"), F.lit(missing_reason).alias("reason")
    )
    return F.when(validation.isNull(), missing_error).when(
        validation["reason"].isNotNull(), validation
    )

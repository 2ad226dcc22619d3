"""Collection jobs that build JSON documents and the crawl frontier from a page store."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.extract import assembly, cards, listings, pairings, players
from deckmeta.extract.scrape import STORED_URLS, PageKind, scrape_kind, scrape_kinds
from deckmeta.functions import urls
from deckmeta.operators.checked import accepted
from deckmeta.operators.decks import assign_deck_archetypes
from deckmeta.operators.documents import document_count_columns
from deckmeta.operators.outcomes import round_results
from deckmeta.plans.strict import faults_of, require_no_faults
from deckmeta.settings import DEFAULT_SITES, Sites
from deckmeta.sources import json_files, page_cache
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.quarantine import quarantine, screen
from deckmeta.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Approximate number of ids that fit within Spark's default broadcast threshold.
_FEW_TOURNAMENTS = 300_000


class CollectionResult(NamedTuple):
    """Validation results for all listings, and for the standings and assembled documents of unfinished tournaments."""

    listed: DataFrame
    standings: DataFrame
    documents: DataFrame


def collect_tournaments(
    fetches: DataFrame,
    output: Folder,
    collected: DataFrame | None = None,
    sites: Sites = DEFAULT_SITES,
    strict: bool = False,
) -> DataFrame:
    """Append a document to ``tournaments`` for each listed tournament that is complete, and return those documents.

    Tournaments already in the output, or whose ``tournament_id`` is in ``collected``, are never rewritten, and their
    pages are not parsed. Each document is a single JSON line, so an interrupted run leaves no partial documents and
    the next run appends the rest. If ``strict``, any tournament that would be quarantined fails the whole batch.
    """
    result = harvest_tournaments(
        fetches, _get_finished_tournament_ids(output, collected), sites
    )
    return _publish_tournaments(result.documents, result.listed, output, strict)


def harvest_tournaments(
    fetches: DataFrame, finished: DataFrame, sites: Sites = DEFAULT_SITES
) -> CollectionResult:
    """Parse the pages of listed tournaments whose ``tournament_id`` is not in ``finished``, without publishing."""
    kinds = (
        listings.LISTINGS,
        players.STANDINGS,
        players.DECKLISTS,
        pairings.NAVIGATION,
        pairings.PAIRINGS,
    )
    scraped = scrape_kinds(_exclude_finished_pages(fetches, finished), *kinds)
    list_pages, standings, decklists, landing_pages, round_pages = scraped
    checked_listings = listings.validate_listings(list_pages)
    landing_pages = pairings.validate_navigation(landing_pages)
    # A new tournament's navigation may link to the pages of another tournament, which may already be finished.
    cross_tournament_urls = (
        pairings.explode_rounds(accepted(landing_pages))
        .filter(~_url_belongs_to_tournament(F.col("tournament_id")))
        .select("url")
    )
    headers, standings, round_pages, no_cross_tournament_urls = run_concurrently(
        fetches.sparkSession,
        partial(
            materialize,
            listings.find_new_tournaments(accepted(checked_listings), finished),
        ),
        partial(materialize, players.validate_standings(standings, sites)),
        partial(materialize, pairings.validate_pairings(round_pages)),
        cross_tournament_urls.isEmpty,
    )
    if not no_cross_tournament_urls:
        excluded_urls = materialize(
            _filter_pages_by_tournament(cross_tournament_urls, finished, "left_semi")
        )
        extra_round_pages = scrape_kind(
            fetches.join(excluded_urls, "url", "left_semi"), pairings.PAIRINGS
        )
        round_pages = round_pages.unionByName(
            materialize(pairings.validate_pairings(extra_round_pages))
        )
    rounds = pairings.validate_rounds(landing_pages, round_pages)
    decklists = players.validate_decklists(decklists, sites)
    return CollectionResult(
        checked_listings,
        standings,
        assembly.assemble_tournaments(
            headers, standings, decklists, rounds, round_pages
        ),
    )


def collect_from_cache(
    crawler_folder: str,
    list_fetches: DataFrame,
    output: Folder,
    collected: DataFrame | None = None,
    sites: Sites = DEFAULT_SITES,
    strict: bool = False,
) -> DataFrame:
    """Like ``collect_tournaments``, but read a crawler cache, which stores no URLs. Only listings come from fetches.

    Pages are looked up as in the crawler: by the cache key of each URL linked from an earlier page. URLs with colliding
    keys resolve to the same page. Collisions are reported, and each returned document lists its ``shared_keys``.
    """
    cache = materialize(page_cache.read_page_cache(output.spark, crawler_folder))
    checked_listings = materialize(
        listings.validate_listings(scrape_kind(list_fetches, listings.LISTINGS))
    )
    headers = materialize(
        listings.find_new_tournaments(
            accepted(checked_listings), _get_finished_tournament_ids(output, collected)
        )
    )

    def scrape_cached(requested_urls: DataFrame, *kinds: PageKind) -> list[DataFrame]:
        return scrape_kinds(page_cache.fetch_from_cache(requested_urls, cache), *kinds)

    tournament_id = F.col("tournament_id")
    seed_url_array = F.array(
        urls.standings_url(tournament_id), urls.landing_url(tournament_id)
    )
    seed_urls = headers.select(tournament_id, F.explode(seed_url_array).alias("url"))
    standings, landing_pages = scrape_cached(
        seed_urls, players.STANDINGS, pairings.NAVIGATION
    )
    standings = materialize(players.validate_standings(standings, sites))
    landing_pages = pairings.validate_navigation(landing_pages)

    decklist_url = urls.decklist_url(tournament_id, F.col("player_id")).alias("url")
    linked_urls = assembly.filter_players_with_decklist(headers, standings).select(
        tournament_id, decklist_url
    )
    linked_urls = linked_urls.union(
        pairings.explode_rounds(accepted(landing_pages)).drop("round_pos")
    )
    decklists, round_pages = scrape_cached(
        linked_urls, players.DECKLISTS, pairings.PAIRINGS
    )
    decklists = players.validate_decklists(decklists, sites)
    round_pages = materialize(pairings.validate_pairings(round_pages))

    collisions = output.replace(
        "reports/shared_cache_keys",
        page_cache.shared_keys(seed_urls.union(linked_urls)),
    )
    colliding_keys = collisions.groupBy(tournament_id.alias("id")).agg(
        F.sort_array(F.collect_list("cache_key")).alias("shared_keys")
    )
    rounds = pairings.validate_rounds(landing_pages, round_pages)
    assembled = assembly.assemble_tournaments(
        headers, standings, decklists, rounds, round_pages
    )
    documents = _publish_tournaments(assembled, checked_listings, output, strict)
    return documents.join(colliding_keys, "id", "left").withColumn(
        "shared_keys", F.coalesce("shared_keys", F.array())
    )


def collect_round_results(
    fetches: DataFrame,
    flagged_cards: DataFrame,
    output: Folder,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Overwrite ``round_results`` and return the persisted table. It keeps the rounds, which tournament documents omit."""
    kinds = (players.DECKLISTS, pairings.NAVIGATION, pairings.PAIRINGS)
    decklists, landing_pages, round_pages = scrape_kinds(fetches, *kinds)
    matches, decklists = run_concurrently(
        output.spark,
        partial(screen_round_matches, landing_pages, round_pages, output),
        partial(
            screen,
            players.validate_decklists(decklists, sites),
            output,
            "decklist_pages",
            ["url"],
        ),
    )
    archetypes = assign_deck_archetypes(
        players.explode_decklists(decklists), flagged_cards
    )
    return output.replace("round_results", round_results(matches, archetypes))


def screen_round_matches(
    landing_pages: DataFrame, round_pages: DataFrame, output: Folder
) -> DataFrame:
    """Quarantine tournaments with a missing or invalid round, and return the ordered matches of the valid ones."""
    round_pages = pairings.validate_pairings(round_pages)
    rounds = materialize(
        pairings.validate_rounds(
            pairings.validate_navigation(landing_pages), round_pages
        )
    )
    quarantine(
        pairings.summarize_round_validation(rounds),
        output,
        "incomplete_tournaments",
        ["tournament_id", "url"],
    )
    return pairings.combine_round_matches(accepted(rounds), round_pages)


def plan_crawl(
    fetches: DataFrame,
    output: Folder,
    collected: DataFrame | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Overwrite ``frontier`` with the URLs to fetch next, and return all URLs that the crawl requires."""
    kinds = (
        listings.PAGINATION,
        listings.LISTINGS,
        players.STANDINGS,
        pairings.NAVIGATION,
    )
    page_numbers, list_pages, standings, landing_pages, stored_urls = scrape_kinds(
        fetches, *kinds, STORED_URLS
    )
    listed_ids = (
        accepted(listings.validate_listings(list_pages))
        .select("tournament_id")
        .distinct()
    )
    unfinished_ids = listed_ids.join(
        _get_finished_tournament_ids(output, collected), "tournament_id", "left_anti"
    )
    crawl_urls = assembly.build_crawl_urls(
        accepted(listings.validate_pagination(page_numbers, sites)),
        listed_ids,
        assembly.filter_players_with_decklist(
            unfinished_ids, players.validate_standings(standings, sites)
        ),
        pairings.explode_rounds(accepted(pairings.validate_navigation(landing_pages))),
        sites,
    )
    frontier = materialize(assembly.with_fetch_status(crawl_urls, stored_urls))
    output.replace("frontier", frontier.filter("needs_fetch").select("kind", "url"))
    return frontier


def plan_card_crawl(
    fetches: DataFrame, output: Folder, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Overwrite ``card_frontier`` with the card site URLs to fetch next, and return all URLs that its crawl requires."""
    fetches = fetches.filter(
        urls.is_set_index_url(F.col("url"))
        | cards.in_collected_sets(F.col("url"), sites)
    )
    set_index, set_pages, card_pages = scrape_kinds(
        fetches, cards.SET_INDEX, cards.SET_PAGES, cards.CARD_PAGES
    )
    parsed_pages = (
        cards.extract_set_list(set_index),
        cards.card_links(set_pages, sites),
        cards.validate_card_pages(card_pages),
    )
    frontier = materialize(cards.compute_page_states(fetches, *parsed_pages, sites))
    output.replace(
        "card_frontier", frontier.filter("needs_fetch").select("kind", "url")
    )
    return frontier


def collect_card_catalog(
    fetches: DataFrame,
    output: Folder,
    sites: Sites = DEFAULT_SITES,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``cards`` with one record per valid card link in the collected sets, and return the persisted records.

    If ``strict``, any link to a missing or invalid page fails the whole job.
    """
    fetches = fetches.filter(cards.in_collected_sets(F.col("url"), sites))
    set_pages, card_pages = scrape_kinds(fetches, cards.SET_PAGES, cards.CARD_PAGES)
    linked_cards = materialize(
        cards.validate_linked_cards(
            cards.card_links(set_pages, sites), cards.validate_card_pages(card_pages)
        )
    )
    if strict:
        require_no_faults(
            "collect_card_catalog",
            faults_of(linked_cards, F.col("card_url")),
            [accepted(linked_cards)],
            output,
        )

    def write_catalog() -> None:
        json_files.write_json_lines(
            cards.build_catalog_records(accepted(linked_cards), sites), output, "cards"
        )

    run_concurrently(
        output.spark,
        write_catalog,
        partial(
            quarantine,
            linked_cards,
            output,
            "card_links",
            ["set_path", "link_pos", "card_url"],
        ),
        partial(
            output.replace,
            "reports/cards_per_set",
            cards.count_cards_per_set(linked_cards, sites),
        ),
    )
    return json_files.read_card_lines(output.spark, output.location("cards"))


def collect_set_index(fetches: DataFrame, output: Folder) -> DataFrame:
    """Overwrite ``sets`` from the index page and return one row per set. The write is skipped if the page is missing."""
    set_list = materialize(
        cards.extract_set_list(scrape_kind(fetches, cards.SET_INDEX))
    )
    if set_list.isEmpty():
        _log.warning(
            "No set index page is stored; %s is left as it is.", output.location("sets")
        )
    else:
        json_files.write_set_list(set_list, output, "sets")
    return set_list.select(F.posexplode("sets").alias("set_pos", "set")).select(
        "set_pos", "set.*"
    )


def _get_finished_tournament_ids(
    output: Folder, collected: DataFrame | None
) -> DataFrame:
    """Return the distinct ids of tournaments already in the output or collected elsewhere."""
    written_ids = output.read_or_empty(
        "tournaments", schemas.DOCUMENT_SCHEMA, "json"
    ).select(F.col("id").alias("tournament_id"))
    return materialize(
        (
            written_ids if collected is None else written_ids.unionByName(collected)
        ).distinct()
    )


def _exclude_finished_pages(fetches: DataFrame, finished: DataFrame) -> DataFrame:
    """Filter out the pages of finished tournaments, joining against a small table to avoid shuffling the HTML.

    While the finished ids are small enough to broadcast, anti-join on them. Otherwise, semi-join on the few
    unfinished tournaments, derived from the URLs alone.
    """
    if finished.count() <= _FEW_TOURNAMENTS:
        return _filter_pages_by_tournament(fetches, finished, "left_anti")
    url_prefixes = fetches.select(_tournament_url_prefix().alias("url")).distinct()
    unfinished_prefixes = materialize(
        _filter_pages_by_tournament(url_prefixes, finished, "left_anti")
    ).toDF("owner")
    return fetches.join(
        unfinished_prefixes, _tournament_url_prefix() == F.col("owner"), "left_semi"
    )


def _filter_pages_by_tournament(
    pages: DataFrame, tournaments: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join pages to tournaments on the tournament prefix of their ``url``."""
    return pages.join(
        tournaments, _url_belongs_to_tournament(F.col("tournament_id")), how
    )


def _url_belongs_to_tournament(tournament_id: Column) -> Column:
    return _tournament_url_prefix() == F.concat(F.lit("/tournament/"), tournament_id)


def _tournament_url_prefix() -> Column:
    return F.substring_index("url", "/", 3)


def _publish_tournaments(
    assembled: DataFrame, checked_listings: DataFrame, output: Folder, strict: bool
) -> DataFrame:
    """Append the accepted documents and report their counts. Quarantine the rejected documents and listings."""
    checked_documents = materialize(assembled)
    documents = accepted(checked_documents).drop("url")
    if strict:
        require_no_faults(
            "collect_tournaments",
            faults_of(checked_documents, F.col("id")),
            [documents],
            output,
        )
    run_concurrently(
        output.spark,
        partial(
            quarantine, checked_listings, output, "listings", ["fetch_id", "row_pos"]
        ),
        partial(
            quarantine,
            checked_documents,
            output,
            "held_back_tournaments",
            ["id", "url"],
        ),
        partial(
            output.replace,
            "reports/collected_tournaments",
            documents.select("id", *document_count_columns()),
        ),
        partial(
            json_files.write_json_lines,
            documents,
            output,
            output.new_run("tournaments"),
        ),
    )
    return documents

"""Queries that extract data from one kind of stored page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.extract import cards, generic, listings, pairings, players
from deckmeta.extract.scrape import PageKind, scrape_kind, scrape_kinds
from deckmeta.operators.checked import accepted
from deckmeta.operators.fetches import (
    get_current_pages,
    get_latest_per_url,
    filter_successful_fetches,
    with_is_stored,
    drop_stale_list_pages,
)
from deckmeta.plans import collection
from deckmeta.plans.metagame import Metagame
from deckmeta.sources.quarantine import screen
from deckmeta.sources.scratch import new_folder
from deckmeta.sources.tables import read_for_parsing, read_table


def extract_tournament_list(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the tournament headers from every stored snapshot of the list pages."""
    validated = listings.validate_listings(
        _scrape_site_pages(spark, folder, listings.LISTINGS)
    )
    return screen(
        validated, new_folder(spark, "listings"), "listings", ["fetch_id", "row_pos"]
    )


def new_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest listing of each tournament that has no file yet."""
    valid_listings = accepted(
        listings.validate_listings(_scrape_site_pages(spark, folder, listings.LISTINGS))
    )
    return listings.find_new_tournaments(
        valid_listings,
        listings.extract_collected_ids(read_table(spark, folder, "tournament_files")),
    )


def extract_pagination(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each list page's pagination position and next-page URL."""
    current_pages = get_current_pages(read_table(spark, folder, "site_pages"))
    return _filter_valid_pages(
        listings.validate_pagination(scrape_kind(current_pages, listings.PAGINATION)),
        "list_pages",
    )


def extract_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each tournament's players, with name, placing, country and whether they published a decklist."""
    validated = players.validate_standings(
        _scrape_site_pages(spark, folder, players.STANDINGS)
    )
    return players.explode_standings(_filter_valid_pages(validated, "standings_pages"))


def extract_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the card lines from every decklist page."""
    validated = players.validate_decklists(
        _scrape_site_pages(spark, folder, players.DECKLISTS)
    )
    return players.explode_decklists(_filter_valid_pages(validated, "decklist_pages"))


def order_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tournament's round URLs in round order."""
    validated = pairings.validate_navigation(
        _scrape_site_pages(spark, folder, pairings.NAVIGATION)
    )
    return pairings.explode_rounds(_filter_valid_pages(validated, "landing_pages"))


def classify_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pairings page as a knockout bracket, a Swiss table or neither."""
    validated = pairings.validate_pairings(
        _scrape_site_pages(spark, folder, pairings.PAIRINGS)
    )
    return validated.select("url", "tournament_id", "layout")


def extract_bracket_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the matches from knockout bracket pages, excluding byes."""
    return _extract_matches_by_layout(spark, folder, pairings.BRACKET)


def extract_swiss_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the completed two-player matches from Swiss pages."""
    return _extract_matches_by_layout(spark, folder, pairings.SWISS)


def combine_round_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches in round order for each tournament whose round pages are all stored and valid."""
    fetches = read_for_parsing(spark, folder, "site_pages")
    landing_pages, round_pages = scrape_kinds(
        fetches, pairings.NAVIGATION, pairings.PAIRINGS
    )
    return collection.screen_round_matches(
        landing_pages, round_pages, new_folder(spark, "rounds")
    )


def round_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each player's matches by round, with the deck and the record before each match."""
    fetches = read_for_parsing(spark, folder, "site_pages")
    game = Metagame.from_tables(spark, folder)
    return collection.collect_round_results(
        fetches, game.flagged_cards, new_folder(spark, "round-results")
    )


def extract_card_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the card page links from the pages of the collected sets."""
    return cards.card_links(
        scrape_kind(read_table(spark, folder, "catalog_pages"), cards.SET_PAGES)
    )


def extract_card_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the name, type, evolution, element, hit points and set label from every card page."""
    validated = _scrape_card_pages(spark, folder).select(
        "url", *cards.IDENTITY_FIELDS, "reason"
    )
    return _filter_valid_pages(validated, "card_pages")


def extract_card_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each card page's first attack, first ability, weakness, retreat cost, illustrator and flavor text."""
    return _scrape_card_pages(spark, folder).select("url", *cards.TEXT_FIELDS)


def card_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count card links, distinct cards and unfetched card pages per set and overall, to check crawl completeness."""
    pages = filter_successful_fetches(read_table(spark, folder, "catalog_pages"))
    return cards.count_cards_per_set(
        with_is_stored(extract_card_links(spark, folder), pages, "card_url")
    )


def extract_table_rows(
    spark: SparkSession, folder: str, class_name: str = "striped"
) -> DataFrame:
    """Extract the attributes and links of the data rows under a CSS class, from the latest snapshot of each page."""
    fetches = drop_stale_list_pages(read_for_parsing(spark, folder, "site_pages"))
    tables = generic.scrape_tables(filter_successful_fetches(fetches), class_name)
    return generic.explode_table_rows(get_latest_per_url(tables).select("url", "page"))


def extract_links(
    spark: SparkSession, folder: str, pattern: str = "/[A-Za-z0-9_-]"
) -> DataFrame:
    """Extract the links whose URL matches ``pattern`` from arbitrary web pages."""
    return generic.extract_links(
        read_for_parsing(spark, folder, "pages").drop("url"), pattern
    )


def extract_element_text(
    spark: SparkSession, folder: str, tag: str = "div", class_name: str = "ad"
) -> DataFrame:
    """Extract the text of the first element with the given tag and CSS class from arbitrary web pages."""
    return generic.extract_element_text(
        read_for_parsing(spark, folder, "pages").drop("url"), tag, class_name
    )


def _scrape_site_pages(spark: SparkSession, folder: str, kind: PageKind) -> DataFrame:
    return scrape_kind(read_for_parsing(spark, folder, "site_pages"), kind)


def _scrape_card_pages(spark: SparkSession, folder: str) -> DataFrame:
    return cards.validate_card_pages(
        scrape_kind(read_for_parsing(spark, folder, "catalog_pages"), cards.CARD_PAGES)
    )


def _extract_matches_by_layout(
    spark: SparkSession, folder: str, layout: str
) -> DataFrame:
    validated = pairings.validate_pairings(
        _scrape_site_pages(spark, folder, pairings.PAIRINGS)
    )
    return pairings.match_rows(
        _filter_valid_pages(
            validated.filter(F.col("layout") == layout), f"{layout}_pages"
        )
    )


def _filter_valid_pages(validated: DataFrame, name: str) -> DataFrame:
    return screen(validated, new_folder(validated.sparkSession, name), name, ["url"])

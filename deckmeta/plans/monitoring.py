"""Monitor both sites for markup changes.

A renamed CSS class rarely fails validation. More often the page stays valid but yields less data, just like a hidden
decklist or a one-round event. Pages are therefore counted by missing fields as well as by failure reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.extract import cards, listings, pairings, players
from deckmeta.extract.scrape import scrape_kinds
from deckmeta.operators.checked import first_failure_reason
from deckmeta.operators.fetches import get_latest_per_url, drop_stale_list_pages
from deckmeta.operators.relational import union_all
from deckmeta.settings import DEFAULT_SITES, Sites


def summarize_page_errors(
    site_fetches: DataFrame, catalog_fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Count current pages by ``kind``, ``reason`` and missing fields (``lack``), with an example URL per group."""
    pages_by_kind = _validate_tournament_site(
        site_fetches, sites
    ) | _validate_card_site(catalog_fetches)
    pages = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in pages_by_kind.items()
    )
    return pages.groupBy("kind", "reason", "lack").agg(
        F.count("*").alias("pages"), F.min("url").alias("example_url")
    )


def _validate_tournament_site(fetches: DataFrame, sites: Sites) -> dict[str, DataFrame]:
    kinds = (
        listings.PAGINATION,
        listings.LISTINGS,
        players.STANDINGS,
        players.DECKLISTS,
    )
    pagination, list_pages, standings, decklists, landing_pages, round_pages = (
        scrape_kinds(
            drop_stale_list_pages(fetches),
            *kinds,
            pairings.NAVIGATION,
            pairings.PAIRINGS
        )
    )
    listing_stats = listings.validate_listings(list_pages).groupBy("fetch_id")
    listing_stats = listing_stats.agg(
        F.min("reason").alias("reason"), F.count("tournament_id").alias("tournaments")
    )
    return {
        "list": _report_missing_fields(listings.validate_pagination(pagination, sites)),
        "listing": _report_missing_fields(
            list_pages.join(listing_stats, "fetch_id", "left"),
            tournaments=F.col("tournaments").isNull(),
        ),
        "standings": _report_missing_fields(
            players.validate_standings(standings, sites), players=F.size("players") == 0
        ),
        "decklist": _report_missing_fields(
            players.validate_decklists(decklists, sites), cards=F.size("decklist") == 0
        ),
        "navigation": _report_missing_fields(
            pairings.validate_navigation(landing_pages),
            earlier_rounds=F.size("round_urls") == 1,
        ),
        "pairings": _report_missing_fields(
            pairings.validate_pairings(round_pages),
            results=F.size(F.flatten("matches")) == 0,
        ),
    }


def _validate_card_site(fetches: DataFrame) -> dict[str, DataFrame]:
    index, set_pages, card_pages = scrape_kinds(
        fetches, cards.SET_INDEX, cards.SET_PAGES, cards.CARD_PAGES
    )
    index = cards.extract_set_list(index).select(
        "url", first_failure_reason(no_sets=F.size("sets") == 0)
    )
    set_pages = get_latest_per_url(set_pages).select(
        "url", first_failure_reason(no_card_links=F.size(cards.set_card_links()) == 0)
    )
    empty_fields = {
        field: F.col(field) == ""
        for field in (*cards.IDENTITY_FIELDS, *cards.TEXT_FIELDS)
    }
    card_pages = _report_missing_fields(
        cards.validate_card_pages(card_pages), **empty_fields
    )
    return {
        "index": _report_missing_fields(index),
        "set": _report_missing_fields(set_pages),
        "card": card_pages,
    }


def _report_missing_fields(
    validated: DataFrame, **missing_conditions: Column
) -> DataFrame:
    """Return each page's ``url``, ``reason`` and comma-separated missing fields (null if none are missing)."""
    missing_fields = F.concat_ws(
        ", ",
        *(F.when(condition, name) for name, condition in missing_conditions.items())
    )
    return validated.select(
        "url", "reason", F.nullif(missing_fields, F.lit("")).alias("lack")
    )

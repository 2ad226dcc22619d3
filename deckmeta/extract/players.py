"""Parse and validate standings pages and decklist pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.extract.fields import HREFS, TEXT, attribute, every, first, parent, record
from deckmeta.extract.scrape import PageKind
from deckmeta.functions import urls
from deckmeta.functions.arrays import after, first_where
from deckmeta.functions.cards import parse_deck_line
from deckmeta.operators.checked import first_failure_reason
from deckmeta.operators.fetches import FETCH_COLUMNS, get_latest_per_url
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.settings import DEFAULT_SITES, UNPLACED, Sites

# Unanchored URL patterns for player links and decklist links.
_PLAYER_LINK_PATTERN = "/tournament/[A-Za-z0-9_-]*/player/"
_DECKLIST_LINK_PATTERN = "/tournament/[A-Za-z0-9_-]*/player/[A-Za-z0-9_]*/decklist"

_STANDINGS_ROW = record(
    name=attribute("data-name"),
    placing=attribute("data-placing"),
    country=attribute("data-country"),
    hrefs=HREFS,
)
_DECKLIST_LINE = record(
    href=attribute("href"),
    text=TEXT,
    heading=parent(parent(first("div.heading", TEXT))),
)

STANDINGS = PageKind(
    urls.is_standings_url, first(".striped", every("tr", _STANDINGS_ROW))
)
DECKLISTS = PageKind(
    urls.is_decklist_url, first("div.decklist", every("a", _DECKLIST_LINE))
)


def validate_standings(
    scraped_df: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Validate the latest fetch of each standings page, returning ``tournament_id`` and ``players`` in page order."""
    pages_df = scraped_df.select(
        *FETCH_COLUMNS,
        urls.extract_tournament_id(F.col("url")).alias("tournament_id"),
        F.transform(
            after(F.col("page"), 0), lambda row: _parse_player(row, sites)
        ).alias("players"),
    )
    reason = first_failure_reason(
        no_standings_table=F.col("players").isNull(),
        no_player_link=F.exists("players", lambda player: player["player_id"].isNull()),
        no_player_name=F.exists(
            "players", lambda player: player["player_name"].isNull()
        ),
    )
    return get_latest_per_url(pages_df.select("*", reason))


def explode_standings(pages_df: DataFrame) -> DataFrame:
    """Explode valid standings pages into one row per player."""
    players_df = pages_df.select(
        "tournament_id", F.posexplode("players").alias("row_pos", "player")
    )
    return players_df.select("tournament_id", "row_pos", "player.*")


def validate_decklist_fetches(
    scraped_df: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Validate every decklist page fetch, returning its entry keys and ``decklist``. Hidden decklists are empty."""
    card_links = F.filter(
        "page", lambda link: link["href"].contains(sites.card_link_marker)
    )
    lines = F.transform(
        card_links,
        lambda link: parse_deck_line(link["heading"], link["href"], link["text"]),
    )
    pages_df = scraped_df.select(
        *FETCH_COLUMNS,
        urls.extract_tournament_id(F.col("url")).alias("tournament_id"),
        urls.extract_player_id(F.col("url")).alias("player_id"),
        F.coalesce(lines, F.array()).alias("decklist"),
    )
    reason = first_failure_reason(
        no_section_heading=F.exists("decklist", lambda line: line["type"].isNull()),
        bad_card_count=F.exists("decklist", lambda line: line["count"].isNull()),
    )
    return pages_df.select("*", reason)


def validate_decklists(
    scraped_df: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Return the ``validate_decklist_fetches`` result for the latest fetch of each page."""
    return get_latest_per_url(validate_decklist_fetches(scraped_df, sites))


def explode_decklists(pages_df: DataFrame) -> DataFrame:
    """Explode valid decklist pages into one row per decklist line."""
    lines_df = pages_df.select(
        *ENTRY_KEYS, F.posexplode("decklist").alias("line_pos", "line")
    )
    card_cols = [
        F.col("line")[field].alias(f"card_{field}")
        for field in ("type", "url", "name", "count")
    ]
    return lines_df.select(*ENTRY_KEYS, "line_pos", *card_cols)


def _parse_player(row: Column, sites: Sites) -> Column:
    escape_name = urls.escape_reserved_name if sites.escape_nul else lambda name: name
    link = first_where(row["hrefs"], lambda href: href.rlike(_PLAYER_LINK_PATTERN))
    return F.struct(
        escape_name(urls.extract_player_id(link)).alias("player_id"),
        escape_name(row["name"]).alias("player_name"),
        F.coalesce(row["placing"], F.lit(UNPLACED)).alias("player_placing"),
        row["country"].alias("player_country"),
        first_where(row["hrefs"], lambda href: href.rlike(_DECKLIST_LINK_PATTERN))
        .isNotNull()
        .alias("has_decklist"),
    )

"""Parse round order and matches from pairings pages, in Swiss or knockout bracket layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.extract.fields import HREFS, POSITION, attribute, every, first, record
from deckmeta.extract.scrape import PageKind
from deckmeta.functions import urls
from deckmeta.functions.arrays import drop_last
from deckmeta.functions.text import to_integer
from deckmeta.operators.checked import first_failure_reason
from deckmeta.operators.fetches import FETCH_COLUMNS, get_latest_per_url
from deckmeta.operators.relational import lookup_join

BRACKET = "bracket"
SWISS = "swiss"
UNKNOWN = "unknown"

_BRACKET_SEAT = record(
    player_id=attribute("data-id"), score=first("div.score", attribute("data-score"))
)
_BRACKET_MATCH = record(
    bye=first("a.bye", POSITION), seats=every("div.live-bracket-player", _BRACKET_SEAT)
)
_SWISS_SEAT = record(player_id=attribute("data-id"), score=attribute("data-count"))
_SWISS_ROW = record(
    completed=attribute("data-completed"),
    p1=first("td.p1", _SWISS_SEAT),
    p2=first("td.p2", _SWISS_SEAT),
)

NAVIGATION = PageKind(urls.is_landing_url, first(".mini-nav", HREFS))
PAIRINGS = PageKind(
    urls.is_pairings_url,
    record(
        bracket=first("div.live-bracket", every("div.bracket-match", _BRACKET_MATCH)),
        table_marks=first("div.pairings", every("table", attribute("data-tournament"))),
        rows=every("tr", _SWISS_ROW),
    ),
)


def validate_navigation(scraped_df: DataFrame) -> DataFrame:
    """Validate the latest fetch of each landing page, returning ``tournament_id`` and ``round_urls`` in round order.

    The last navigation link refers to the landing page itself. Single-round events have no navigation.
    """
    links = F.col("page")
    pages_df = scraped_df.select(
        *FETCH_COLUMNS,
        urls.extract_tournament_id(F.col("url")).alias("tournament_id"),
        F.array_append(F.coalesce(drop_last(links), F.array()), F.col("url")).alias(
            "round_urls"
        ),
        first_failure_reason(
            empty_navigation=F.size(links) == 0,
            link_without_address=F.exists(drop_last(links), lambda href: href.isNull()),
        ),
    )
    return get_latest_per_url(pages_df)


def explode_rounds(landing_pages_df: DataFrame) -> DataFrame:
    """Explode valid landing pages into one row per round: ``tournament_id``, ``round_pos`` and ``url``."""
    return landing_pages_df.select(
        "tournament_id", F.posexplode("round_urls").alias("round_pos", "url")
    )


def validate_pairings(scraped_df: DataFrame) -> DataFrame:
    """Validate the latest fetch of each pairings page, returning ``tournament_id``, ``layout`` and ``matches``.

    Each match is an array of seats. Byes and unfinished Swiss matches are excluded.
    """
    is_bracket = F.col("page.bracket").isNotNull()
    is_swiss = F.exists("page.table_marks", lambda marker: marker.isNotNull())
    bracket_matches = F.filter("page.bracket", lambda match: match["bye"].isNull())[
        "seats"
    ]
    completed_rows = F.filter(
        "page.rows",
        lambda row: (row["completed"] == "1")
        & row["p1"].isNotNull()
        & row["p2"].isNotNull(),
    )
    swiss_matches = F.transform(
        completed_rows, lambda row: F.array(row["p1"], row["p2"])
    )
    matches = F.when(is_bracket, bracket_matches).when(is_swiss, swiss_matches)
    pages_df = scraped_df.select(
        *FETCH_COLUMNS,
        urls.extract_tournament_id(F.col("url")).alias("tournament_id"),
        F.when(is_bracket, BRACKET)
        .when(is_swiss, SWISS)
        .otherwise(UNKNOWN)
        .alias("layout"),
        F.transform(matches, lambda seats: F.transform(seats, _cast_seat_score)).alias(
            "matches"
        ),
    )
    seats = F.flatten("matches")
    reason = first_failure_reason(
        unknown_layout=F.col("layout") == UNKNOWN,
        no_player_id=F.exists(seats, lambda seat: seat["player_id"].isNull()),
        bad_score=F.exists(seats, lambda seat: seat["score"].isNull()),
    )
    return get_latest_per_url(pages_df.select("*", reason))


def match_rows(pages_df: DataFrame) -> DataFrame:
    """Explode valid pairings pages into one row per match."""
    matches_df = pages_df.select(
        "url",
        "tournament_id",
        F.posexplode("matches").alias("match_pos", "match_results"),
    )
    return matches_df.select("url", "match_pos", "tournament_id", "match_results")


def validate_rounds(
    landing_pages_df: DataFrame, pairings_pages_df: DataFrame
) -> DataFrame:
    """Validate each round and add ``first_pos``, the number of matches in its tournament's earlier rounds.

    Both inputs are validation results. The first missing or invalid page sets ``reason`` and ``faulty_url`` for all
    rounds of the tournament. The window functions process one narrow row per navigation link, without match data.
    """
    rounds_df = landing_pages_df.select(
        "tournament_id",
        F.col("reason").alias("landing_fault"),
        F.posexplode(
            F.when(F.col("reason").isNull(), F.col("round_urls")).otherwise(
                F.array("url")
            )
        ).alias("round_pos", "url"),
    )
    pages_df = pairings_pages_df.select(
        "url", "layout", "reason", F.size("matches").alias("match_count")
    )
    reason = F.coalesce(
        "landing_fault", F.when(F.col("layout").isNull(), "round_page_absent"), "reason"
    )
    first_failure = F.min(
        F.when(reason.isNotNull(), F.struct("round_pos", "url", reason.alias("reason")))
    )
    running_window = Window.partitionBy("tournament_id").orderBy("round_pos")
    tournament_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    validated_df = lookup_join(rounds_df, pages_df, ["url"], "left").select(
        "tournament_id",
        "round_pos",
        "url",
        (F.sum("match_count").over(running_window) - F.col("match_count")).alias(
            "first_pos"
        ),
        first_failure.over(tournament_window).alias("fault"),
    )
    return validated_df.withColumns(
        {"faulty_url": F.col("fault.url"), "reason": F.col("fault.reason")}
    ).drop("fault")


def summarize_round_validation(validated_rounds_df: DataFrame) -> DataFrame:
    """Reduce ``validate_rounds`` output to one row per tournament, with the ``url`` of its first invalid page."""
    first_rounds_df = validated_rounds_df.filter(F.col("round_pos") == 0)
    return first_rounds_df.select(
        "tournament_id", F.col("faulty_url").alias("url"), "reason"
    )


def join_round_matches(rounds_df: DataFrame, pairings_pages_df: DataFrame) -> DataFrame:
    """Join each valid round to its pairings page to add ``layout`` and ``matches``."""
    return lookup_join(
        rounds_df, pairings_pages_df.select("url", "layout", "matches"), ["url"]
    )


def combine_round_matches(
    rounds_df: DataFrame, pairings_pages_df: DataFrame
) -> DataFrame:
    """Explode valid rounds into one row per match, with ``match_pos`` as its index within the tournament."""
    matches_df = join_round_matches(rounds_df, pairings_pages_df).select(
        "tournament_id",
        "round_pos",
        "layout",
        "first_pos",
        F.posexplode("matches").alias("pos", "match_results"),
    )
    match_pos = (F.col("first_pos") + F.col("pos")).cast("int")
    return matches_df.select(
        "tournament_id",
        match_pos.alias("match_pos"),
        "round_pos",
        "layout",
        "match_results",
    )


def _cast_seat_score(seat: Column) -> Column:
    return seat.withField("score", to_integer(seat["score"]))

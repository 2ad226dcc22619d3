"""Classify, parse and build URLs for the tournament site and the card site."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckmeta.functions.text import strip

SET_INDEX_URL = "/cards"

_SEGMENT_PATTERN = "[^/?]+"


def _matches_url_pattern(url: Column, prefix: str, suffix_pattern: str) -> Column:
    """Match the full URL. The prefix is also checked separately so it can be pushed down to the Parquet scan."""
    return url.startswith(prefix) & url.rlike(rf"(?s)\A{prefix}{suffix_pattern}\z")


def is_list_url(url: Column) -> Column:
    return url.startswith("/tournaments/completed?")


def is_standings_url(url: Column) -> Column:
    return _matches_url_pattern(
        url, "/tournament/", rf"{_SEGMENT_PATTERN}/standings\?players"
    )


def is_decklist_url(url: Column) -> Column:
    return _matches_url_pattern(
        url, "/tournament/", f"{_SEGMENT_PATTERN}/player/{_SEGMENT_PATTERN}/decklist"
    )


def is_pairings_url(url: Column) -> Column:
    return _matches_url_pattern(
        url, "/tournament/", rf"{_SEGMENT_PATTERN}/pairings(\?.*)?"
    )


def is_landing_url(url: Column) -> Column:
    """Match the pairings URL with no query string, which shows a tournament's last round."""
    return _matches_url_pattern(url, "/tournament/", f"{_SEGMENT_PATTERN}/pairings")


def is_set_index_url(url: Column) -> Column:
    return url == SET_INDEX_URL


def is_set_url(url: Column) -> Column:
    return _matches_url_pattern(url, "/cards/", _SEGMENT_PATTERN)


def is_card_url(url: Column) -> Column:
    return _matches_url_pattern(
        url, "/cards/", f"{_SEGMENT_PATTERN}/{_SEGMENT_PATTERN}"
    )


def extract_tournament_id(url: Column) -> Column:
    """The T of ``/tournament/T/...``."""
    return F.split_part(url, F.lit("/"), F.lit(3))


def extract_player_id(url: Column) -> Column:
    """The P of ``/tournament/T/player/P``."""
    return F.split_part(url, F.lit("/"), F.lit(5))


def extract_set_code(full_url: Column, card_site: str) -> Column:
    """Extract the set code from ``<card_site>/cards/<code>/<number>``; null unless the full URL matches."""
    code = F.regexp_extract(
        full_url,
        rf"\A\Q{card_site}\E/cards/({_SEGMENT_PATTERN})/{_SEGMENT_PATTERN}\z",
        1,
    )
    return F.nullif(code, F.lit(""))


def standings_url(tournament_id: Column) -> Column:
    return F.concat(F.lit("/tournament/"), tournament_id, F.lit("/standings?players"))


def landing_url(tournament_id: Column) -> Column:
    return F.concat(F.lit("/tournament/"), tournament_id, F.lit("/pairings"))


def decklist_url(tournament_id: Column, player_id: Column) -> Column:
    return F.concat(
        F.lit("/tournament/"),
        tournament_id,
        F.lit("/player/"),
        player_id,
        F.lit("/decklist"),
    )


def list_url(first_list_url: str, page_number: Column) -> Column:
    return F.concat(F.lit(f"{first_list_url}&page="), page_number.cast("string"))


def escape_reserved_name(name: Column) -> Column:
    """Escape ``nul`` (case-insensitive) as ``_nul_``, since it is a reserved file and directory name on Windows."""
    return F.regexp_replace(name, r"(?i)\Anul\z", "_nul_")


def normalize_player_id(player_id: Column) -> Column:
    """Normalize a player ID by stripping surrounding whitespace, lowercasing A-Z and escaping ``nul``."""
    return escape_reserved_name(
        F.translate(strip(player_id), ascii_uppercase, ascii_lowercase)
    )


def page_cache_key(url: Column) -> Column:
    """Return the crawler's cache file path for a URL. Punctuation is removed, so different URLs can collide."""
    key = F.concat(
        F.lit("cache"), F.regexp_replace(url, r"[^/\p{L}\p{N}]", ""), F.lit(".html")
    )
    return F.replace(key, F.lit("/nul/"), F.lit("/_nul_/"))

"""Explicit input schemas, which avoid an extra scan for schema inference."""

# Composite key of an entry: one player in one tournament.
ENTRY_KEYS = ("tournament_id", "player_id")

HEADER_FIELDS = ("id", "name", "date", "organizer", "format", "nb_players")

CARD_FIELDS = (
    "full_url",
    "name",
    "card_type",
    "stage",
    "evolves_from",
    "element_type",
    "hp",
    "attack",
    "attack_effect",
    "ability",
    "ability_effect",
    "weakness",
    "retreat",
    "illustrator",
    "flavor_text",
    "extension",
)

HEADER_SCHEMA = ", ".join(f"{field} STRING" for field in HEADER_FIELDS)
DECKLIST_SCHEMA = "ARRAY<STRUCT<type STRING, url STRING, name STRING, count INT>>"
PLAYERS_SCHEMA = f"ARRAY<STRUCT<id STRING, name STRING, placing STRING, country STRING, decklist {DECKLIST_SCHEMA}>>"
MATCHES_SCHEMA = (
    "ARRAY<STRUCT<match_results ARRAY<STRUCT<player_id STRING, score INT>>>>"
)
DOCUMENT_SCHEMA = f"{HEADER_SCHEMA}, players {PLAYERS_SCHEMA}, matches {MATCHES_SCHEMA}"

CARD_SCHEMA = ", ".join(f"{field} STRING" for field in CARD_FIELDS)
CARD_RECORDS_SCHEMA = f"record_pos BIGINT, {CARD_SCHEMA}"
STAGED_CARD_SCHEMA = CARD_SCHEMA.replace("hp STRING", "hp INT")

FETCHES_SCHEMA = "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING"
FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, body STRING"

INPUT_SCHEMAS = {
    "pages": "page_id BIGINT, url STRING, html STRING",
    "site_pages": FETCHES_SCHEMA,
    "catalog_pages": FETCHES_SCHEMA,
    "tournament_files": FILES_SCHEMA,
    "card_records": CARD_RECORDS_SCHEMA,
    "tournaments": (
        "tournament_id STRING, tournament_name STRING, tournament_date TIMESTAMP_NTZ, "
        "tournament_organizer STRING, tournament_format STRING, tournament_nb_players INT"
    ),
    "entrants": (
        "tournament_id STRING, player_id STRING, player_name STRING, player_placing STRING, player_country STRING"
    ),
    "deck_lines": (
        "tournament_id STRING, player_id STRING, card_type STRING, card_name STRING, card_url STRING, card_count INT"
    ),
    "tournament_matches": "match_id BIGINT, tournament_id STRING",
    "match_results": "match_id BIGINT, seat INT, player_id STRING, score INT",
    "match_loads": "match_id BIGINT, load_id BIGINT, loaded_at TIMESTAMP_NTZ",
}

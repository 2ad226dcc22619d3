"""Reference implementation of tournament file parsing, using only the standard library."""

import json
import re
from datetime import datetime

HEADER_FIELDS = ("id", "name", "date", "organizer", "format", "nb_players")


def parse_integer(text):
    if (
        isinstance(text, str)
        and re.fullmatch(r"[+-]?[0-9]+", text.strip())
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def parse_event_time(text):
    try:
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.000Z")
            if len(text or "") == 24
            else None
        )
    except ValueError:
        return None


def _parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def _is_valid_object_list(items, is_valid):
    return isinstance(items, list) and all(
        isinstance(item, dict) and is_valid(item) for item in items
    )


def fault(body):
    """Return the rejection reason for a file, or None if it is valid."""

    def is_valid_player(player):
        lines = player.get("decklist")
        return player.get("id") is not None and _is_valid_object_list(
            lines, lambda line: parse_integer(line.get("count")) is not None
        )

    def is_valid_result(result):
        return (
            result.get("player_id") is not None
            and parse_integer(result.get("score")) is not None
        )

    raw = _parse_json(body)
    if not isinstance(raw, dict):
        return "malformed"
    matches = [] if raw.get("matches") is None else raw["matches"]
    checks = {
        "header": raw.get("id") is not None and raw.get("name") is not None,
        "date": parse_event_time(raw.get("date")) is not None,
        "nb_players": parse_integer(raw.get("nb_players")) is not None,
        "players": _is_valid_object_list(raw.get("players"), is_valid_player),
        "matches": _is_valid_object_list(
            matches,
            lambda match: _is_valid_object_list(
                match.get("match_results"), is_valid_result
            ),
        ),
    }
    return next((name for name, passed in checks.items() if not passed), None)


def documents(files):
    """Parse the valid files into typed documents, sorted by id and path."""

    def extract_text_fields(source, *keys):
        return {
            key: source.get(key) and re.sub("[\ud800-\udfff]", "\ufffd", source[key])
            for key in keys
        }

    def parse_player(raw):
        lines = [
            {
                **extract_text_fields(line, "type", "url", "name"),
                "count": parse_integer(line["count"]),
            }
            for line in raw["decklist"]
        ]
        return {
            **extract_text_fields(raw, "id", "name", "placing", "country"),
            "decklist": lines,
        }

    def parse_match(raw):
        results = [
            {
                **extract_text_fields(result, "player_id"),
                "score": parse_integer(result["score"]),
            }
            for result in raw["match_results"]
        ]
        return {"match_results": results}

    def parse_document(file):
        raw = _parse_json(file["body"])
        nested = {
            "players": list(map(parse_player, raw["players"])),
            "matches": list(map(parse_match, raw.get("matches") or [])),
        }
        return {
            "file_path": file["file_path"],
            "modified_at": file.get("modified_at"),
            **extract_text_fields(raw, *HEADER_FIELDS),
            **nested,
        }

    valid_docs = [parse_document(file) for file in files if fault(file["body"]) is None]
    return sorted(valid_docs, key=lambda doc: (doc["id"], doc["file_path"]))


def deduplicate_documents(docs):
    """Return the earliest document for each id, sorted by id."""
    latest_first = sorted(
        docs, key=lambda doc: (doc["modified_at"], doc["file_path"]), reverse=True
    )
    return sorted(
        {doc["id"]: doc for doc in latest_first}.values(), key=lambda doc: doc["id"]
    )


def flatten_documents(docs, first_match_id=1):
    """Flatten nested documents into lists of rows, keyed by table name."""
    tables = {
        "tournaments": [],
        "deck_lines": [],
        "tournament_matches": [],
        "match_results": [],
    }
    for doc in docs:
        name = "".join(character for character in doc["name"] if character.isascii())
        header = (
            doc["id"],
            name,
            parse_event_time(doc["date"]),
            doc["organizer"],
            doc["format"],
            parse_integer(doc["nb_players"]),
        )
        tables["tournaments"].append(header)
        tables["deck_lines"] += [
            (
                doc["id"],
                player["id"],
                line["type"],
                line["name"],
                line["url"],
                line["count"],
            )
            for player in doc["players"]
            for line in player["decklist"]
        ]
        for match_id, match in enumerate(
            doc["matches"], first_match_id + len(tables["tournament_matches"])
        ):
            tables["tournament_matches"].append((match_id, doc["id"]))
            player_ids = [result["player_id"] for result in match["match_results"]]
            for seat in {player_ids.index(player_id) for player_id in player_ids}:
                tables["match_results"].append(
                    (match_id, seat, *match["match_results"][seat].values())
                )
    return tables


def entrants(docs):
    return [
        (
            doc["id"],
            player["id"],
            player["name"] or "",
            "-1" if player["placing"] is None else player["placing"],
            player["country"],
        )
        for doc in docs
        for player in doc["players"]
    ]

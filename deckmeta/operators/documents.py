"""Parsing and validating tournament JSON files."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.functions.arrays import bind, total
from deckmeta.functions.dates import parse_event_time
from deckmeta.functions.text import to_integer
from deckmeta.operators.checked import first_failure_reason
from deckmeta.operators.relational import prevent_filter_pushdown

# Counts and scores may be JSON numbers or strings, so read them as strings and cast them later.
_RAW_PLAYERS_SCHEMA = schemas.PLAYERS_SCHEMA.replace(" INT", " STRING")
_RAW_MATCHES_SCHEMA = schemas.MATCHES_SCHEMA.replace(" INT", " STRING")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Each replacement pattern resumes at the end of its previous match and skips whole tokens, so it never starts mid-token.
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!u[dD][89a-fA-F]).)*+)\\u[dD]\p{{XDigit}}{{3}}"
_PLAIN_TOKEN_PATTERN = (
    r""""(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]*+)(?![.eE])"""
)
_LOSSY_NUMBER_PATTERN = rf"(?s)\G((?:{_PLAIN_TOKEN_PATTERN})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
_LOSSY_NUMBER_PREFILTER = r":\s*+(?:-0|-?[0-9]++[.eE][0-9eE+-]++)[\s,}]"


def parse_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse and validate raw JSON files, returning one document row per file.

    Every row keeps ``file_path``, ``modified_at`` and any ``passthrough_cols``, and gains the fields of
    ``schemas.DOCUMENT_SCHEMA``. ``reason`` names the first failed validation check; ``body`` is retained only for
    rejected files.
    """
    for columns in _build_parsing_steps():
        files = files.withColumns(columns)
    validated = files.select(
        "file_path",
        "modified_at",
        *passthrough_cols,
        *schemas.HEADER_FIELDS,
        "players",
        "matches",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
    return prevent_filter_pushdown(validated)


def document_count_columns() -> list[Column]:
    """Return per-document ``player_count``, ``decklist_count``, ``line_count`` and ``match_count`` columns."""
    decklist_sizes = F.transform("players", lambda player: F.size(player["decklist"]))
    return [
        F.size("players").alias("player_count"),
        F.size(F.array_remove(decklist_sizes, 0)).alias("decklist_count"),
        total(decklist_sizes).cast("int").alias("line_count"),
        F.size("matches").alias("match_count"),
    ]


def ingest_total_aggregates() -> dict[str, Column]:
    """Return aggregates that count ``rejected`` files and sum the per-document counts of accepted files."""
    is_accepted = F.col("reason").isNull()
    counts = zip(("players", "decklists", "lines", "matches"), document_count_columns())
    totals = {
        name: F.coalesce(F.sum(F.when(is_accepted, count)), F.lit(0))
        for name, count in counts
    }
    return {"rejected": F.count("reason"), **totals}


def compute_ingest_counts(documents: DataFrame) -> DataFrame:
    """Return each file's listed player count and its actual counts of players, non-empty decklists and matches."""
    return documents.select(
        "file_path",
        F.col("id").alias("tournament_id"),
        to_integer(F.col("nb_players")).alias("listed_players"),
        *document_count_columns(),
    ).drop("line_count")


@cache
def _build_parsing_steps() -> tuple[dict[str, Column], ...]:
    """Build the expressions that parse, cast and validate a body. Cached because every micro-batch needs them."""
    raw = F.col("raw")
    typed_columns = {
        **{field: raw[field] for field in schemas.HEADER_FIELDS},
        "players": _cast_nested_field_to_int(raw["players"], "decklist", "count"),
        "matches": F.coalesce(
            _cast_nested_field_to_int(raw["matches"], "match_results", "score"),
            F.array(),
        ),
    }
    reason = first_failure_reason(
        malformed=raw.isNull(),
        header=F.col("id").isNull() | F.col("name").isNull(),
        date=parse_event_time(F.col("date")).isNull(),
        nb_players=to_integer(F.col("nb_players")).isNull(),
        players=F.col("players").isNull() | F.exists("players", _is_invalid_player),
        matches=~raw["matches_fit"] | F.exists("matches", _is_invalid_match),
    )
    return (
        {"raw": bind(_sanitize_json(F.col("body")), _parse_document)},
        typed_columns,
        {"reason": reason},
    )


def _sanitize_json(body: Column) -> Column:
    """Rewrite values that Spark's JSON parser would alter. They are rare, so a cheap pre-check guards each rewrite.

    The parser turns a lone surrogate into a question mark, so substitute the Unicode replacement character first. It
    also reformats numbers such as ``1.50`` when reading them as strings, so such numbers are quoted.
    """

    def quote_lossy_numbers(text: Column) -> Column:
        return F.when(
            text.rlike(_LOSSY_NUMBER_PREFILTER),
            F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, '$1"$2"'),
        ).otherwise(text)

    has_surrogate = body.contains(r"\ud") | body.contains(r"\uD")
    sanitized = F.when(
        has_surrogate,
        F.regexp_replace(body, _LONE_SURROGATE_PATTERN, "$1\N{REPLACEMENT CHARACTER}"),
    )
    return bind(sanitized.otherwise(body), quote_lossy_numbers)


def _parse_document(body: Column) -> Column:
    """Parse a valid body in one pass. On a schema mismatch, retry with fewer fields to locate the invalid section."""
    header_players_schema = f"{schemas.HEADER_SCHEMA}, players {_RAW_PLAYERS_SCHEMA}"
    full_document = _parse_json_object(
        body, f"{header_players_schema}, matches {_RAW_MATCHES_SCHEMA}"
    )
    partial_document = F.coalesce(
        _parse_json_object(body, header_players_schema),
        _with_struct_fields(
            _parse_json_object(body, schemas.HEADER_SCHEMA),
            players=F.lit(None).cast(_RAW_PLAYERS_SCHEMA),
        ),
    )
    return F.coalesce(
        _with_struct_fields(full_document, matches_fit=F.lit(True)),
        _with_struct_fields(
            partial_document,
            matches=F.lit(None).cast(_RAW_MATCHES_SCHEMA),
            matches_fit=F.lit(False),
        ),
    )


def _parse_json_object(body: Column, schema: str) -> Column:
    """Parse the body into a struct, returning null unless it is exactly one JSON object that matches the schema.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an array between two sentinels to
    detect trailing content. The sentinels contain the body's hash, so the body cannot close the array and forge them.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items":[{"id":"'),
        sentinel,
        F.lit('"},'),
        body,
        F.lit(',{"id":"'),
        sentinel,
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped, f"items ARRAY<STRUCT<{schema}>>, unread STRING", _STRICT_JSON_OPTIONS
    )

    def extract_payload(wrapper: Column) -> Column:
        leading, payload, trailing = (
            F.get(wrapper["items"], position) for position in range(3)
        )
        has_valid_sentinels = (
            (F.size(wrapper["items"]) == 3)
            & (leading["id"] == sentinel)
            & (trailing["id"] == leading["id"])
        )
        return F.when(wrapper["unread"].isNull() & has_valid_sentinels, payload)

    return bind(parsed, extract_payload)


def _with_struct_fields(struct_col: Column, **fields: Column) -> Column:
    """Add fields to an expensive struct expression without re-evaluating it. A null struct stays null."""

    def add_fields(bound: Column) -> Column:
        for name, value in fields.items():
            bound = bound.withField(name, value)
        return bound

    return bind(struct_col, add_fields)


def _cast_nested_field_to_int(parents: Column, array_field: str, field: str) -> Column:
    """Cast ``field`` to an integer in every element of each parent struct's ``array_field``."""

    def cast_child(child: Column) -> Column:
        return child.withField(field, to_integer(child[field]))

    return F.transform(
        parents,
        lambda parent: parent.withField(
            array_field, F.transform(parent[array_field], cast_child)
        ),
    )


def _is_invalid_player(player: Column) -> Column:
    lines = player["decklist"]
    return (
        player["id"].isNull()
        | lines.isNull()
        | F.exists(lines, lambda line: line["count"].isNull())
    )


def _is_invalid_match(match: Column) -> Column:
    seats = match["match_results"]
    return seats.isNull() | F.exists(
        seats, lambda seat: seat["player_id"].isNull() | seat["score"].isNull()
    )

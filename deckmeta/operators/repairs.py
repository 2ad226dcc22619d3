"""Repairs for data quality issues that loading ignores: duplicate tournament loads and misspelt player ids in results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.urls import normalize_player_id
from deckmeta.operators.relational import detect_skewed_keys, lookup_join, union_all
from deckmeta.sources.scratch import materialize, materialize_all

_LOAD_KEYS = ["tournament_id", "load_id"]


def classify_loads(matches: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add ``load_id``, that load's ``started_at``, ``kept_load_id`` and ``action`` to each match.

    A tournament's earliest load is ``kept``, with ties broken by the smaller id, and its other loads are ``removed``
    regardless of content. Matches missing from the log are ``unlogged``. If a tournament has multiple loads,
    all of them are flagged as ``contested``.
    """
    matches_with_log = materialize(matches.join(load_log, "match_id", "left"))
    loads = (
        matches_with_log.dropna(subset="load_id")
        .groupBy(*_LOAD_KEYS)
        .agg(F.min("loaded_at").alias("started_at"))
    )
    first_loads = loads.groupBy("tournament_id").agg(
        F.min(F.struct("started_at", "load_id"))["load_id"].alias("kept_load_id"),
        (F.count("*") > 1).alias("contested"),
    )
    loads = lookup_join(loads, first_loads, ["tournament_id"])
    is_first_load = F.col("load_id") == F.col("kept_load_id")
    action = (
        F.when(is_first_load, "kept")
        .when(~is_first_load, "removed")
        .otherwise("unlogged")
    )
    return lookup_join(
        matches_with_log.drop("loaded_at"), materialize(loads), _LOAD_KEYS, "left"
    ).withColumn("action", action)


def describe_loads(
    judged: DataFrame, results: DataFrame, contested_results: DataFrame | None = None
) -> DataFrame:
    """Summarize each load from ``classify_loads``: match count, result row count and ``differing_matches``.

    ``differing_matches`` is set only for removed loads, and counts the matches left after pairing identical ones
    one-to-one with those of the kept load. This needs only the results of ``contested`` matches, so callers that
    already have them can pass ``contested_results``.
    """
    content_hashes = _match_contents(
        results if contested_results is None else contested_results
    )
    result_counts = results.groupBy("match_id").agg(F.count("*").alias("result_rows"))
    content_groups = materialize(
        judged.join(result_counts, "match_id", "left")
        .join(content_hashes, "match_id", "left")
        .groupBy(*_LOAD_KEYS, "started_at", "action", "content")
        .agg(
            F.count("*").alias("matches"),
            F.coalesce(F.sum("result_rows"), F.lit(0)).alias("result_rows"),
        )
    )
    kept_counts = content_groups.filter(F.col("action") == "kept").select(
        "tournament_id", "content", F.col("matches").alias("twins")
    )
    unpaired_count = F.greatest(
        F.col("matches") - F.coalesce("twins", F.lit(0)), F.lit(0)
    )
    return (
        lookup_join(content_groups, kept_counts, ["tournament_id", "content"], "left")
        .groupBy(*_LOAD_KEYS, "started_at", "action")
        .agg(
            F.sum("matches").alias("match_count"),
            F.sum("result_rows").alias("result_rows"),
            F.sum(F.when(F.col("action") == "removed", unpaired_count)).alias(
                "differing_matches"
            ),
        )
    )


def mend_player_ids(
    results: DataFrame, matches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Resolve each result's player id against the roster; add ``tournament_id``, ``original_id`` and ``status``.

    ``entries`` lists each tournament's roster. An id missing from the roster is ``repaired`` if exactly one roster id
    differs from it only in surrounding whitespace, ASCII letter case or the escaping of ``nul``. Otherwise it is left
    unchanged and marked ``ambiguous`` or ``unknown``. Among rows that then share a match and player id, one with
    the lowest seat is flagged ``is_first``.

    A regular tournament's results and entries are colocated in one partition. Its few player ids then repeat close
    together, so the shuffle and any output compress well. Only skewed tournaments are also partitioned by player.
    """
    player_id = F.col("player_id")
    key = "tournament_id"
    normalized_id = normalize_player_id(player_id).alias("loose_id")
    inputs = materialize_all(
        results.join(matches, "match_id", "left"), entries.select(key, "player_id")
    )
    is_skewed, num_partitions = detect_skewed_keys(
        union_all(df.select(key) for df in inputs), key
    )

    result_rows, entry_rows = (df.filter(is_skewed) for df in inputs)
    rosters = entry_rows.groupBy(key, normalized_id).agg(
        F.collect_set(player_id).alias("spellings")
    )
    skewed = lookup_join(
        result_rows.select("*", normalized_id), rosters, [key, "loose_id"], "left"
    )

    result_rows, entry_rows = (df.filter(~is_skewed) for df in inputs)
    combined = result_rows.unionByName(
        entry_rows.withColumn("is_entry", F.lit(True)), allowMissingColumns=True
    )
    id_window = Window.partitionBy("loose_id", key)
    is_entry = F.col("is_entry")
    candidate_ids = F.when(
        F.max(is_entry).over(id_window),
        F.collect_set(F.when(is_entry, player_id)).over(id_window),
    )
    colocated = (
        combined.repartition(num_partitions, key)
        .select("*", normalized_id)
        .withColumn("spellings", candidate_ids)
    )
    return union_all(
        map(_with_repaired_id, (colocated.filter(is_entry.isNull()), skewed))
    )


def _with_repaired_id(results: DataFrame) -> DataFrame:
    """Build the ``mend_player_ids`` output from results that carry their candidate roster ids in ``spellings``."""
    player_id = F.col("player_id")
    status = (
        F.when(F.col("spellings").isNull(), "unknown")
        .when(F.array_contains("spellings", player_id), "exact")
        .when(F.size("spellings") == 1, "repaired")
        .otherwise("ambiguous")
    )
    repaired = results.select(
        "match_id",
        F.when(status == "repaired", F.get("spellings", 0))
        .otherwise(player_id)
        .alias("player_id"),
        "tournament_id",
        player_id.alias("original_id"),
        "seat",
        "score",
        status.alias("status"),
    )
    seat_window = Window.partitionBy("match_id", "player_id", "tournament_id").orderBy(
        "seat"
    )
    return repaired.withColumn("is_first", F.row_number().over(seat_window) == 1)


def _match_contents(results: DataFrame) -> DataFrame:
    """Compute each match's ``content``, a 128-bit hash of its players and scores, without collecting it into one row."""
    seats = results.groupBy("match_id", "player_id").agg(
        F.min_by("score", "seat").alias("score")
    )
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "player_id", "score")) for seed in (1, 2)
    ]
    return seats.groupBy("match_id").agg(F.array(*hash_parts).alias("content"))

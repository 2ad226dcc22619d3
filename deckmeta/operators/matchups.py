"""Deck-versus-deck matchup statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.scores import DRAW, WINNER
from deckmeta.operators.outcomes import (
    Matches,
    get_decided_duels,
    label_outcomes,
    get_two_player_matches,
    join_player_entries,
)
from deckmeta.operators.relational import (
    detect_skewed_keys,
    lookup_join,
    union_all,
    sum_by_keys,
    with_group_totals,
)
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize

MATCHUP_KEYS = ("tournament_id", "deck1", "deck2")
MATCHUP_COUNT_COLUMNS = ("total_match", "match_win", "match_loose")

_MATCH_KEYS = ["match_id", "tournament_id"]
_ARCHETYPES_PER_BLOCK = 256


def compute_matchup_stats(
    matches: Matches, decks: DataFrame, stored: bool = False
) -> DataFrame:
    """Count the wins and losses of ``deck1`` against ``deck2`` per tournament.

    If the inputs are ``stored``, and so cheap to rescan, they are first checked for skew. Each regular tournament is
    then aggregated within one partition, with one shuffle instead of three. Skewed tournaments, and those with large
    matches, stay distributed across partitions.
    """
    if not stored:
        return sum_matchups(meetings(matches, decks), MATCHUP_KEYS)
    tournament_ids = union_all(
        df.select("tournament_id") for df in (matches.seated, decks)
    )
    is_skewed, num_partitions = detect_skewed_keys(
        tournament_ids, "tournament_id", also=matches.crowds
    )
    skewed = meetings(
        Matches(matches.seated.filter(is_skewed), matches.crowds),
        decks.filter(is_skewed),
    )
    colocated = meetings(
        Matches(matches.seated.filter(~is_skewed)),
        decks.filter(~is_skewed),
        num_partitions,
    )
    return union_all(
        sum_matchups(pairings, MATCHUP_KEYS) for pairings in (skewed, colocated)
    )


def meetings(
    matches: Matches, decks: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return ``tournament_id``, ``deck1``, ``deck2`` and partial matchup counts, to be summed by any of those keys.

    Every winner of a match is paired with every loser, and each pairing is counted from both sides. Draws and players
    without a row in ``decks`` are excluded. A player with no remaining opponents counts once, against a null ``deck2``.

    If ``num_partitions`` is given, rows are repartitioned by tournament into that many partitions.
    """
    entries = decks.withColumn("entry", F.struct("deck"))
    # A match of one or two players is a decided duel or a draw, unless all its scores are null: then everyone loses.
    is_multiplayer_or_unscored = (F.size("seats") > 2) | F.array_max(
        "seats.score"
    ).isNull()
    non_duels = matches.seated.filter(
        is_multiplayer_or_unscored & F.col("tournament_id").isNotNull()
    )
    duels = get_decided_duels(get_two_player_matches(matches))
    if num_partitions:
        duels = _attach_player_entries(
            duels, entries, num_partitions, entry_a="player_a", entry_b="player_b"
        )
    else:
        duels = join_player_entries(duels, entries, "entry", "left")
    pairings = [
        _pair_duel_decks(duels),
        _pair_regular_match_sides(
            _aggregate_match_sides(
                label_outcomes(Matches(non_duels)), entries, num_partitions
            )
        ),
    ]
    if matches.crowds is not None:
        pairings.append(
            _pair_large_match_sides(
                materialize(_aggregate_match_sides(matches.crowds, entries))
            )
        )
    pair_count = F.col("times")
    wins = F.when(F.col("won"), F.col("times")).otherwise(0)
    counts = [
        count.alias(name)
        for name, count in zip(
            MATCHUP_COUNT_COLUMNS, (pair_count, wins, pair_count - wins)
        )
    ]
    return union_all(pairings).select("tournament_id", "deck1", "deck2", *counts)


def sum_matchups(
    stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum matchup counts by ``keys``. The ``extra_aggs`` columns precede the counts in the output."""
    return stats.groupBy(*keys).agg(
        *extra_aggs, *(F.sum(count).alias(count) for count in MATCHUP_COUNT_COLUMNS)
    )


def compare_matchup_stats(
    stats: DataFrame, other_stats: DataFrame, prefix: str
) -> DataFrame:
    """Return every matchup in either table, with the counts of ``other_stats`` under prefixed column names.

    Missing counts default to 0. Both tables are scanned twice.
    """
    renames = {count: prefix + count for count in MATCHUP_COUNT_COLUMNS}
    combined = stats.unionByName(
        other_stats.withColumnsRenamed(renames), allowMissingColumns=True
    )
    counts = [
        F.coalesce(count, F.lit(0)).cast("long").alias(count)
        for count in (*renames, *renames.values())
    ]
    return sum_by_keys(
        combined.select(*MATCHUP_KEYS, *counts), MATCHUP_KEYS, "tournament_id"
    )


def head_to_head(stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum matchup stats or ``meetings`` rows across tournaments for each ordered pair of non-null archetypes."""
    return sum_matchups(stats, ["deck1", "deck2"], *extra_aggs).dropna(
        subset=["deck1", "deck2"]
    )


def matchup_matrix(stats: DataFrame) -> DataFrame:
    """Return ``head_to_head`` counts with the ``win_rate`` and the number of tournaments in which each pair played."""
    matrix = head_to_head(stats, F.count("*").alias("tournament_count"))
    return matrix.withColumn("win_rate", F.col("match_win") / F.col("total_match"))


def _attach_player_entries(
    rows: DataFrame, entries: DataFrame, num_partitions: int, **player_cols: str
) -> DataFrame:
    """Look up the entry for each of ``player_cols`` using windows over the union of rows and entries.

    A join would reshuffle both sides for every player column. The windows reuse the partitioning by tournament.
    """
    rows, entries = (
        df.repartition(num_partitions, "tournament_id")
        for df in (rows, entries.select(*ENTRY_KEYS, "deck"))
    )
    player_aliases = [
        F.col("player_id").alias(player) for player in player_cols.values()
    ]
    entry_rows = entries.select(
        "tournament_id", *player_aliases, F.struct("deck").alias("own")
    )
    entry = F.first("own", ignorenulls=True)
    entry_cols = {
        name: entry.over(Window.partitionBy("tournament_id", player))
        for name, player in player_cols.items()
    }
    return (
        rows.unionByName(entry_rows, allowMissingColumns=True)
        .withColumns(entry_cols)
        .filter(F.col("own").isNull())
        .drop("own")
    )


def _pair_duel_decks(duels: DataFrame) -> DataFrame:
    """Emit each duel's deck pairing from both players' perspectives.

    Nearly every match is a duel. Keeping it in one row while both decks are looked up avoids regrouping.
    """

    def build_perspective(player_col: str, opponent_col: str, won: Column) -> Column:
        return F.struct(
            F.col(player_col).alias("own"),
            F.col(opponent_col)["deck"].alias("deck2"),
            won.alias("won"),
        )

    perspectives = F.array(
        build_perspective("entry_a", "entry_b", F.col("a_won")),
        build_perspective("entry_b", "entry_a", ~F.col("a_won")),
    )
    exploded = duels.select("tournament_id", F.inline(perspectives))
    return exploded.filter(F.col("own").isNotNull()).select(
        "tournament_id",
        F.col("own.deck").alias("deck1"),
        "deck2",
        "won",
        F.lit(1).cast("long").alias("times"),
    )


def _aggregate_match_sides(
    outcomes: DataFrame, entries: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Count each match's players by ``deck`` and ``won``, so multiplayer matches can pair groups instead of players."""
    outcome = F.col("winner_looser")
    decided = outcomes.filter(outcome != DRAW)
    if num_partitions:
        decided = _attach_player_entries(
            decided, entries, num_partitions, entry="player_id"
        ).filter(F.col("entry").isNotNull())
    else:
        decided = lookup_join(
            decided,
            entries.select(*ENTRY_KEYS, "entry"),
            ["player_id", "tournament_id"],
        )
    sides = decided.groupBy(
        *_MATCH_KEYS, (outcome == WINNER).alias("won"), "entry"
    ).count()
    return sides.select(*_MATCH_KEYS, "won", "entry.deck", "count")


def _pair_large_match_sides(sides: DataFrame) -> DataFrame:
    """Pair the winning and losing decks of large matches with a salted join.

    Decks are hashed into blocks and opponents are replicated to every block, distributing the pairs across tasks.
    """
    with_block_count = with_group_totals(
        sides, _MATCH_KEYS, F.ceil(F.count("*") / _ARCHETYPES_PER_BLOCK).alias("blocks")
    )
    salted = with_block_count.withColumn(
        "block", F.pmod(F.xxhash64("deck"), "blocks")
    ).withColumnRenamed("deck", "deck1")
    join_keys = [*_MATCH_KEYS, "won", "block"]
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    opponents = with_block_count.select(
        *_MATCH_KEYS, ~F.col("won"), all_blocks, "deck", "count"
    ).toDF(*join_keys, "deck2", "opponents")
    pair_count = F.col("count") * F.coalesce("opponents", F.lit(1))
    paired = salted.join(opponents.hint("shuffle_hash"), join_keys, "left")
    return paired.select(
        "tournament_id", "deck1", "deck2", "won", pair_count.alias("times")
    )


def _pair_regular_match_sides(sides: DataFrame) -> DataFrame:
    """Pair the winning and losing decks of regular matches, which are small enough to collect into one row."""
    side = F.struct("deck", "count")
    matches = sides.groupBy(*_MATCH_KEYS).agg(
        F.collect_list(F.when(F.col("won"), side)).alias("winners"),
        F.collect_list(F.when(~F.col("won"), side)).alias("losers"),
    )

    def build_perspective(won: bool, side_col: str, opponent_col: str) -> Column:
        return F.struct(
            F.lit(won).alias("won"),
            F.col(side_col).alias("own"),
            F.col(opponent_col).alias("other"),
        )

    perspectives = F.array(
        build_perspective(True, "winners", "losers"),
        build_perspective(False, "losers", "winners"),
    )
    paired = (
        matches.select("tournament_id", F.inline(perspectives))
        .withColumn("own", F.explode("own"))
        .withColumn("other", F.explode_outer("other"))
    )
    pair_count = F.col("own.count") * F.coalesce("other.count", F.lit(1))
    deck_cols = F.col("own.deck").alias("deck1"), F.col("other.deck").alias("deck2")
    return paired.select("tournament_id", *deck_cols, "won", pair_count.alias("times"))

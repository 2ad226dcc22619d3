"""Matchup analysis: best counters and expected win rates against the field."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.operators.matchups import sum_matchups
from deckmeta.operators.outcomes import join_player_entries
from deckmeta.operators.relational import first_per_key, lookup_join
from deckmeta.schemas import ENTRY_KEYS


def find_best_counters(
    era_matchups: DataFrame, top_n: int = 3, min_matches: int = 10
) -> DataFrame:
    """Return the ``top_n`` archetypes with the best winning record against each archetype, per set era."""
    totals = sum_matchups(
        era_matchups.filter(F.col("deck1") != F.col("deck2")),
        ["extension_max", "deck1", "deck2"],
    )
    win_rates = totals.withColumn("win_rate", F.col("match_win") / F.col("total_match"))
    opponent_window = Window.partitionBy("extension_max", "deck2")
    rank_window = opponent_window.orderBy(
        F.desc("win_rate"), F.desc("total_match"), "deck1"
    )
    ranked = win_rates.filter(
        (F.col("total_match") >= min_matches) & (F.col("win_rate") > 0.5)
    ).select(
        "extension_max",
        F.col("deck2").alias("deck"),
        F.row_number().over(rank_window).alias("counter_rank"),
        F.col("deck1").alias("counter_deck"),
        "total_match",
        "match_win",
        "win_rate",
    )
    return ranked.filter(F.col("counter_rank") <= top_n)


def compute_payoffs(matchup_matrix: DataFrame) -> DataFrame:
    """Return the ``payoff`` of ``deck1`` against ``deck2``: net wins per match, with Laplace (add-one) smoothing.

    The result is sparse: pairs with an even record or no matches are omitted and have an implicit payoff of 0.
    """
    net_wins = F.col("match_win") - F.col("match_loose")
    return matchup_matrix.filter(net_wins != 0).select(
        "deck1", "deck2", (net_wins / (F.col("total_match") + 2)).alias("payoff")
    )


def compute_expected_win_rates(
    monthly_shares: DataFrame, matchup_matrix: DataFrame
) -> DataFrame:
    """Return each archetype's expected win rate against a random entry, for each month in which it was played.

    The win probability against one opponent is 0.5 plus half the payoff, so only observed matchups need to be summed.
    """
    opponent_shares = monthly_shares.groupBy(F.col("deck").alias("deck2")).agg(
        F.collect_list(F.struct("month_start", "share")).alias("months")
    )
    advantages = (
        lookup_join(compute_payoffs(matchup_matrix), opponent_shares, ["deck2"])
        .select(F.col("deck1").alias("deck"), "payoff", F.inline("months"))
        .groupBy("month_start", "deck")
        .agg(F.sum(F.col("share") * F.col("payoff") / 2).alias("edge"))
    )
    return monthly_shares.join(advantages, ["month_start", "deck"], "left").select(
        "month_start",
        "deck",
        "share",
        (0.5 + F.coalesce("edge", F.lit(0.0))).alias("expected_win_rate"),
    )


def compute_element_matchups(
    duels: DataFrame, final_stage_lines: DataFrame
) -> DataFrame:
    """Aggregate results by both players' lead elements, overall and where the opponent is weak to the player's element.

    A deck's lead is its final-stage creature with the most hit points.
    """
    candidates = final_stage_lines.select(
        *ENTRY_KEYS,
        "hp",
        "card_url",
        F.struct("element_type", "weakness").alias("lead")
    )
    leads = first_per_key(candidates, ENTRY_KEYS, F.desc_nulls_last("hp"), "card_url")

    def build_result(player_lead: Column, opponent_lead: Column, won: Column) -> Column:
        hits_weakness = (opponent_lead["weakness"] == player_lead["element_type"]) & (
            opponent_lead["weakness"] != ""
        )
        return F.struct(
            player_lead["element_type"].alias("element1"),
            opponent_lead["element_type"].alias("element2"),
            won.alias("won"),
            hits_weakness.alias("exploits"),
        )

    a = F.col("lead_a")
    b = F.col("lead_b")
    a_won = F.col("a_won")
    results = join_player_entries(duels, leads, "lead").select(
        F.inline(F.array(build_result(a, b, a_won), build_result(b, a, ~a_won)))
    )
    return results.groupBy("element1", "element2").agg(
        F.count("*").alias("total_match"),
        F.count_if("won").alias("match_win"),
        (F.count_if("won") / F.count("*")).alias("win_rate"),
        F.count_if("exploits").alias("weakness_match"),
        F.count_if(F.col("exploits") & F.col("won")).alias("weakness_win"),
    )

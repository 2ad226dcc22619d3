"""Forecasts of each archetype's share in the next week of play."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.operators.relational import lookup_join, with_group_totals
from deckmeta.sources.scratch import materialize


def forecast_shares(weekly_trend: DataFrame, reg_param: float = 0.05) -> DataFrame:
    """Return a ``forecast`` for each week and archetype, alongside the actual ``next_share`` where known.

    Uses ridge regression of the change in share on the current share and its gap to the four-week share. Each week
    is fitted separately from cumulative sums over prior weeks, which avoids look-ahead bias. With little history,
    the L2 penalty ``reg_param`` shrinks the forecast towards the current share.
    """
    features = materialize(
        _with_next_share(weekly_trend).withColumn(
            "gap", F.col("share_4w") - F.col("share")
        )
    )
    share = F.col("share")
    gap = F.col("gap")
    change = F.col("next_share") - F.col("share")
    prior_weeks = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_prior_weeks(product: Column) -> Column:
        return F.coalesce(F.sum(F.sum(product)).over(prior_weeks), F.lit(0.0))

    share_share = sum_prior_weeks(share * share) + reg_param
    share_gap = sum_prior_weeks(share * gap)
    gap_gap = sum_prior_weeks(gap * gap) + reg_param
    share_change = sum_prior_weeks(share * change)
    gap_change = sum_prior_weeks(gap * change)
    determinant = share_share * gap_gap - share_gap * share_gap
    weights = features.groupBy("week_start").agg(
        ((gap_gap * share_change - share_gap * gap_change) / determinant).alias(
            "share_weight"
        ),
        ((share_share * gap_change - share_gap * share_change) / determinant).alias(
            "gap_weight"
        ),
    )
    estimate = F.greatest(
        share + F.col("share_weight") * share + F.col("gap_weight") * gap, F.lit(0.0)
    )
    estimates = lookup_join(features, weights, ["week_start"]).withColumn(
        "estimate", estimate
    )
    with_totals = with_group_totals(
        estimates, ["week_start"], F.sum("estimate").alias("week_estimate")
    )
    forecast = F.col("estimate") / F.greatest("week_estimate", F.lit(1.0))
    return with_totals.select(
        "week_start", "deck", "share", "next_share", forecast.alias("forecast")
    )


def _with_next_share(trend: DataFrame) -> DataFrame:
    next_week = F.lead("week_start").over(Window.orderBy("week_start"))
    weeks = trend.select("week_start").distinct().withColumn("next_week", next_week)
    next_row = F.lead(F.struct("week_start", "share")).over(
        Window.partitionBy("deck").orderBy("week_start")
    )
    next_share = F.when(
        next_row["week_start"] == F.col("next_week"), next_row["share"]
    ).when(F.col("next_week").isNotNull(), 0.0)
    return lookup_join(trend, weeks, ["week_start"]).withColumn(
        "next_share", next_share
    )

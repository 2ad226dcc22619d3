"""Card set release order and adoption over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.cards import set_rank
from deckmeta.functions.dates import month_start
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS


def rank_sets_by_release(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each set label in the catalog with its release rank and its counts of total and played printings."""
    played_urls = lines.select("card_url").distinct()
    printings = cards.dropna(subset="extension").join(
        played_urls, F.col("full_url") == F.col("card_url"), "left"
    )
    return printings.groupBy(
        "extension", set_rank(F.col("extension")).alias("extension_order")
    ).agg(
        F.count("*").alias("printings"), F.count("card_url").alias("played_printings")
    )


def collect_sets_per_entry(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Collect the distinct set labels of the printings each entry plays into ``extensions``."""
    set_labels = cards.dropna(subset="extension").select(
        F.col("full_url").alias("card_url"), "extension"
    )
    played_lines = lookup_join(
        lines.filter(F.col("card_count") > 0), set_labels, ["card_url"]
    )
    return played_lines.groupBy(*ENTRY_KEYS).agg(
        F.collect_set("extension").alias("extensions")
    )


def compute_set_adoption(dated_sets_per_entry: DataFrame) -> DataFrame:
    """Return the count and ``share`` of each month's decklists that include a printing from each set."""
    exploded = dated_sets_per_entry.select(
        month_start(F.col("played_at")).alias("month_start"),
        F.posexplode("extensions").alias("position", "extension"),
    )
    counts = exploded.groupBy("month_start", "extension").agg(
        F.count("*").alias("lists"), F.count_if(F.col("position") == 0).alias("opened")
    )
    monthly_total = F.sum("opened").over(Window.partitionBy("month_start"))
    return counts.select(
        "month_start",
        "extension",
        "lists",
        (F.col("lists") / monthly_total).alias("share"),
    )

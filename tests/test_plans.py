"""Check physical plans for performance problems that would not show up in run times on small tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deckmeta.extract import players
from deckmeta.extract.scrape import scrape_kind
from deckmeta.operators.relational import (
    lookup_join,
    build_range_filter,
    compute_running_offsets,
    with_rank,
)
from deckmeta.queries import discover_queries, extraction
from deckmeta.sources.batch_table import KeyedTable
from deckmeta.sources.tables import read_table
from tests.support import assert_same_rows, configured, get_final_plan, collect_rows


@pytest.fixture
def folder(tables_named):
    return tables_named("sf0.001").folder


@pytest.mark.parametrize(
    "name", ["weekly_archetype_trend", "card_usage_by_month", "decklist_audit"]
)
def test_raw_deck_lines_are_scanned_once_and_not_shuffled(spark, folder, name):
    plan = get_final_plan(discover_queries()[name](spark, folder))
    [scan] = [line for line in plan if "FileScan" in line and "deck_lines" in line]
    assert "card_name" not in scan
    assert not [
        line
        for line in plan
        if "Exchange hashpartitioning" in line and "card_url" in line
    ]
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", "".join(plan))


def test_url_filter_is_pushed_down_and_scraping_precedes_shuffle(spark, folder):
    plan = get_final_plan(
        players.validate_decklists(
            scrape_kind(read_table(spark, folder, "site_pages"), players.DECKLISTS)
        )
    )
    [scrape_idx] = [idx for idx, line in enumerate(plan) if "MapInArrow" in line]
    assert not [line for line in plan[scrape_idx:] if "Exchange" in line]
    assert "StringStartsWith(url,/tournament/)" in "".join(plan[scrape_idx:])


def test_pagination_parses_only_latest_list_pages(spark, folder, monkeypatch):
    parsed_urls = []

    def scrape_kind_spy(fetches_df, kind):
        parsed_urls.extend(collect_rows(scrape_kind(fetches_df, kind).select("url")))
        return scrape_kind(fetches_df, kind)

    monkeypatch.setattr(extraction, "scrape_kind", scrape_kind_spy)
    extraction.extract_pagination(spark, folder)
    assert 0 < len(parsed_urls) == len(set(parsed_urls))


def test_batch_id_range_filter_is_pushed_down(spark, output):
    table = KeyedTable(output, "outcomes", "match_id BIGINT", ["match_id"])
    table.upsert(spark.range(1000).toDF("match_id"), 0)
    batch_df = spark.createDataFrame([(3,), (5,), (900,)], "match_id BIGINT")
    filtered_df = table.read().filter(build_range_filter(batch_df, "match_id"))
    [scan] = [line for line in get_final_plan(filtered_df) if "FileScan" in line]
    assert "GreaterThanOrEqual(match_id,900)" in scan
    assert_same_rows(filtered_df, [(3,), (4,), (5,), (900,)])


def test_files_are_parsed_in_one_operator(spark, folder):
    plan = get_final_plan(discover_queries()["stage_decklists"](spark, folder))
    assert sum("from_json" in line for line in plan) == 1


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in "".join(
            get_final_plan(lookup_join(df, df.groupBy("key").count(), ["key"]))
        )
        assert "skew=true" not in "".join(
            get_final_plan(df.join(df.groupBy("key").count(), "key"))
        )


def test_running_offsets_and_ranks_match_window_functions(spark):
    df = spark.range(500).select(
        "id",
        (F.col("id") % 3).alias("group"),
        F.pmod(F.hash("id"), F.lit(9)).alias("size"),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df = compute_running_offsets(df, ["id"], F.col("size"))
    assert_same_rows(
        offsets_df,
        df.select(
            "id", "size", F.sum("size").over(Window.orderBy("id")) - F.col("size")
        ),
    )
    rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc("size")))
    assert_same_rows(
        with_rank(df, ["group"], ["size"], "rank"), df.withColumn("rank", rank)
    )

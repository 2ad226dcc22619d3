"""Tests for code paths specific to large inputs or clusters, exercised by lowering size limits."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deckmeta.analytics.circles import pair_cooccurring_classes
from deckmeta.operators import matchups
from deckmeta.plans import collection
from deckmeta.sources.scratch import RollingScratch, get_checkpoint_dir
from deckmeta.sources.tables import read_table
from tests.plain.pages import collect_documents
from tests.support import assert_same_rows, configured, collect_rows


@pytest.mark.parametrize("few_tournaments", [0, 1])
def test_collection_without_broadcast_joins(
    spark, odd_tables, output, monkeypatch, few_tournaments
):
    monkeypatch.setattr(collection, "_FEW_TOURNAMENTS", few_tournaments)
    parsed_urls = []
    original_scrape_kinds = collection.scrape_kinds

    def spy_scrape_kinds(fetches_df, *kinds):
        parsed_urls.extend(url for (url,) in collect_rows(fetches_df.select("url")))
        return original_scrape_kinds(fetches_df, *kinds)

    monkeypatch.setattr(collection, "scrape_kinds", spy_scrape_kinds)
    finished_df = spark.createDataFrame([("whole",)], "tournament_id STRING")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        documents_df = collection.collect_tournaments(
            read_table(spark, odd_tables.folder, "site_pages"), output, finished_df
        )
    assert_same_rows(
        documents_df, collect_documents(odd_tables.site, {"output/whole.json"})
    )
    assert ("borrowed",) in collect_rows(documents_df.select("id"))
    assert parsed_urls and not [
        url for url in parsed_urls if url.startswith("/tournament/whole/")
    ]


def test_block_join_limits_pairs_per_join_key(spark):
    seats_df = spark.range(200).select(
        F.lit(1).alias("match_id"),
        F.col("id").alias("class"),
        F.lit(1).alias("players"),
    )
    pairs = collect_rows(
        pair_cooccurring_classes(seats_df, block_size=20).select(
            "block_a", "block_b", "class_a", "class_b"
        )
    )
    assert len({pair[2:] for pair in pairs}) == len(pairs) == 200 * 200
    assert max(Counter(pair[:2] for pair in pairs).values()) < 40 * 40


def test_rolling_scratch_retains_only_latest_tables(spark):
    scratch = RollingScratch(keep=2)
    files = [
        scratch.write(spark.range(1, numPartitions=1)).inputFiles()[0] for _ in range(4)
    ]
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

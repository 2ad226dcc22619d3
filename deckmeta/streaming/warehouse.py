"""Streaming upserts of new and modified tournament files into the warehouse."""

from pyspark.sql import DataFrame

from deckmeta.plans.refresh import upsert_files
from deckmeta.plans.upkeep import merge_segments
from deckmeta.plans.warehouse import compact_warehouse
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import RollingScratch
from deckmeta.sources.staging_area import StagingArea
from deckmeta.streaming.runner import run_available_batches


def stream_files_to_warehouse(
    files_df: DataFrame, card_records_df: DataFrame, output: Folder
) -> None:
    """Publish each micro-batch of a file stream as one version of the staging area and warehouse.

    The latest version of each path wins, so a partially written file is loaded once it is complete. Replays after a
    crash are idempotent: a batch whose contents are already loaded publishes nothing. Catalog changes take effect
    with the next batch. The stream does not report deleted files; ``sync_warehouse`` removes their data and can be
    run between streaming runs.

    Small segments are merged after each batch. The staging area is rebucketed whenever it has grown to twice its
    bucket capacity, so task size does not grow with history and the amortized rewrite cost per row is constant.
    """
    scratch = RollingScratch()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_area = StagingArea(
            upsert_files(
                scratch.hand_over(batch_df, output.spark), card_records_df, output
            )
        )
        compact = (
            compact_warehouse if staging_area.has_outgrown_buckets else merge_segments
        )
        compact(output)

    run_available_batches(files_df, output, "warehouse", write_batch)

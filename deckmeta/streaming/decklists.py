"""Parse decklist pages from a stream of crawler fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.extract.players import DECKLISTS, validate_decklist_fetches
from deckmeta.extract.scrape import scrape_kind
from deckmeta.schemas import DECKLIST_SCHEMA, ENTRY_KEYS
from deckmeta.settings import DEFAULT_SITES, Sites
from deckmeta.sources.batch_table import KeyedTable
from deckmeta.sources.folder import Folder
from deckmeta.streaming.runner import run_available_batches

_SCHEMA = f"tournament_id STRING, player_id STRING, fetch_id BIGINT, status STRING, decklist {DECKLIST_SCHEMA}"


def page_decklists(output: Folder) -> KeyedTable:
    """Return the ``track_decklists`` sink: the latest decklist per entry, with a ``status`` of ok, empty or faulty."""
    return KeyedTable(output, "page_decklists", _SCHEMA, ENTRY_KEYS)


def track_decklists(
    fetches_df: DataFrame, output: Folder, sites: Sites = DEFAULT_SITES
) -> None:
    """Upsert the decklist from the latest fetch of each decklist page in the stream.

    The state store holds only parsed decklists. A late-arriving older fetch never overwrites a newer one.
    """
    is_faulty = F.col("reason").isNotNull()
    version = F.struct(
        "fetched_at",
        "fetch_id",
        F.when(is_faulty, "faulty")
        .when(F.size("decklist") == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        F.when(is_faulty, F.array()).otherwise(F.col("decklist")).alias("decklist"),
    )
    parsed_df = validate_decklist_fetches(scrape_kind(fetches_df, DECKLISTS), sites)
    latest_df = (
        parsed_df.groupBy(*ENTRY_KEYS)
        .agg(F.max(version).alias("newest"))
        .select(*ENTRY_KEYS, "newest.*")
        .drop("fetched_at")
    )
    run_available_batches(
        latest_df, output, "page_decklists", page_decklists(output).upsert, "update"
    )

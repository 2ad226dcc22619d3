"""Parse and validate the list pages of completed tournaments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.extract.fields import HREFS, attribute, every, first, record
from deckmeta.extract.scrape import PageKind
from deckmeta.functions import urls
from deckmeta.functions.arrays import after, first_where
from deckmeta.functions.text import to_integer
from deckmeta.operators.checked import first_failure_reason
from deckmeta.operators.fetches import get_latest_per_url
from deckmeta.operators.relational import prevent_filter_pushdown, first_per_key
from deckmeta.settings import DEFAULT_SITES, Sites

# Maps each tournament header field to its source attribute on the HTML row.
_HEADER_ATTRIBUTES = {
    "name": "data-name",
    "date": "data-date",
    "organizer": "data-organizer",
    "format": "data-format",
    "nb_players": "data-players",
}
_STANDINGS_LINK_PATTERN = "/tournament/[A-Za-z0-9_-]*/standings"

_ROW = record(
    hrefs=HREFS,
    **{field: attribute(name) for field, name in _HEADER_ATTRIBUTES.items()},
)
_PAGE_NUMBERS = record(current=attribute("data-current"), last=attribute("data-max"))

LISTINGS = PageKind(
    urls.is_list_url, first(".completed-tournaments", every("tr", _ROW))
)
PAGINATION = PageKind(urls.is_list_url, first("ul.pagination", _PAGE_NUMBERS))


def validate_listings(scraped_df: DataFrame) -> DataFrame:
    """Return one validation result per tournament in each list page fetch, and one per fetch with no list.

    Older fetches are included because tournaments move down the list and may be missed by the latest crawl.
    """
    has_no_list = F.col("page").isNull()
    rows_df = scraped_df.select(
        "fetch_id",
        "fetched_at",
        has_no_list.alias("has_no_list"),
        F.posexplode_outer(after(F.col("page"), 0)).alias("row_pos", "row"),
    ).filter(F.col("has_no_list") | F.col("row").isNotNull())
    link = first_where(
        F.col("row.hrefs"), lambda href: href.rlike(_STANDINGS_LINK_PATTERN)
    )
    header_cols = [F.col("row")[field].alias(field) for field in _HEADER_ATTRIBUTES]
    listings_df = rows_df.select(
        "fetch_id",
        "row_pos",
        "fetched_at",
        urls.extract_tournament_id(link).alias("tournament_id"),
        *header_cols,
        "has_no_list",
    )
    reason = first_failure_reason(
        no_tournament_table=F.col("has_no_list"),
        no_standings_link=F.col("tournament_id").isNull(),
        missing_attribute=F.exists(
            F.array(*_HEADER_ATTRIBUTES), lambda value: value.isNull()
        ),
    )
    return prevent_filter_pushdown(listings_df.select("*", reason).drop("has_no_list"))


def validate_pagination(
    scraped_df: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Validate pagination for the latest fetch of each list page.

    Each row has ``current_page``, ``max_page`` and ``next_url``, which is null on the last page.
    """
    current_page = F.col("current_page")
    max_page = F.col("max_page")
    pagination_df = get_latest_per_url(scraped_df).withColumns(
        {
            "current_page": to_integer(F.col("page.current")),
            "max_page": to_integer(F.col("page.last")),
        }
    )
    return pagination_df.select(
        "url",
        current_page,
        max_page,
        F.when(
            current_page < max_page,
            urls.list_url(sites.first_list_url, current_page + 1),
        ).alias("next_url"),
        first_failure_reason(
            no_pagination=F.col("page").isNull(),
            bad_page_number=current_page.isNull() | max_page.isNull(),
        ),
    )


def extract_collected_ids(files_df: DataFrame, prefix: str = "output/") -> DataFrame:
    """Extract ``tournament_id`` from each path of the form ``<prefix><id>.json``, ignoring file contents."""
    path = F.col("file_path")
    tournament_id = F.substr(
        path, F.lit(len(prefix) + 1), F.length(path) - len(f"{prefix}.json")
    )
    return files_df.filter(path.startswith(prefix) & path.endswith(".json")).select(
        tournament_id.alias("tournament_id")
    )


def find_new_tournaments(listings_df: DataFrame, collected_df: DataFrame) -> DataFrame:
    """Return listed tournaments not in ``collected_df``, with the header fields of their earliest listing."""
    first_listings_df = first_per_key(
        listings_df, ["tournament_id"], "fetched_at", "fetch_id", "row_pos"
    )
    return first_listings_df.join(collected_df, "tournament_id", "left_anti").select(
        "tournament_id", *_HEADER_ATTRIBUTES
    )

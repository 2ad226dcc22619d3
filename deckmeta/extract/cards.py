"""Extract data from the card site's set index, set pages and card pages (one per printing)."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.extract.fields import (
    HREFS,
    TEXT_NODES,
    POSITION,
    TEXT,
    attribute,
    every,
    first,
    record,
)
from deckmeta.extract.scrape import PageKind
from deckmeta.functions import cards, urls
from deckmeta.functions.arrays import any_of, first_where
from deckmeta.functions.text import one_line, null_to_empty, strip, strip_label
from deckmeta.operators.checked import accepted, first_failure_reason
from deckmeta.operators.fetches import FETCH_COLUMNS, get_latest_per_url
from deckmeta.operators.relational import first_per_key, lookup_join, union_all
from deckmeta.schemas import CARD_FIELDS
from deckmeta.settings import DEFAULT_SITES, Sites

IDENTITY_FIELDS = (
    "name",
    "card_type",
    "stage",
    "evolves_from",
    "element_type",
    "hp",
    "extension",
)
TEXT_FIELDS = (
    "attack",
    "attack_effect",
    "ability",
    "ability_effect",
    "weakness",
    "retreat",
    "illustrator",
    "flavor_text",
)

_SECTION = record(classes=attribute("class"), text=TEXT)
_INDEX_ROW = record(position=POSITION, cells=every("td", TEXT_NODES), hrefs=HREFS)

SET_INDEX = PageKind(
    urls.is_set_index_url,
    every("table.data-table.sets-table.striped", every("tr", _INDEX_ROW)),
)
SET_PAGES = PageKind(urls.is_set_url, HREFS)
CARD_PAGES = PageKind(
    urls.is_card_url,
    record(
        name=first("span.card-text-name", TEXT),
        title_line=first("p.card-text-title", TEXT),
        type_line=first("p.card-text-type", TEXT),
        ability=first("p.card-text-ability-info", TEXT),
        ability_effect=first("p.card-text-ability-effect", TEXT),
        attack=first("p.card-text-attack-info", TEXT),
        attack_effect=first("p.card-text-attack-effect", TEXT),
        weakness_retreat=first("p.card-text-wrr", TEXT_NODES),
        artist=every("div.card-text-artist", _SECTION),
        flavor=every("div.card-text-flavor", _SECTION),
        printing=first(
            "div.prints-current-details", record(label=first("span.text-lg", TEXT))
        ),
    ),
)


def extract_set_list(scraped: DataFrame) -> DataFrame:
    """Return at most one row containing the ``sets`` from the latest index page, in page order."""

    def parse_set_row(cells: Column) -> Column:
        title, release_date, card_total = (
            _cell_value(F.get(cells, index)) for index in range(3)
        )
        return F.struct(
            *cards.split_set_name(title),
            release_date.alias("release_date"),
            card_total.alias("card_total"),
        )

    return get_latest_per_url(scraped).select(
        "url", F.transform(_index_rows()["cells"], parse_set_row).alias("sets")
    )


def extract_listed_sets(scraped: DataFrame) -> DataFrame:
    """Return each ``set_code`` linked from the latest index page, with ``listed_cards`` from that set's first row."""
    index_rows = get_latest_per_url(scraped).select(
        F.posexplode(_index_rows()).alias("set_pos", "row")
    )
    set_url = first_where(F.col("row.hrefs"), urls.is_set_url)
    card_total = _cell_value(F.get("row.cells", 2))
    sets = index_rows.select(
        "set_pos",
        F.substring_index(set_url, "/", -1).alias("set_code"),
        F.regexp_extract(card_total, r"\A[0-9]+", 0)
        .try_cast("int")
        .alias("listed_cards"),
    )
    return first_per_key(sets.dropna(subset="set_code"), ["set_code"], "set_pos").drop(
        "set_pos"
    )


def set_card_links() -> Column:
    """Filter a scraped set page's links to those pointing to cards in that set."""
    return F.filter("page", lambda href: href.startswith(F.concat("url", F.lit("/"))))


def card_links(scraped: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Extract the links to each configured set's own cards from its latest page, including duplicates."""
    set_path = F.col("url")
    links = get_latest_per_url(scraped.filter(set_path.isin(sites.set_paths))).select(
        (F.array_position(F.lit(sites.set_paths), set_path) - 1)
        .cast("int")
        .alias("set_pos"),
        set_path.alias("set_path"),
        F.posexplode(set_card_links()).alias("link_pos", "card_url"),
    )
    return links.select("set_pos", "link_pos", "set_path", "card_url")


def validate_card_pages(scraped: DataFrame) -> DataFrame:
    """Parse and validate the latest page for each card URL. Card fields are strings, with ``""`` for missing values."""
    page = F.col("page")
    details = scraped.select(
        *FETCH_COLUMNS,
        one_line(page["name"]).alias("name"),
        *cards.parse_type_line(one_line(page["type_line"])),
        *cards.parse_title_line(one_line(page["title_line"])),
        cards.parse_attack(one_line(page["attack"])).alias("attack"),
        one_line(page["attack_effect"]).alias("attack_effect"),
        strip_label(one_line(page["ability"]), "Ability:").alias("ability"),
        one_line(page["ability_effect"]).alias("ability_effect"),
        *cards.parse_weakness_retreat(page["weakness_retreat"]),
        strip_label(
            _section_text(page["artist"], "card-text-artist"), "Illustrated by"
        ).alias("illustrator"),
        strip(_section_text(page["flavor"], "card-text-flavor")).alias("flavor_text"),
        strip(null_to_empty(page["printing"]["label"])).alias("extension"),
        first_failure_reason(
            no_set_label=page["printing"].isNotNull()
            & page["printing"]["label"].isNull()
        ),
    )
    return get_latest_per_url(details)


def validate_linked_cards(links: DataFrame, card_pages: DataFrame) -> DataFrame:
    """Left join links to their validated card pages, adding ``is_stored`` and marking missing pages as rejected."""
    pages = card_pages.withColumns(
        {"card_url": F.col("url"), "is_stored": F.lit(True)}
    ).drop(*FETCH_COLUMNS)
    linked_cards = lookup_join(links, pages, ["card_url"], "left").fillna(
        {"is_stored": False}
    )
    return linked_cards.withColumn(
        "reason",
        F.when(F.col("is_stored"), F.col("reason")).otherwise("card_page_absent"),
    )


def build_catalog_records(
    linked_cards: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Convert accepted links to card records, numbered from 0 by set position and then link position.

    The unpartitioned window is small: it covers only the configured sets' links, and each set page fit in one row.
    """
    position = (
        F.row_number().over(Window.orderBy("set_pos", "link_pos")).cast("long") - 1
    )
    records = linked_cards.withColumn(
        "full_url", F.concat(F.lit(sites.card_site), "card_url")
    )
    return records.select(position.alias("record_pos"), *CARD_FIELDS)


def count_cards_per_set(links: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Count links, distinct cards and cards without a stored page per configured set, plus an ``all`` total.

    ``links`` must have an ``is_stored`` column. Sets without links get zero counts.
    """
    printings = links.groupBy("set_path", "card_url", "is_stored").count()
    configured_sets = links.sparkSession.range(1).select(
        F.explode(F.lit(sites.set_paths)).alias("set_path")
    )
    counts = (
        printings.unionByName(configured_sets, allowMissingColumns=True)
        .rollup("set_path")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("cards"),
            F.count("card_url").alias("distinct_cards"),
            F.count_if(~F.col("is_stored")).alias("missing_pages"),
        )
    )
    return counts.fillna({"set_path": "all"})


def in_collected_sets(url: Column, sites: Sites = DEFAULT_SITES) -> Column:
    """Check whether a URL is a configured set's path or one of its subpaths."""
    return url.isin(sites.set_paths) | any_of(
        url.startswith(f"{path}/") for path in sites.set_paths
    )


def compute_page_states(
    fetches: DataFrame,
    sets: DataFrame,
    links: DataFrame,
    card_pages: DataFrame,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return every crawl URL with its ``state``, fetch statistics and ``needs_fetch`` flag.

    ``sets``, ``links`` and ``card_pages`` come from ``extract_set_list``, ``card_links`` and ``validate_card_pages``.
    A page is ``unusable`` if no data can be extracted from it, such as an error page. Only ``stored`` card pages
    are never refetched, since the index and set pages can gain links.
    """
    seed_urls = [
        ("index", urls.SET_INDEX_URL),
        *(("set", path) for path in sites.set_paths),
    ]
    crawl_urls = fetches.sparkSession.range(1).select(
        F.stack(F.lit(len(seed_urls)), *map(F.lit, chain(*seed_urls)))
    )
    crawl_urls = (
        crawl_urls.toDF("kind", "url")
        .union(links.select(F.lit("card"), "card_url"))
        .distinct()
    )
    pages_with_data = (
        sets.filter(F.size("sets") > 0),
        links.withColumnRenamed("set_path", "url"),
        accepted(card_pages).filter(F.col("name") != ""),
    )
    usable_urls = union_all(
        pages.select("url", F.lit(True).alias("usable")) for pages in pages_with_data
    ).distinct()
    fetch_stats = fetches.groupBy("url").agg(
        F.bool_or(F.col("html").isNotNull()).alias("fetched"),
        F.count_if(F.col("html").isNull()).alias("failed_fetches"),
        F.max("fetched_at").alias("last_attempt"),
    )
    state = (
        F.when(F.col("usable"), "stored")
        .when(F.col("fetched"), "unusable")
        .otherwise("missing")
    )
    needs_fetch = (F.col("kind") != "card") | (state != "stored")
    joined = (
        crawl_urls.join(fetch_stats, "url", "left")
        .join(usable_urls, "url", "left")
        .fillna({"failed_fetches": 0})
    )
    return joined.select(
        "url",
        "kind",
        state.alias("state"),
        "failed_fetches",
        "last_attempt",
        needs_fetch.alias("needs_fetch"),
    )


def _index_rows() -> Column:
    """Return the rows of a scraped index page that have at least three cells."""
    # Deduplicate because a row in a nested table is matched once per enclosing table.
    return F.filter(
        F.array_distinct(F.flatten("page")), lambda row: F.size(row["cells"]) >= 3
    )


def _cell_value(text_nodes: Column) -> Column:
    return F.array_join(F.transform(text_nodes, strip), "")


def _section_text(sections: Column, class_name: str) -> Column:
    """Return the text of the first section whose classes are exactly ``card-text-section`` then ``class_name``."""
    class_pattern = rf"\A\s*card-text-section\s+{class_name}\s*\z"
    return null_to_empty(
        first_where(sections, lambda section: section["classes"].rlike(class_pattern))[
            "text"
        ]
    )

"""Test the data quality reports on scraped pages and tournament files."""

from collections import Counter

from pyspark.sql import functions as F

from deckmeta.plans import monitoring
from deckmeta.queries import collection, quality
from deckmeta.sources.tables import read_table
from tests import oddities
from tests.plain import files, pages
from tests.support import InputTables, assert_same_rows, collect_rows


def test_page_error_counts(spark, tables):
    site = tables.site
    valid_list_urls = {row[0] for row in pages.pagination(site)}
    parsed = {
        "list": [
            url in valid_list_urls or None
            for url, _ in site.matching(r"/tournaments/completed\?.{0,}")
        ],
        "standings": [
            pages.standings(page)
            for *_, page in site.matching(r"/tournament/*/standings\?players")
        ],
        "decklist": [
            pages.decklist(page)
            for *_, page in site.matching("/tournament/*/player/*/decklist")
        ],
        "navigation": [
            pages.round_urls(site, event)
            for _, event, _ in site.matching("/tournament/*/pairings")
        ],
        "pairings": [pages.matches(page) for *_, page in site.pairings()],
        "card": [
            pages.parse_card_identity(page)
            for *_, page in tables.card_site.matching("/cards/*/*")
        ],
    }
    actual = Counter()
    for kind, reason, _, count, _ in collect_rows(
        quality.page_faults(spark, tables.folder)
    ):
        if kind in parsed:
            actual[kind, reason is None] += count
    assert actual == Counter(
        (kind, result is not None)
        for kind, results in parsed.items()
        for result in results
    )


def test_page_error_report_detects_renamed_css_classes(spark, odd_tables):
    def build_report(classes):
        renamed_html = F.regexp_replace(
            "html", rf"(?<![/\w-])({'|'.join(classes)})(?![\w-])", "new-$1"
        )
        dfs = (
            read_table(spark, odd_tables.folder, name)
            for name in ("site_pages", "catalog_pages")
        )
        return set(
            collect_rows(
                monitoring.summarize_page_errors(
                    *(df.withColumn("html", renamed_html) for df in dfs)
                )
            )
        )

    cases = [
        {
            "completed-tournaments": "listing",
            "decklist": "decklist",
            "live-bracket": "pairings",
            "sets-table": "index",
        },
        {
            "pagination": "list",
            "mini-nav": "navigation",
            "pairings": "pairings",
            "prints-current-details": "card",
        },
        {
            "striped": "standings",
            "heading": "decklist",
            "bracket-match": "pairings",
            "card-text-wrr": "card",
        },
    ]
    baseline = build_report(["unused"])
    for kind_by_class in cases:
        assert {row[0] for row in build_report(kind_by_class) ^ baseline} >= set(
            kind_by_class.values()
        )


def test_card_crawl_frontier(spark, tables):
    site = tables.card_site
    fetches = tables.records("catalog_pages")
    links = pages.card_links(site)
    parsed = {("/cards", "index"): pages.build_set_index(site)}
    parsed |= {
        (path, "set"): [link for link in links if link[2] == path]
        for path in pages.SET_PATHS
    }
    names = {
        url: (pages.parse_card_identity(page) or {}).get("name")
        for url, *_, page in site.matching("/cards/*/*")
    }
    parsed |= {(url, "card"): names.get(url) for *_, url in links}
    expected = []
    for (url, kind), result in parsed.items():
        state = "stored" if result else "unusable" if url in site.current else "missing"
        attempts = [fetch for fetch in fetches if fetch["url"] == url]
        stats = sum(row["html"] is None for row in attempts), max(
            (row["fetched_at"] for row in attempts), default=None
        )
        expected.append((url, kind, state, *stats, (kind, state) != ("card", "stored")))
    assert_same_rows(collection.card_crawl_frontier(spark, tables.folder), expected)


def test_catalog_coverage(spark, tmp_path):
    row = "<tr><td><a href='/cards/A9/1'></a><a href='{}'>Set</a></td><td>then</td><td>{}</td></tr>".format
    rows = (
        row("/cards/A1", " 12 <i>cards</i>")
        + row("/cards/A1", "99")
        + row("/cards/B1", "soon")
        + row("/shop", "5")
    )
    index = oddities.to_fetch_rows(
        [("/cards", f"<table class='data-table sets-table striped'>{rows}</table>")]
    )
    decks = {
        "a": ["A1/1", "A1/7", "A1/7", "A1/8"],
        "b": ["A1/7", "a1/1", "A1/7/x", "A1"],
        "c": ["A1/2"],
    }
    lines = [
        ("t", key, None, None, f"{oddities.CARD_BASE_URL}/{path}", 0)
        for key in decks
        for path in decks[key]
    ]
    catalog = oddities.to_card_records(
        [*oddities.CARDS[:2], oddities.card(0, "Elsewhere", full_url="/cards/C1/1")]
    )
    tables = InputTables.write(
        tmp_path, catalog_pages=index, card_records=catalog, deck_lines=lines
    )
    assert_same_rows(
        quality.catalog_coverage(spark, tables.folder),
        [
            ("A1", True, 12, 2, 2, 2),
            ("B1", True, None, 0, 0, 0),
            ("a1", False, None, 0, 1, 1),
        ],
    )


def test_catalog_drift(spark, tables):
    cards_by_url = {
        card["full_url"]: card for card in tables.sql("stage_cards").to_pylist()
    }
    expected = []
    for url, _, _, page in tables.card_site.matching("/cards/*/*"):
        card, identity = cards_by_url.get(
            f"https://cards.example{url}"
        ), pages.parse_card_identity(page)
        if card and identity and identity["name"]:
            old = {
                field: "" if value is None else str(value)
                for field, value in card.items()
            }
            new = identity | pages.parse_card_texts(page)
            expected += [
                (card["full_url"], field, old[field], new[field])
                for field in new
                if old[field] != new[field]
            ]
    assert_same_rows(quality.catalog_drift(spark, tables.folder), expected)


def test_file_revisions(spark, tables):
    first_doc_by_id = {
        doc["id"]: doc for doc in files.deduplicate_documents(tables.documents)
    }
    expected = []
    for doc in tables.documents:
        first = first_doc_by_id[doc["id"]]
        changed = [
            any(doc[key] != first[key] for key in keys)
            for keys in (files.HEADER_FIELDS, ["players"], ["matches"])
        ]
        if doc is not first:
            expected.append((doc["file_path"], doc["id"], first["file_path"], *changed))
    assert_same_rows(quality.file_revisions(spark, tables.folder), expected)

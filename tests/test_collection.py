"""Test the jobs that read stored pages against the plain Python reference implementation."""

from collections import Counter

from deckmeta.operators.fetches import get_current_pages
from deckmeta.queries import collection, quality
from deckmeta.sources import page_cache
from deckmeta.sources.tables import read_table
from tests.plain import files, pages
from tests.support import assert_same_rows


def test_collect_from_page_cache_looks_up_pages_by_cache_key(spark, tables):
    cache = pages.CachedPageStore(tables.records("site_pages"))
    expected = []
    uncached_documents = {
        document["id"]: document
        for document in pages.collect_documents(tables.site, tables.file_paths)
    }
    for document in pages.collect_documents(cache, tables.file_paths):
        tournament_id = document["id"]
        required_urls = {
            url for _, url in pages.get_players_with_decklist(cache, tournament_id)
        } | set(pages.round_urls(cache, tournament_id))
        shared_keys = sorted(
            key
            for key, url_count in Counter(map(pages.cache_key, required_urls)).items()
            if url_count > 1
        )
        assert shared_keys or document == uncached_documents[tournament_id]
        expected.append(document | {"shared_keys": shared_keys})
    assert_same_rows(collection.collect_from_page_cache(spark, tables.folder), expected)


def test_cache_keys_that_are_invalid_file_names_round_trip(spark, odd_tables, tmp_path):
    page_cache.write_page_cache(
        get_current_pages(read_table(spark, odd_tables.folder, "site_pages")),
        str(tmp_path),
    )
    keys_df = page_cache.read_page_cache(spark, str(tmp_path)).select("cache_key")
    assert_same_rows(keys_df, zip(set(map(pages.cache_key, odd_tables.site.current))))


def test_strict_publish_reports_validation_result_per_job(spark, tables):
    def build_expected_row(job, errors, valid_row_count):
        return job, not errors, len(errors), min(errors, default=None), valid_row_count

    def is_skipped(tournament_id):
        players = pages.standings(
            tables.site.current.get(f"/tournament/{tournament_id}/standings?players")
        )
        return players is not None and not pages.get_players_with_decklist(
            tables.site, tournament_id
        )

    collected_ids = {
        document["id"]
        for document in pages.collect_documents(tables.site, tables.file_paths)
    }
    candidate_ids = {
        tournament_id
        for tournament_id, *_ in pages.get_new_headers(tables.site, tables.file_paths)
        if not is_skipped(tournament_id)
    }
    card_urls = [
        record[1].removeprefix("https://cards.example")
        for record in pages.card_records(tables.card_site)
    ]
    invalid_inputs = [
        path for path, _, body in tables.rows("tournament_files") if files.fault(body)
    ] + [
        f"record {card['record_pos']}"
        for card in tables.records("card_records")
        if card["full_url"] is None
        or (card["hp"] and files.parse_integer(card["hp"]) is None)
    ]
    staged_row_count = sum(
        map(len, files.flatten_documents(tables.documents).values())
    ) + len(tables.sql("stage_cards"))
    broken_links = {url for *_, url in pages.card_links(tables.card_site)} - set(
        card_urls
    )
    expected = [
        build_expected_row(
            "collect_tournaments", candidate_ids - collected_ids, len(collected_ids)
        ),
        build_expected_row("collect_card_catalog", broken_links, len(card_urls)),
        build_expected_row("load_staging_tables", invalid_inputs, staged_row_count),
    ]
    assert_same_rows(collection.strict_publish(spark, tables.folder), expected)


def test_trace_tournaments_reports_pipeline_state(spark, tables, output, monkeypatch):
    listed_ids = {row[3] for row in pages.listings(tables.site)}
    collectable_ids = {
        document["id"]
        for document in pages.collect_documents(tables.site, tables.file_paths)
    }
    rejected_paths = tables.file_paths - {
        document["file_path"] for document in tables.documents
    }
    counts = [
        Counter(document["id"] for document in tables.documents),
        Counter(
            path[7:-5]
            for path in rejected_paths
            if path.startswith("output/") and path.endswith(".json")
        ),
        *(
            Counter(row["tournament_id"] for row in tables.records(name))
            for name in ("tournaments", "deck_lines", "tournament_matches")
        ),
    ]

    def get_expected_state(key):
        standings = pages.standings(
            tables.site.current.get(f"/tournament/{key}/standings?players")
        )
        state_conditions = {
            "loaded": counts[2][key],
            "to_load": counts[0][key],
            "recollect": f"output/{key}.json" in tables.file_paths,
            "to_collect": key in collectable_ids,
            "no_decklists": key in listed_ids
            and standings is not None
            and not any(row[4] for row in standings),
            "held_back": key in listed_ids,
        }
        return next(filter(state_conditions.get, state_conditions), "headless")

    expected = [
        (
            key,
            key in listed_ids,
            *(counter[key] for counter in counts),
            get_expected_state(key),
        )
        for key in listed_ids.union(*counts)
    ]
    monkeypatch.setattr(quality, "new_folder", lambda *_: output)
    assert_same_rows(quality.trace_tournaments(spark, tables.folder), expected)
    open_tournaments_df = spark.read.parquet(
        output.location("reports/open_tournaments")
    )
    assert_same_rows(
        open_tournaments_df,
        [(row[0], row[-1]) for row in expected if row[-1] != "loaded"],
    )
    assert output.names("") == ["reports"]

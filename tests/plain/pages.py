"""Reference implementation of stored page parsing. Single-page parsers return None for an invalid page."""

import re

from tests.plain.dom import parse
from tests.plain.files import HEADER_FIELDS, parse_integer

SET_PATHS = [
    f"/cards/{code}" for code in ("A3a", "A3", "A2b", "A2a", "A2", "A1a", "A1", "P-A")
]


class PageStore:
    """Parsed pages from the latest successful fetch of each URL."""

    def __init__(self, fetches):
        successful = [fetch for fetch in fetches if fetch["html"] is not None]
        self.fetches = sorted(
            successful, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
        self.current = {
            url: parse(html)
            for url, html in {f["url"]: f["html"] for f in self.fetches}.items()
        }

    def matching(self, url_pattern):
        """Return the URL, the segments captured by each ``*``, and the page for every matching current page."""
        pattern = re.compile(url_pattern.replace("*", "([^/?]+)"), re.DOTALL)
        return [
            (url, *url_match.groups(), page)
            for url, page in self.current.items()
            if (url_match := pattern.fullmatch(url))
        ]

    def pairings(self):
        return self.matching(r"/tournament/*/pairings(?:\?.{0,})?")


def _rows_if_complete(rows):
    return (
        None
        if any(None in (row.values() if isinstance(row, dict) else row) for row in rows)
        else rows
    )


def get_data_rows(page, class_name):
    table = page.first(None, class_name)
    return table.all("tr")[1:] if table else []


def listings(store):
    records = []
    for fetch in store.fetches:
        if fetch["url"].startswith("/tournaments/completed?"):
            for position, row in enumerate(
                get_data_rows(parse(fetch["html"]), "completed-tournaments")
            ):
                links = [
                    href
                    for href in row.hrefs
                    if re.search(r"/tournament/[\w-]*/standings", href, re.ASCII)
                ]
                values = [
                    row.attrs.get(f"data-{key}")
                    for key in ("name", "date", "organizer", "format", "players")
                ]
                if links and None not in values:
                    records.append(
                        (
                            fetch["fetch_id"],
                            position,
                            fetch["fetched_at"],
                            links[0].split("/")[2],
                            *values,
                        )
                    )
    return records


def get_new_headers(store, file_paths):
    first_listings = {row[3]: row[3:] for row in reversed(listings(store))}
    return [
        header
        for tournament_id, header in first_listings.items()
        if f"output/{tournament_id}.json" not in file_paths
    ]


def pagination(store):
    records = []
    for url, page in store.matching(r"/tournaments/completed\?.{0,}"):
        if nav := page.first("ul", "pagination"):
            current = parse_integer(nav.attrs.get("data-current"))
            last = parse_integer(nav.attrs.get("data-max"))
            if None not in (current, last):
                next_url = (
                    f"/tournaments/completed?time=all&page={current + 1}"
                    if current < last
                    else None
                )
                records.append((url, current, last, next_url))
    return records


def standings(page):
    def escape_reserved_name(name):
        return "_nul_" if name.lower() == "nul" else name

    if not (page and page.first(None, "striped")):
        return None
    players = []
    for row in get_data_rows(page, "striped"):
        links = [
            href
            for href in row.hrefs
            if re.search(r"/tournament/[\w-]*/player/", href, re.ASCII)
        ]
        if not links or "data-name" not in row.attrs:
            return None
        has_decklist = any(
            re.search(r"/tournament/[\w-]*/player/\w*/decklist", href, re.ASCII)
            for href in links
        )
        details = (
            row.attrs.get("data-placing", "-1"),
            row.attrs.get("data-country"),
            has_decklist,
        )
        players.append(
            (
                escape_reserved_name(links[0].split("/")[4]),
                escape_reserved_name(row.attrs["data-name"]),
                *details,
            )
        )
    return players


def decklist(page):
    def parse_deck_line(link):
        heading = link.parent.parent.first("div", "heading")
        card_type = heading.text.partition(" ")[0] if heading else None
        return {
            "type": card_type,
            "url": link.attrs["href"],
            "name": link.text[2:],
            "count": parse_integer(link.text[:1]),
        }

    if not page:
        return None
    container = page.first("div", "decklist")
    links = [
        link
        for link in (container.all("a") if container else [])
        if "cards.example/cards/" in link.attrs.get("href", "")
    ]
    return _rows_if_complete([parse_deck_line(link) for link in links])


def round_urls(store, tournament_id):
    landing_url = f"/tournament/{tournament_id}/pairings"
    if landing_url not in store.current:
        return None
    nav = store.current[landing_url].first(None, "mini-nav")
    hrefs = [link.attrs.get("href") for link in nav.all("a")] if nav else [landing_url]
    return [*hrefs[:-1], landing_url] if hrefs and None not in hrefs[:-1] else None


def layout(page):
    container = page.first("div", "pairings")
    is_swiss = container and any(
        "data-tournament" in table.attrs for table in container.all("table")
    )
    return (
        "bracket"
        if page.first("div", "live-bracket")
        else "swiss" if is_swiss else "unknown"
    )


def matches(page):
    def parse_result(player_element, score_element, score_attribute):
        score = score_element and parse_integer(
            score_element.attrs.get(score_attribute)
        )
        return {"player_id": player_element.attrs.get("data-id"), "score": score}

    if not page or layout(page) == "unknown":
        return None
    if layout(page) == "bracket":
        match_divs = page.first("div", "live-bracket").all("div", "bracket-match")
        match_players = [
            div.all("div", "live-bracket-player")
            for div in match_divs
            if not div.first("a", "bye")
        ]
        results = [
            [
                parse_result(player, player.first("div", "score"), "data-score")
                for player in players
            ]
            for players in match_players
        ]
    else:
        completed_rows = [
            row for row in page.all("tr") if row.attrs.get("data-completed") == "1"
        ]
        cells = [
            (row.first("td", "p1"), row.first("td", "p2")) for row in completed_rows
        ]
        results = [
            [parse_result(cell, cell, "data-count") for cell in pair]
            for pair in cells
            if all(pair)
        ]
    return None if None in map(_rows_if_complete, results) else results


def get_matches(store, tournament_id):
    """Return the round position, layout and results for each match in a tournament."""
    pages = [
        store.current.get(url) for url in round_urls(store, tournament_id) or [None]
    ]
    if None in map(matches, pages):
        return None
    return [
        (position, layout(page), results)
        for position, page in enumerate(pages)
        for results in matches(page)
    ]


def get_players_with_decklist(store, tournament_id):
    rows = (
        standings(store.current.get(f"/tournament/{tournament_id}/standings?players"))
        or []
    )
    return [
        (row[:4], f"/tournament/{tournament_id}/player/{row[0]}/decklist")
        for row in rows
        if row[4]
    ]


def collect_documents(store, file_paths):
    documents = []
    for header in get_new_headers(store, file_paths):
        players = [
            {
                **dict(zip(("id", "name", "placing", "country"), player)),
                "decklist": decklist(store.current.get(url)),
            }
            for player, url in get_players_with_decklist(store, header[0])
        ]
        match_rows = get_matches(store, header[0])
        if (
            players
            and match_rows is not None
            and all(player["decklist"] is not None for player in players)
        ):
            nested_matches = [
                {"match_results": results} for _, _, results in match_rows
            ]
            documents.append(
                {
                    **dict(zip(HEADER_FIELDS, header)),
                    "players": players,
                    "matches": nested_matches,
                }
            )
    return documents


def frontier(store, file_paths):
    targets = {("list", "/tournaments/completed?time=all")} | {
        ("list", row[3]) for row in pagination(store) if row[3]
    }
    targets |= {
        ("standings", f"/tournament/{row[3]}/standings?players")
        for row in listings(store)
    }
    for tournament_id, *_ in get_new_headers(store, file_paths):
        if players := get_players_with_decklist(store, tournament_id):
            targets |= {("decklist", url) for _, url in players}
            targets |= {
                ("pairings", url) for url in round_urls(store, tournament_id) or []
            }
            targets.add(("pairings", f"/tournament/{tournament_id}/pairings"))
    return [
        (
            page_type,
            url,
            url in store.current,
            page_type == "list" or url not in store.current,
        )
        for page_type, url in targets
    ]


def card_links(store):
    return [
        (set_position, position, path, href)
        for set_position, path in enumerate(SET_PATHS)
        if path in store.current
        for position, href in enumerate(
            href for href in store.current[path].hrefs if href.startswith(f"{path}/")
        )
    ]


def _extract_text(page, tag, class_name):
    element = page.first(tag, f"card-text-{class_name}")
    return re.sub("[\r\n]", " ", element.text.strip()) if element else ""


def parse_card_identity(page):
    details = page.first("div", "prints-current-details")
    if details and not details.first("span", "text-lg"):
        return None
    card_type, _, type_details = _extract_text(page, "p", "type").partition(" - ")
    title = [*_extract_text(page, "p", "title").split(" - "), "", ""]
    fields = {
        "name": _extract_text(page, "span", "name"),
        "card_type": card_type,
        "stage": [*re.findall("Basic|Stage 1|Stage 2", type_details), ""][0],
        "evolves_from": [*re.split(r"Evolves from\s", type_details, maxsplit=1), ""][1],
        "element_type": title[1],
        "hp": title[2].replace("HP", ""),
        "extension": details.first("span", "text-lg").text if details else "",
    }
    return {name: value.strip() for name, value in fields.items()}


def parse_card_texts(page):
    def get_section_text(name):
        classes = f"card-text-section card-text-{name}"
        return next(
            (div.text for div in page.all("div") if div.attrs.get("class") == classes),
            "",
        )

    container = page.first("p", "card-text-wrr")
    fragments = ["Weakness:", "Retreat:", *(container.pieces if container else [])]
    fields = {
        "attack": ["", *_extract_text(page, "p", "attack-info").split(maxsplit=1)][-1],
        "attack_effect": _extract_text(page, "p", "attack-effect"),
        "ability": _extract_text(page, "p", "ability-info").replace("Ability:", ""),
        "ability_effect": _extract_text(page, "p", "ability-effect"),
        "weakness": [text for text in fragments if "Weakness:" in text][-1].replace(
            "Weakness:", ""
        ),
        "retreat": [
            text for text in fragments if "Retreat:" in text and "Weakness:" not in text
        ][-1].replace("Retreat:", ""),
        "illustrator": get_section_text("artist").replace("Illustrated by", ""),
        "flavor_text": get_section_text("flavor"),
    }
    return {name: value.strip() for name, value in fields.items()}


def card_records(store):
    pages = {
        url: page
        for url, _, _, page in store.matching("/cards/*/*")
        if parse_card_identity(page)
    }
    linked_urls = [url for *_, url in card_links(store) if url in pages]
    records = []
    for position, url in enumerate(linked_urls):
        *identity, extension = parse_card_identity(pages[url]).values()
        texts = parse_card_texts(pages[url]).values()
        records.append(
            (position, f"https://cards.example{url}", *identity, *texts, extension)
        )
    return records


def build_set_index(store):
    page = store.current.get("/cards") or parse("")
    set_rows = [
        row
        for table in page.all("table", "data-table", "sets-table", "striped")
        for row in table.all("tr")
    ]
    records = []
    for row in page.all("tr"):
        cells = [
            "".join(text.strip() for text in cell.pieces) for cell in row.all("td")
        ]
        if row in set_rows and len(cells) >= 3:
            prefix, letter, suffix = cells[0].rpartition("A")
            name, code = (
                (prefix.strip(), letter + suffix.strip()) if letter else (suffix, "")
            )
            records.append((len(records), name, code, cells[1], cells[2]))
    return records


def cache_key(url):
    sanitized_url = "".join(
        character for character in url if character == "/" or character.isalnum()
    )
    return f"cache{sanitized_url}.html".replace("/nul/", "/_nul_/")


class CachedPageStore(PageStore):
    """Page store that mimics the crawler's cache: pages are looked up by cache key, regardless of source URL."""

    class ByKey(dict):
        def __contains__(self, url):
            return super().__contains__(cache_key(url))

        def __getitem__(self, url):
            return url and super().get(cache_key(url))

        get = __getitem__

    def __init__(self, fetches):
        super().__init__(fetches)
        position_by_url = {
            fetch["url"]: index for index, fetch in enumerate(self.fetches)
        }
        latest_first = sorted(position_by_url, key=position_by_url.get, reverse=True)
        self.current = self.ByKey(
            {cache_key(url): self.current[url] for url in latest_first}
        )

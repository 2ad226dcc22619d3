"""Small input tables covering edge cases. All names, pages and malformed files are synthetic."""

import json
import random
from datetime import datetime, timedelta

from deckmeta.schemas import CARD_FIELDS

START_TIME = datetime(2024, 11, 1, 2, 30)
CARD_BASE_URL = "https://cards.example/cards"
# EMOJI sorts before WIDE in UTF-16 order, but after it in code point order.
WIDE, EMOJI = "Ａ", "\U0001f3c6"


def card(number, name, card_type="Pokrél", **overrides):
    defaults = dict.fromkeys(CARD_FIELDS, "")
    return {
        **defaults,
        "full_url": f"{CARD_BASE_URL}/A1/{number}",
        "name": name,
        "card_type": card_type,
        **overrides,
    }


def to_card_records(cards):
    return [(position, *fields.values()) for position, fields in enumerate(cards)]


CARDS = [
    card(1, "Sprout", hp="60", extension="First (A1)"),
    card(
        2,
        "Oak",
        evolves_from="Sprout",
        hp="120",
        element_type="Leaf",
        weakness="Fire",
        extension="First (A1)",
    ),
    card(
        3,
        "Oak",
        evolves_from="Sprout",
        hp=" +130 ",
        element_type="Leaf",
        extension="Third (A3)",
    ),
    card(4, "Ember", hp="0", element_type="Fire", weakness="Fire", extension="Promo"),
    card(5, "Coach", "Support", extension="Both (A3) (A1a)"),
    card(6, "Coach", "Support", extension="Second (A2)"),
    card(7, None, hp=None, element_type=None, extension=None),
    card(8, "", extension=""),
    card(9, f"{EMOJI}, the Bold", hp="120", extension="Also (A3)"),
    card(10, WIDE, hp="120", weakness=None),
    card(11, "Mouse", "pokrél"),
    card(12, "Yin", evolves_from="Yang"),
    card(13, "Yang", evolves_from="Yin"),
    card(14, "Tail", evolves_from="Yin"),
    card(15, "Self", None, evolves_from="Self"),
    card(16, "Orphan", evolves_from="Nobody"),
    card(4, "Impostor", evolves_from="Ember"),
    card(17, "Broken", hp="60+", evolves_from="Oak"),
    card(17, "Repaired", hp="60"),
    card(18, "Giant", hp="2147483648"),
    card(0, "Lost", full_url=None),
    card("2 ", "Padded"),
    *(card(100 + i, f"Link {i}", evolves_from=f"Link {i - 1}") for i in range(23)),
]


def generate_flat_tables():
    """Generate seeded random tables with low-cardinality values to exercise every kind of collision."""
    rng = random.Random(5)
    players = [
        "ann",
        "Ann",
        "ann ",
        "bo",
        "",
        "_nul_",
        WIDE,
        EMOJI,
        *(f"p{number}" for number in range(8)),
    ]
    urls = [*(f"{CARD_BASE_URL}/A1/{number}" for number in range(1, 20)), None]
    card_names = [
        "Coach",
        "Oak",
        "",
        None,
        "Oak (A1a-5)",
        "Oak (Pale) (A2-1)",
        ") (A",
        "(A1",
        "X (P-A-1)",
    ]
    tournaments = []
    entrants = []
    deck_lines = []
    matches = []
    results = []
    for tournament_index in range(24):
        tournament_id = f"t{tournament_index}"
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            date = START_TIME + timedelta(
                days=rng.choice([0, 2, 3, 4, 9, 10, 24, 59, 60, 61, 129])
            )
            organizer = rng.choice([None, "", "Den", "den"])
            tournaments.append(
                (tournament_id, "", date, organizer, None, rng.choice([0, 8, 16, 40]))
            )
        for player in rng.choices(players, k=12):
            placing = rng.choice(
                ["1", " 1", "+2", "8", "9", "0", "-1", "1.0", "first", "99999999999"]
            )
            entrants.append(
                (
                    tournament_id,
                    player,
                    player,
                    placing,
                    rng.choice([None, "", "FR", "JP"]),
                )
            )
            core_card_indices = rng.choice(
                [[0, 1, 4, 10], [0, 2, 4, 5, 10], [3, 4, 11], [3, 5, 11], [6], []]
            )
            for url in [
                *(urls[index] for index in core_card_indices),
                *rng.choices(urls, k=rng.choice([0, 0, 1, 2])),
            ]:
                name = rng.choice(card_names)
                count = rng.choice([2] * 10 + [1, 1, 0, -1, 2**31 - 1])
                deck_lines.append(
                    (
                        tournament_id,
                        player,
                        rng.choice(["Pokrél", "Support", "pok", None]),
                        name,
                        url,
                        count,
                    )
                )
        for match_id in range(100 * tournament_index, 100 * tournament_index + 50):
            if rng.random() < 0.95:
                matches.append((match_id, tournament_id))
            for seat in range(rng.choice([0, 1, 2, 2, 2, 2, 2, 2, 3, 4])):
                results.append(
                    (
                        match_id,
                        seat,
                        rng.choice([*players, "nul"]),
                        rng.choice([0, 1, 2, 2, -1, None]),
                    )
                )

    long_deck_urls = [f"{CARD_BASE_URL}/A1/{100 + i}" for i in range(23)]
    for player, excluded_indices in {
        "long1": [],
        "long2": [0],
        "long3": [1],
        "long4": [2, 3, 4, 5],
    }.items():
        deck_lines += [
            ("t0", player, None, None, url, 1)
            for i, url in enumerate(long_deck_urls)
            if i not in excluded_indices
        ]
    for match_id, guest_numbers in {-1: range(70), -2: range(60, 130)}.items():
        matches.append((match_id, "t1"))
        participants = [
            *players[: -4 * match_id],
            *(f"guest{number}" for number in guest_numbers),
            "ann",
        ]
        results += [
            (match_id, seat, player, seat % 3)
            for seat, player in enumerate(participants)
        ]
    results += [
        (5000 + i, seat, f"chain{(i + seat) * 7 % 41}", 1)
        for i in range(40)
        for seat in (0, 1)
    ]
    results.append((6000, 0, "hermit", 2))
    results += [
        (match_id, 7, player, 1)
        for match_id, player in enumerate([" BO\xa0", "ANN", "Nul", "ａ"] * 40)
    ]
    return {
        "tournaments": tournaments,
        "entrants": entrants,
        "deck_lines": deck_lines + rng.sample(deck_lines, 40),
        "tournament_matches": matches,
        "match_results": rng.sample(results, len(results)) + rng.sample(results, 40),
        "match_loads": [
            (
                match_id,
                rng.choice([7, 3, 5]),
                START_TIME + timedelta(seconds=rng.randrange(12)),
            )
            for match_id in range(-2, 2000)
            if rng.random() < 0.9
        ],
    }


def make_document(tournament_id, decks=(), matches=(), **overrides):
    """Build a tournament document from (player, card numbers) pairs and per-match lists of (player, score) pairs."""

    def make_deck_line(card_number):
        return {
            "type": "Pokrél",
            "url": f"{CARD_BASE_URL}/A1/{card_number}",
            "name": CARDS[card_number - 1]["name"],
            "count": 2,
        }

    players = [
        {
            "id": player_id,
            "name": player_id,
            "placing": -1,
            "decklist": list(map(make_deck_line, card_numbers)),
        }
        for player_id, card_numbers in decks
    ]
    return {
        "id": tournament_id,
        "name": f" Café {EMOJI} Cup",
        "date": "2024-03-10T02:30:00.000Z",
        "organizer": "Café",
        "format": "",
        "nb_players": "4",
        "players": players,
        "matches": [
            {
                "match_results": [
                    {"player_id": player_id, "score": score}
                    for player_id, score in results
                ]
            }
            for results in matches
        ],
        **overrides,
    }


def tournament_files():
    decks = [
        ("a", [1, 2, 5, 5]),
        ("b", [3]),
        ("c", [2, 4]),
        ("d", [1]),
        ("e", []),
        ("b", [9]),
        ("n", [7]),
    ]
    matches = [
        [("a", 2), ("c", 0)],
        [],
        [("a", 0), ("a", 2), ("b", " 1")],
        [("x", 2), ("b", -1)],
    ]
    matches.append([("n", 2), ("c", 2), ("d", 0)])
    valid_document = make_document("cup", decks, matches)
    text = json.dumps(valid_document, indent=2)
    variants = [
        {"id": "cup", "matches": None},
        {"id": "t2"},
        {"id": 7, "name": 12, "nb_players": 3, "extra": {"id": "other"}},
        {"id": "", "nb_players": " +007\n", "players": []},
        {"id": EMOJI, "date": "2024-10-31T23:00:00.000Z"},
        {"id": WIDE, "organizer": None, "date": "2024-10-25T02:30:00.000Z"},
        make_document(
            "crowd",
            decks,
            [
                [
                    (player, seat % 2)
                    for seat, player in enumerate([*"abcn", *map(str, range(70))])
                ]
            ],
        ),
        {"id": None, "date": "soon"},
        {"name": None, "players": 5},
        *(
            {"date": date}
            for date in (None, "2023-02-29T10:00:00.000Z", "2024-3-9T18:00:00.000Z")
        ),
        *(
            {"date": f"2024-03-09T{time}"}
            for time in ("24:00:00.000Z", "18:00:60.000Z", "18:00:00.001Z")
        ),
        {"date": "2024-03-09T18:00:00.000Z\n"},
        *(
            {"nb_players": count}
            for count in (
                None,
                "",
                "4.0",
                4.0,
                "\N{ARABIC-INDIC DIGIT FOUR}",
                True,
                2**31,
            )
        ),
        *(
            {"players": players}
            for players in (
                None,
                "",
                {},
                [None],
                [5],
                [[]],
                [{"id": "a"}],
                [{"decklist": []}],
            )
        ),
        *(
            {"players": [{"id": "a", "decklist": decklist}]}
            for decklist in ({}, "[]", [{}], [{"count": "two"}], [3])
        ),
        {"players": [{"id": "a", "decklist": [{}]}], "matches": 1},
        *(
            {"matches": malformed_matches}
            for malformed_matches in ("", {}, [None], [{}])
        ),
        *(
            {"matches": [{"match_results": results}]}
            for results in ({}, [{"score": 1}])
        ),
        {"matches": [{"match_results": [{"player_id": "a", "score": 1.5}]}]},
    ]
    payloads = [
        *(text, f"\r\n{text}\r\n"),
        *(
            json.dumps(valid_document | variant, ensure_ascii=False)
            for variant in variants
        ),
        *(
            "",
            " ",
            "null",
            "5",
            "timed out",
            text[:-1],
            text[:300],
            f"[{text}]",
            "\N{BYTE ORDER MARK}" + text,
        ),
        *(text + suffix for suffix in ("}", "]", " x", text, f",{text}")),
        *(text.replace('"', "'"), text.replace('"4"', "NaN"), text[:-1] + ",}"),
        *(
            text + suffix
            for suffix in (
                '],"x":[1',
                '],"closed":true} junk',
                '], "matches": [',
                '],"items":[{},{}',
            )
        ),
        *(
            text.replace('"cup"', number)
            for number in ("1.50", "12e3", "-0", "01.5", "1.", "1.5.2")
        ),
        text.replace('"cup"', r'"a\": 1.50 \\", "format": 2.10, "x": [1E+2]').replace(
            '"format": ""', '"y": 1'
        ),
        text.replace('"cup"', '"keyed", "x": 1.5, 2.5: 1'),
        *(
            json.dumps(valid_document | {"id": "cut", "name": name})
            for name in ("Cup \ud83c", "\udfc6? \\ud83c \ud83c" + EMOJI)
        ),
    ]
    files = [
        (f"output/{99 - i}.json", START_TIME - timedelta(hours=i % 7), payload)
        for i, payload in enumerate(payloads)
    ]
    return [*files, ("output/done.json", START_TIME, "")]


def page(body):
    decoy = "<div class='decklist live-bracket striped mini-nav ad'><a href='/decoy'>decoy</a></div>"
    return f'<!DOCTYPE html><html><script>var x = "{decoy}";</script><!-- {decoy} --><body>\r\n{body}</body></html>'


def make_list_page(
    tournament_ids, current_page="1", last_page="2", name="Cup &amp; Co"
):
    data_attrs = 'data-date="2024-03-09T18:00:00.000Z" data-organizer data-format="" data-players=4'
    cells = [
        f'<td><a href="/tournament/{tournament_id}/standings">x</a></td>'
        for tournament_id in tournament_ids
    ]
    rows = "".join(f'<TR data-name="{name}" {data_attrs}>{cell}</tr>' for cell in cells)
    invalid_rows = f'<tr data-name="x" {data_attrs}></tr><tr><td><a href="/tournament/bare/standings">x</a></td></tr>'
    table = f'<table class="striped completed-tournaments"><tr><th>Event</th></tr>{invalid_rows}{rows}</table>'
    return page(
        f'{table}<ul class=pagination data-current="{current_page}" data-max="{last_page}"></ul>'
    )


def make_standings_page(tournament_id, players):
    def render_row(player):
        player_url = f"/tournament/{tournament_id}/player/{player.strip('-')}"
        decklist_link = (
            ""
            if player.endswith("-")
            else f"<a href='{player_url}/decklist'><img src=x></a>"
        )
        return f"<tr data-name=old DATA-NAME='{player}'><td><a name=x></a><a href='{player_url}'>p</a>{decklist_link}</td></tr>"

    return page(
        f"<p class='striped-info'></p><table class='x striped'><tr></tr>{''.join(map(render_row, players))}</table>"
    )


def make_decklist_page(
    *link_texts, heading="<div class=heading>Pokr&eacute;l (4)</div>"
):
    links = "".join(
        f"<p><a href='{CARD_BASE_URL}/A1/{len(text)}'>{text}</a></p>"
        for text in link_texts
    )
    return page(
        f"<div class=decklist><div>{heading}{links}</div><a href='/shop'>Buy</a></div>"
    )


def make_swiss_page(*pairings, navigation=""):
    cells_template = "<td class=p2 data-id='{}' data-count='{}'></td><td class='x p1' data-id='{}' data-count=1></td>"
    skipped_rows = "<tr data-completed=1><td class=p1></td></tr>"
    skipped_rows += "<tr data-completed=0><td class=p1></td><td class=p2></td></tr>"
    rows = "".join(
        f"<tr data-completed=1>{cells_template.format(*pairing)}</tr>"
        for pairing in pairings
    )
    return page(
        f"{navigation}<div class=pairings><table data-tournament>{skipped_rows}{rows}</table></div>"
    )


def make_bracket_page(*matches):
    player_template = "<div class=live-bracket-player data-id='{}'><div class=score data-score='{}'></div></div>"
    matches_html = "".join(
        f"<div class=bracket-match>{''.join(player_template.format(*result) for result in results)}</div>"
        for results in matches
    )
    bye_html = "<div class=bracket-match><div class=live-bracket-player></div><a class=bye></a></div>"
    return page(
        f"<div class=live-bracket>{bye_html}{matches_html}</div>"
    ) + make_swiss_page(("x", 0, "y"))


def navigation(*hrefs):
    return (
        "<nav class=mini-nav>"
        + "".join(f"<a href='{href}'>r</a>" for href in hrefs)
        + "<a>last</a></nav>"
    )


def to_fetch_rows(pages):
    """Build fetch rows whose timestamps increase every three pages. IDs are not in timestamp order."""
    return [
        (1000 - 10 * (i // 3) + i % 3, url, START_TIME + timedelta(hours=i // 3), html)
        for i, (url, html) in enumerate(pages)
    ]


def site_pages():
    first_round_url = "/tournament/whole/pairings?round=1"
    top_cut_url = "/tournament/whole/pairings?round=2"
    landing_pages = {
        "whole": make_swiss_page(
            ("a_b", 2, "nul"),
            navigation=navigation(first_round_url, top_cut_url, first_round_url),
        ),
        "single": make_swiss_page(),
        "done": make_swiss_page(("ab", 2, "a_b")),
        "borrowed": make_swiss_page(navigation=navigation(top_cut_url)),
        "gap": make_swiss_page(
            navigation=navigation("/tournament/gap/pairings?round=1")
        ),
        "bad-score": make_swiss_page(("ab", "?", "a_b")),
        "bad-seat": make_bracket_page([("ab", "")]),
        "no-links": make_swiss_page(navigation="<div class=mini-nav></div>"),
        "no-href": make_swiss_page(
            navigation="<div class=mini-nav><a>1</a><a>2</a></div>"
        ),
        "error": page("<div class=pairings><table></table></div>"),
        "no-landing": None,
    }
    other_tournament_ids = [
        "hidden",
        "no-list",
        "bad-list",
        "bad-standings",
        "no-table",
        "no-standings",
    ]
    pages = [
        (
            "/tournaments/completed?time=all",
            make_list_page(["whole", "whole"], name="First listing"),
        ),
        (
            "/tournaments/completed?time=all",
            make_list_page([*landing_pages, *other_tournament_ids]),
        ),
        ("/tournaments/completed?time=all", None),
        ("/tournaments/completed?time=all&page=3", make_list_page([], " 3 ", "3")),
        ("/tournaments/completed?page=4", make_list_page([], "4", "5")),
        ("/tournaments/completed?page=4", make_list_page([], "four")),
        ("/tournaments/completed?", ""),
        ("/tournaments/completed", make_list_page(["unlisted"])),
        ("/", "Café\r\nhome\r"),
        ("/é/nul/nul/x", EMOJI),
        ("/go?to=a/b", "one slash"),
        ("/go?to=a//b", "two slashes"),
        ("/search?q=" + "é" * 200, "a long name"),
        ("no-slash", "beside the cache folder"),
    ]
    for tournament_id, landing_page in (
        landing_pages | dict.fromkeys(other_tournament_ids[:-1], make_swiss_page())
    ).items():
        pages += [
            (f"/tournament/{tournament_id}/pairings", landing_page),
            (
                f"/tournament/{tournament_id}/standings?players",
                make_standings_page(tournament_id, ["a_b", "ab", "NUL", "shy-", "ab"]),
            ),
            (
                f"/tournament/{tournament_id}/player/a_b/decklist",
                make_decklist_page("2 X", "10 X", "1"),
            ),
            (
                f"/tournament/{tournament_id}/player/ab/decklist",
                make_decklist_page("2 Old copy"),
            ),
            (
                f"/tournament/{tournament_id}/player/ab/decklist",
                make_decklist_page("2 X"),
            ),
            (f"/tournament/{tournament_id}/player/_nul_/decklist", page("Not found")),
        ]
    pages += [
        (first_round_url, make_swiss_page(("ab", 2, "a_b"), ("ab", " -1", "shy"))),
        (
            top_cut_url,
            make_bracket_page([], [("ab", 2)], [("ab", 2), ("a_b", 0), ("ab", 1)]),
        ),
        (
            "/tournament/hidden/standings?players",
            make_standings_page("hidden", ["shy-"]),
        ),
        (
            "/tournament/no-list/standings?players",
            make_standings_page("no-list", ["ab", "absent"]),
        ),
        ("/tournament/bad-list/player/ab/decklist", make_decklist_page(" 2 X")),
        (
            "/tournament/bad-list/player/a_b/decklist",
            make_decklist_page("2 X", heading=""),
        ),
        (
            "/tournament/bad-standings/standings?players",
            page("<p class=striped><tr></tr><tr data-name=x></tr></p>"),
        ),
        ("/tournament/no-table/standings?players", page("Gone")),
    ]
    return to_fetch_rows(pages)


def make_card_page(
    title,
    type_line,
    extra_html="<div class=prints-current-details><span class=text-lg> New\n(A3a) </span></div>",
):
    name, _, details = title.partition("|")
    heading = f"<p class=card-text-title><span class=card-text-name>{name}&nbsp;</span>{details}</p>"
    return page(f"{heading}<p class=card-text-type>{type_line}</p>{extra_html}")


def catalog_pages():
    card_text_html = """<p class=card-text-attack-info> GG&nbsp;\r\n Root  Slam 60</p><p class=card-text-attack-info>Second</p>
        <p class=card-text-ability-info>Ability: Shade Ability:</p><p class=card-text-ability-effect>One\r\ntwo</p>
        <p class=card-text-wrr>Weakness: Old<br>Retreat: 2<!-- x -->Weakness: Fire Retreat: 9<br/></p>
        <div class="card-text-artist card-text-section">Wrong order</div>
        <div class="card-text-section card-text-artist">Illustrated by <a>Kim</a></div>
        <div class="card-text-section card-text-flavor"> Tall\nand <b>old"""
    hrefs = [
        "/cards/A1/900",
        "/cards/A1/2",
        "/cards/A1a/1",
        "/cards/A1/900",
        f"{CARD_BASE_URL}/A1/3",
    ]
    hrefs += [f"/cards/A1/{number}" for number in range(901, 906)]
    row_template = "<tr><td><a> {} <span>{}</span></a></td><td> 01.02.2024 </td><td>9 <small>cards</small></td></tr>"
    table_template = (
        "<table class='striped sets-table data-table'><tr><td>All</td></tr>{}</table>"
    )
    nested_table = table_template.format(row_template.format("Next", "B1") * 2)
    sets_table = table_template.format(
        row_template.format("A First", "A1")
        + row_template.format("Promo", "P-A")
        + nested_table
    )
    return to_fetch_rows(
        [
            (
                "/cards",
                page(
                    f"<table class='data-table striped'>{row_template.format('No', 'A0')}</table>{sets_table}"
                ),
            ),
            (
                "/cards/A1",
                page("".join(f"<a href='{href}'></a><a></a>" for href in hrefs)),
            ),
            ("/cards/A3", page("<a href='/cards/A3/1'></a>")),
            ("/cards/B1", page("<a href='/cards/B1/1'></a>")),
            (
                "/cards/A1/900",
                make_card_page(
                    "Elder| - Leaf - 150 HP",
                    "Pokrél - Stage 2 - Evolves from\n <a>Oak</a>",
                ),
            ),
            (
                "/cards/A1/2",
                make_card_page("Reworked| - Leaf", "Pokrél - Basic", card_text_html),
            ),
            (
                "/cards/A1/901",
                make_card_page(
                    "Half - Moon| - Leaf - 70 HP", "Pokrél - Evolves from Basic - One"
                ),
            ),
            (
                "/cards/A1/902",
                make_card_page(
                    "Faulty", "Support", "<div class=prints-current-details></div>"
                ),
            ),
            ("/cards/A1/903", page("Not found")),
            ("/cards/A1/904", None),
            (
                "/cards/A3/1",
                make_card_page(
                    "Lone", "Support", "<p class=card-text-attack-info> Tackle </p>"
                ),
            ),
            ("/cards/B1/1", make_card_page("Future| - Leaf - ?? HP", "Pokrél")),
        ]
    )


def make_web_pages():
    bodies = [
        page(
            "<DIV class='big ad'>  One\r\n<b>two &amp; <style>p{}</style>three<p>four </div><div class=ad>no</div>"
        ),
        page("<div class=Ad>no</div><span><div class='&#97;d'>cut</span> short"),
        "<a href='/x?a=1&amp;b=>2'>one<a HREF=/y/>two</a></a>",
        "<a href='/é'>no</a><a href='/z'/>no<a>no</a><div class=ad>",
        "1 < 2 </p>",
        "",
        None,
    ]
    return [(page_id, None, body) for page_id, body in enumerate(bodies * 2)]


def make_all_tables():
    return {
        **generate_flat_tables(),
        "card_records": to_card_records(CARDS),
        "tournament_files": tournament_files(),
        "site_pages": site_pages(),
        "catalog_pages": catalog_pages(),
        "pages": make_web_pages(),
    }

"""Test column expressions on hand-picked inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deckmeta.functions import cards, dates, text, urls
from tests.support import collect_rows

CASES = {
    text.strip: {" \xa0a  b\r\n\N{IDEOGRAPHIC SPACE}": "a  b", " \t": "", None: None},
    text.one_line: {"\n a\r\nb ": "a  b", None: ""},
    text.ascii_only: {" Café \U0001f3c6": " Caf "},
    text.to_integer: {
        "\xa0+007\n": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "1_0": None,
        "": None,
    },
    dates.parse_event_time: {
        "2024-03-10T02:30:00.000Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-30T00:00:00.000Z": None,
        "0000-01-01T00:00:00.000Z": None,
        "2024-03-10T02:30:00Z": None,
    },
    dates.week_start: {
        "2024-03-10 23:59:59": date(2024, 3, 4),
        "2024-03-11 00:00:00": date(2024, 3, 11),
    },
    urls.escape_reserved_name: {"NuL": "_nul_", "null": "null", "nul\n": "nul\n"},
    urls.page_cache_key: {
        "/t/a_b/nul/é?page=2": "cache/t/ab/_nul_/épage2.html",
        "/../x": "cache//x.html",
    },
    urls.is_pairings_url: {
        "/tournament/t/pairings?": True,
        "/tournament/t/pairings/": False,
        "/tournament//pairings": False,
    },
    cards.parse_type_line: {
        "X - Stage 2 - Evolves from  A - B ": ("X", "Stage 2", "A - B"),
        "Basic": ("Basic", "", ""),
    },
    cards.parse_title_line: {"Oak - Leaf - 120 HP": ("Leaf", "120"), "Coach": ("", "")},
    cards.parse_attack: {"GG Root Slam 60": "Root Slam 60", "Tackle": "Tackle"},
    cards.split_set_name: {
        "An Age A 1a": ("An Age", "A1a"),
        "PromoP-A": ("PromoP-", "A"),
        "NextB1": ("NextB1", ""),
    },
    cards.set_code_from_name: {
        "Oak (A1a-5)": "A1a",
        "Oak (Pale) (A2-1)": "Pale",
        "Oak (A1": "",
        ":) Oak (A1-1)": "",
        "Ember (P-A-4)": "P-A",
        "Ghost (B1-9)": "No extension",
        None: "No extension",
    },
    cards.set_rank: {
        "First (A1)": 2,
        "Last (A3a)": 8,
        "(A3) (A1a)": 3,
        "Promo": 1,
        "": 1,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    expr = function(F.col("value"))
    input_df = spark.range(1).select(
        F.explode(F.lit(list(CASES[function]))).alias("value")
    )
    actual_df = input_df.select(
        "value", F.struct(*expr) if isinstance(expr, list) else expr
    )
    assert dict(collect_rows(actual_df)) == CASES[function]

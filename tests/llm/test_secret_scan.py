"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.queries import report_secrets
from deckmeta.llm.secret_scan import scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, table

FILES_SCHEMA = "doc_id long, text string, team string, project string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows, **thresholds):
    return (
        scan_secrets(table(spark, rows, FILES_SCHEMA), "team", "project", **thresholds)
        .orderBy("doc_id")
        .collect()
    )


def test_spans_match_python_reference(spark):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "🙂",
        "é",
        "0f1e2d3c",
        "AKIA",
        "Q7ZX2M4",
        "/",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments + ["0f1e2d3c", "secret="], k=300))
        for seed in range(40)
    ]
    texts += [
        "token=token= abcdefghijkl",
        "token=abcdefghijk",
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
    ]
    texts += ["a" * 15, "a" * 16, "f" * 200_000, "0123456789abcdef " * 5000]
    results = scan(
        spark,
        [
            (*row, None, None)
            for row in [
                *enumerate(texts),
                (0, texts[0]),
                (0, texts[1]),
                *EDGE_CASE_ROWS,
            ]
        ],
    )
    assert {secret.kind for row in results for secret in row.secrets} >= set(PATTERNS)
    for row in results:
        assert [
            (secret.kind, secret.start, secret.end)
            for secret in row.secrets
            if secret.kind in PATTERNS
        ] == reference_spans(row.text)


def test_detects_long_url_credentials(spark):
    url = f"https://{'u' * 500}:{'k3Jd.82hQ' * 100}@host.example"
    [row] = scan(spark, [(1, url, "team", "project")])
    assert ("url_password", 5, url.index("@") + 1) in [
        (secret.kind, secret.start, secret.end) for secret in row.secrets
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    shared_token = "token=k3Jd82hQp0zLw"
    single_owner_token = "token=Zr7Tq1mVx94Bn"
    forked_token = "token=Hs5Wc6yNe28Ud"
    rows = [(i, shared_token, f"team {i}", "site") for i in range(3)]
    rows += [
        (10 + i, single_owner_token, "team 0", f"project {i}") for i in range(5)
    ] * 2
    rows += [(20 + i, forked_token, f"team {i % 2}", f"project {i}") for i in range(4)]
    rows += [
        (30, "password=your_password_123", "team 0", None),
        (31, single_owner_token, "team 0", None),
    ]
    secret_by_doc_id = {
        row.doc_id: row.secrets[0] for row in scan(spark, rows, max_repositories=3)
    }
    summary = [
        (secret.verdict, secret.n_owners, secret.n_repositories)
        for secret in map(secret_by_doc_id.get, (0, 10, 20, 30))
    ]
    assert summary == [
        ("example", 3, 3),
        ("live", 1, 6),
        ("example", 2, 4),
        ("doubtful", 1, 1),
    ]


def test_loose_patterns_are_reported_only_when_live(spark):
    rows = [(i, "see Qw8Rt2Yu7Io3Pl6Kj9Hg4Zx1Vn", f"team {i}", "") for i in range(3)]
    rows += [
        (3, "see Mn5Bv8Cx2Zl7Kj4Hg9Fd3Sq6Wt", None, None),
        (4, "db://admin:Tz81kQw7Lp@host", None, None),
    ]
    rows += [(5, "a_very_long_name_of_a_plain_function", None, None)]
    spans = [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in scan(spark, rows)
    ]
    assert spans == [[], [], [], [("opaque", 4, 30)], [("url_password", 2, 22)], []]


def test_query_hashes_spans_in_jvm(spark, corpus):
    report_df = report_secrets(spark, corpus)
    assert not re.search(
        "Python|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = report_df.join(
        read_corpus_table(spark, corpus, "documents"), "doc_id"
    ).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))

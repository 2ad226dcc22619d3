import re
from collections import Counter

import numpy as np

from deckmeta.llm.decision_list import Condition, DecisionList, learn_decision_list
from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.quality_rules import evaluate_quality, learn_quality_rules
from deckmeta.llm.queries import report_document_quality
from deckmeta.llm.text_statistics import COUNT_COLUMNS
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_counts_match_python_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r\n<#>",
        generate_text(1, 30_000),
    ]
    for row in evaluate_quality(
        table(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), DecisionList()
    ).collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)


def test_values_at_threshold_pass(spark):
    repeated_text = f"{make_numbered_words(0, 15)} {make_numbered_words(0, 15)}"
    texts = [
        make_numbered_words(0, 49),
        make_numbered_words(0, 50),
        f"{repeated_text} {make_numbered_words(15, 45)}",
        f"{repeated_text} {make_numbered_words(15, 44)}",
        None,
    ]
    results = (
        evaluate_quality(table(spark, list(enumerate(texts))), DecisionList())
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [False, True, True, False, False]
    assert all(row.kept != row.base_failed for row in results)


def test_reports_first_matching_rule(spark):
    high_digit_share = Condition("digit_share", True, 0.5)
    high_word_count = Condition("n_words", True, 60)
    rules = DecisionList(((high_digit_share, high_word_count), (high_digit_share,)))
    docs_df = table(
        spark,
        [
            (1, make_numbered_words(100, 170)),
            (2, make_numbered_words(100, 160)),
            (3, generate_text(1, 70)),
        ],
    )
    results = evaluate_quality(docs_df, rules).orderBy("doc_id").collect()
    assert [row.rule for row in results] == [
        "digit_share > 0.5 and n_words > 60",
        "digit_share > 0.5",
        None,
    ]
    assert [row.kept for row in results] == [False, False, True]


def test_sequential_covering_recovers_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    train_features, test_features = rng.random((2, 4000, 4))

    def get_true_labels(features):
        return (features[:, 0] > 0.85) | (
            (features[:, 1] <= 0.3) & (features[:, 2] > 0.6)
        )

    rules = learn_decision_list(
        "abcd",
        train_features,
        get_true_labels(train_features) ^ (rng.random(4000) < 0.05),
    )
    predictions = (
        table(spark, test_features.tolist(), list("abcd"))
        .select(rules.first_rule().isNotNull())
        .collect()
    )
    assert np.mean(np.ravel(predictions) == get_true_labels(test_features)) > 0.98
    assert len(rules.rules) <= 5


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    assert (
        learn_decision_list("abc", rng.random((3000, 3)), rng.random(3000) < 0.1)
        == DecisionList()
    )


def test_unusable_labels_produce_no_rules(spark):
    docs_df = table(
        spark,
        [(doc_id, generate_text(doc_id, 80)) for doc_id in range(6)] + EDGE_CASE_ROWS,
    )
    for labels in ([], [(0, None), (None, 0), (1, 1), (1, 1), (77, 0), (9001, 0)]):
        assert (
            learn_quality_rules(docs_df, table(spark, labels, LABELS_SCHEMA))
            == DecisionList()
        )


def test_uses_minimum_label_per_document(spark):
    """The texts with dollar signs are synthetic and deliberately corrupted."""
    docs_df = table(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 80).replace(" ", "$ " if doc_id % 2 else " "),
            )
            for doc_id in range(24)
        ],
    )
    min_labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(24)]
    conflicting_labels = [(doc_id, 1) for doc_id in range(24)] * 2 + min_labels
    expected_rules, actual_rules = (
        learn_quality_rules(docs_df, table(spark, labels, LABELS_SCHEMA))
        for labels in (min_labels, conflicting_labels)
    )
    assert expected_rules == actual_rules != DecisionList()


def test_rules_generalize_to_held_out_documents(spark, data_folder):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_folder / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_labelled_rows=180
    )
    held_out_df = (
        evaluate_quality(docs_df.filter("doc_id % 2 = 1"), rules)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert confusion_matrix[0, False] > 0
    assert (
        confusion_matrix[0, False] + confusion_matrix[1, True]
        >= 0.96 * confusion_matrix.total()
    )


def test_query_runs_in_jvm_without_shuffle(spark, corpus):
    report_df = report_document_quality(spark, corpus)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    texts = dict(
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    assert {row.doc_id: tuple(row[1:6]) for row in report_df.collect()} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.language_id import (
    GAIN_SCALE,
    identify_languages,
    train_language_model,
)
from deckmeta.llm.queries import report_language_predictions
from tests.llm.corpora import table

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages. ``zuzuzu`` belongs to the first, but its n-grams suggest the second."""
    rows = [("kala kalo mila zuzuzu both", "aa"), ("zuzu zuro ruzu zuzur both", "bb")]
    return train_language_model(
        table(
            spark, [*rows, ("qqq", None), (None, "cc"), ("123", "dd")], EXAMPLES_SCHEMA
        )
    )


def predict(spark, model, *texts):
    predictions_df = identify_languages(
        table(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def extract_ngrams(word, order):
    return (
        [f" {word} "[start : start + order] for start in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_predictions(examples, texts):
    """Yield the language and score of each text using a pure-Python version of the n-gram backoff model."""
    counts = defaultdict(Counter)
    totals = defaultdict(Counter)
    for text, lang in examples:
        for word, frequency in Counter(
            regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
        ).items():
            for order in range(6):
                for feature in extract_ngrams(word, order):
                    counts[order, feature][lang] += frequency
                    totals[order][lang] += frequency

    for text in texts:
        words, mean_gains = regex.findall(
            r"\p{L}[\p{L}\p{M}]*", text.lower()
        ), dict.fromkeys(sorted(totals[0]), 0)
        for word in words:
            features_by_order = (
                [(order, ngram) for ngram in extract_ngrams(word, order)]
                for order in (0, 5, 4, 3, 2, 1)
            )
            known_features = next(
                filter(
                    None,
                    (
                        [key for key in keys if key in counts]
                        for keys in features_by_order
                    ),
                )
            )
            for order, feature in known_features:
                for lang, count in counts[order, feature].items():
                    gain = math.log(
                        count / totals[order][lang] * 10 * max(totals[order].values())
                    )
                    mean_gains[lang] += gain / len(known_features) / len(words)
        best_lang = max(mean_gains, key=mean_gains.get)
        yield (
            (
                best_lang,
                1
                / sum(
                    math.exp(mean - mean_gains[best_lang])
                    for mean in mean_gains.values()
                ),
            )
            if words
            else ("und", 0)
        )


def test_known_words_take_precedence_over_character_ngrams(spark, model):
    texts = ["ZUZUZU!", "ruzuro", "kalamila", "qqmqq", "kala" * 10_000]
    assert [language for language, _ in predict(spark, model, *texts)] == [
        "aa",
        "bb",
        "aa",
        "aa",
        "aa",
    ]


def test_gains_are_log_frequencies(model):
    gains = {
        (row.order, row.feature): dict(row.gains) for row in model.features.collect()
    }
    assert gains[0, "kala"] == {0: round(math.log(10) * GAIN_SCALE)}
    assert gains[1, "z"] == {
        0: round(math.log(30) * GAIN_SCALE),
        1: round(math.log(6 / 31 * 320) * GAIN_SCALE),
    }


def test_ties_and_texts_without_letters(spark, model):
    assert predict(spark, model, "both", None, "", "12 + ½ 🙂") == [
        ("aa", 0.5),
        *[("und", 0.0)] * 3,
    ]


def test_empty_model_predicts_undetermined(spark):
    assert predict(
        spark, train_language_model(table(spark, [], EXAMPLES_SCHEMA)), "words"
    ) == [("und", 0.0)]


@pytest.mark.parametrize("max_copied_gains", [0, 5000])
def test_predictions_match_reference_for_any_broadcast_limit(
    spark, corpus, max_copied_gains
):
    docs_df = read_corpus_table(spark, corpus, "documents")
    examples_df = docs_df.filter("doc_id % 3 = 0").select("text", "lang")
    texts_df = docs_df.select("doc_id", "text").union(
        table(spark, [(-1, "жук 𝒳𝒴 qxq"), (-2, "é" * 70 + "x")])
    )
    actual = identify_languages(
        texts_df, train_language_model(examples_df), max_copied_gains
    ).collect()
    for row, (language, score) in zip(
        actual,
        reference_predictions(examples_df.collect(), [row.text for row in actual]),
    ):
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-5))


def test_retains_full_vocabulary_for_many_languages(spark):
    """The synthetic words are hashes, so only whole-word features can identify their language."""
    word_expr = "translate(left(md5(string(id)), 10), '0123456789', 'ghijklmnop')"
    words_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"{word_expr} AS text", "string(id % 40) AS lang"
    )
    filler_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('z ', 1000) AS text", "'0' AS lang"
    )
    predictions_df = identify_languages(
        words_df, train_language_model(words_df.union(filler_df)), max_copied_gains=100
    )
    assert predictions_df.filter("lang_pred = lang").count() == 40_000


def test_held_out_accuracy(spark, corpus):
    rows = (
        report_language_predictions(spark, corpus)
        .join(read_corpus_table(spark, corpus, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.95 * len(is_correct)

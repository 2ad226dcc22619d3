"""Word-based language identification, backing off to successively shorter character n-grams for unseen words.

This is the back-off scheme of HeLI (Jauhiainen et al. 2016). A *feature* is a word (order 0) or an n-gram of a
space-padded word (order n). Its *gain* in a language is its log frequency there, relative to the baseline for a language
without the feature. Gains are stored as integer millionths, so that their sums don't depend on summation order.

The model is a table of all observed features and is applied with joins. The most common words make up most of any text
and would be hot keys in those joins, so they are scored map-side from a size-limited lookup table instead.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.batches import apply_per_chunk, concat_ranges
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    select_and_cast,
    settle,
    with_struct_fields,
    with_non_inlined_columns,
)
from deckmeta.llm.words import or_empty
from deckmeta.operators.relational import lookup_join, union_all

UNDETERMINED = "und"
GAIN_SCALE = 10**6

# A letter followed by any number of letters and combining marks.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_WORD_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, and a feature table with one row per ``order`` and ``feature``.

    Each row has the feature's ``count`` across all languages and its ``gains``: structs of a ``language`` index and a
    ``gain``. ``n_words`` is the total word count of the training examples.
    """

    languages: tuple[str, ...]
    features: DataFrame
    max_order: int
    n_words: int


def train_language_model(examples: DataFrame, max_order: int = 5) -> LanguageModel:
    """Train on all words and n-grams in ``examples`` (``text`` and ``lang``), with no minimum frequency.

    A feature missing from a language is smoothed to a tenth of the frequency of a single occurrence in the largest
    language for that order. Rows with a null language or no letters are ignored, and duplicate rows count each time.
    """
    labelled = select_and_cast(examples, text="string", lang="string").dropna()
    tokens = labelled.select(
        "lang", F.explode(_extract_words(F.col("text"))).alias("feature")
    )
    word_counts = settle(tokens.groupBy("lang", "feature").count())
    features_by_order = F.array(
        F.array("feature"),
        *(
            _extract_ngrams(F.col("feature"), order)
            for order in range(1, max_order + 1)
        ),
    )
    feature_lists = word_counts.select(
        "lang", "count", F.posexplode(features_by_order).alias("order", "features")
    )
    feature_counts = feature_lists.select(
        "lang", "count", "order", F.explode("features").alias("feature")
    )
    feature_counts = feature_counts.groupBy("order", "feature", "lang").agg(
        F.sum("count").alias("count")
    )

    features_per_word = [
        F.lit(1),
        *(
            F.greatest(F.length("feature") + 3 - order, F.lit(0))
            for order in range(1, max_order + 1)
        ),
    ]
    lang_totals = sorted(
        word_counts.groupBy("lang")
        .agg(F.array(*(F.sum(n * F.col("count")) for n in features_per_word)))
        .collect()
    )
    max_totals = [
        max(order_totals)
        for order_totals in zip(*(totals for _, totals in lang_totals))
    ]
    scales = [
        (lang, lang_idx, order, 10 * max_totals[order] / total)
        for lang_idx, (lang, totals) in enumerate(lang_totals)
        for order, total in enumerate(totals)
        if total
    ]
    scales = examples.sparkSession.createDataFrame(
        scales, "lang string, language int, order int, scale double"
    )
    gain = (
        F.round(F.log(F.col("count") * F.col("scale")) * GAIN_SCALE)
        .cast("long")
        .alias("gain")
    )
    features = feature_counts.join(
        F.broadcast(scales.coalesce(1)), ["lang", "order"]
    ).groupBy("order", "feature")
    features = features.agg(
        F.sum("count").alias("count"),
        F.collect_list(F.struct("language", gain)).alias("gains"),
    )
    return LanguageModel(
        tuple(lang for lang, _ in lang_totals),
        settle(features),
        max_order,
        sum(n[0] for _, n in lang_totals),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_copied_gains: int = 3_000_000
) -> DataFrame:
    """Add ``lang_pred``, the language in which the text's words are most frequent on average, and its ``score``.

    An out-of-vocabulary word gets the mean gains of its longest known n-grams. The score, from 0 to 1, is the predicted
    language's normalized likelihood for an average word. At most ``max_copied_gains`` gains of common words are copied
    to each task; this limit does not affect the result.

    Ties are broken alphabetically. A text that is null or has no letters is labelled ``und`` with score 0, as is every
    text if the model has no languages. Predictions depend only on the text, so ids may be null or duplicated.
    """
    documents = pack_documents(docs)
    known_words = model.features.filter(F.col("order") == 0)
    # Each copied gain accounts for at least 1 / max_copied_gains of all words, so the limit cannot be exceeded.
    is_common = F.col("count") / F.size("gains") * max_copied_gains >= model.n_words
    common = _CommonWordTable(
        known_words.filter(is_common).select("feature", "gains").toArrow(),
        len(model.languages),
    )
    schema = (
        "n_words int, gains array<struct<language int, gain long>>, rare array<string>"
    )
    common_scores = apply_per_chunk(
        partial(_score_common_words, common),
        schema,
        _extract_words(or_empty("text")),
        limit=_WORD_BATCH_SIZE,
    )
    partial_scores = with_struct_fields(
        documents.select("doc_key", "text"), common_scores
    ).drop("text")
    partial_scores = settle(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select("row", F.explode("rare").alias("feature"))
    rare_gains = _compute_word_gains(rare_words.select("feature").distinct(), model)
    rare_scores = lookup_join(
        rare_words.select("row", F.xxhash64("feature").alias("word")),
        rare_gains,
        ["word"],
    )
    gains = union_all(
        df.select("row", F.inline("gains")) for df in (partial_scores, rare_scores)
    )
    gain_sums = gains.groupBy("row", "language").agg(F.sum("gain").alias("gain"))
    ranked = gain_sums.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("gain"), "language", "gain")))
    )
    predictions = _select_top_language(
        partial_scores.select("row", "doc_key", "n_words").join(
            ranked.toDF("row", "ranked"), "row"
        ),
        model,
    )

    labelled_docs = documents.join(settle(predictions.distinct()), "doc_key", "left")
    return unpack_documents(
        labelled_docs.fillna({"lang_pred": UNDETERMINED, "score": 0.0}),
        "lang_pred",
        "score",
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _extract_ngrams(word: Column, order: int) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(" "), word, F.lit(" ")), F.lit(f"(?=(.{{{order}}}))."), 1
    )


def _compute_word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct ``feature``'s ``gains``, keyed by its hash ``word``. Unseen words back off to n-grams."""

    def select_features(order: int) -> DataFrame:
        return model.features.filter(F.col("order") == order).select("feature", "gains")

    scored = [
        settle(
            words.join(select_features(0), "feature", "left").withColumn(
                "word", F.xxhash64("feature")
            )
        )
    ]
    for order in range(model.max_order, 0, -1):
        unseen = scored[-1].filter(F.isnull("gains")).drop("gains")
        if unseen.isEmpty():
            break
        ngrams = unseen.select(
            "word", F.explode(_extract_ngrams(F.col("feature"), order)).alias("feature")
        )
        ngram_gains = lookup_join(ngrams, select_features(order), ["feature"]).select(
            "word", F.posexplode("gains").alias("nth", "one")
        )
        gain_sums = ngram_gains.groupBy("word", "one.language").agg(
            F.sum("one.gain").alias("gain"),
            F.count_if(F.col("nth") == 0).alias("grams"),
        )
        gain_sums = gain_sums.groupBy("word").agg(
            F.collect_list(F.struct("language", "gain")), F.sum("grams")
        )
        mean_gains = F.transform(
            "sums",
            lambda entry: entry.withField(
                "gain", F.floor(entry["gain"] / F.col("grams"))
            ),
        )
        backoff_gains = gain_sums.toDF("word", "sums", "grams").select(
            "word", mean_gains.alias("gains")
        )
        scored.append(settle(unseen.join(backoff_gains, "word", "left")))
    return union_all(scored).dropna(subset="gains").select("word", "gains")


def _select_top_language(doc_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred`` and ``score`` per ``doc_key`` from ``ranked``, the per-language gains in descending order."""
    doc_scores = with_non_inlined_columns(doc_scores, best=F.col("ranked")[0])

    def relative_likelihood(gain: Column) -> Column:
        return F.exp((gain - F.col("best.gain")) / F.col("n_words") / GAIN_SCALE)

    zero_gain_likelihood = (
        len(model.languages) - F.size("ranked")
    ) * relative_likelihood(F.lit(0))
    total_likelihood = F.aggregate(
        "ranked",
        zero_gain_likelihood,
        lambda acc, entry: acc + relative_likelihood(entry["gain"]),
    )
    top_language = F.get(
        F.lit(list(model.languages)).cast("array<string>"), F.col("best.language")
    )
    return doc_scores.select(
        "doc_key",
        top_language.alias("lang_pred"),
        (1 / total_likelihood).alias("score"),
    )


@dataclass
class _CommonWordTable:
    table: pa.Table
    n_languages: int

    @cached_property
    def rows(self) -> dict[str, int]:
        return {word: row for row, word in enumerate(self.table["feature"].to_pylist())}

    @cached_property
    def entries(self) -> tuple[np.ndarray, ...]:
        """The start offset and entry count of each word, followed by the language and gain of every entry."""
        gains = self.table["gains"].combine_chunks()
        sizes = gains.value_lengths().to_numpy()
        return (
            np.cumsum(sizes) - sizes,
            sizes,
            *(field.to_numpy() for field in gains.flatten().flatten()),
        )


def _score_common_words(common: _CommonWordTable, chunk: pa.RecordBatch) -> pa.Array:
    """Return each text's word count, the summed gains of its common words, and its remaining rare words."""
    words = chunk.column(0).flatten()
    word_counts = chunk.column(0).value_lengths()
    encoded = words.dictionary_encode()
    doc_range = np.arange(len(chunk) + 1)
    table_rows = np.fromiter(
        (common.rows.get(word, -1) for word in encoded.dictionary.to_numpy(False)),
        np.int64,
    )
    table_rows = table_rows[encoded.indices.to_numpy()]
    word_doc_idx = np.repeat(doc_range[:-1], word_counts.to_numpy())
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(word_doc_idx[table_rows < 0], doc_range),
        words.filter(table_rows < 0),
    )

    starts, counts, languages, gains = common.entries
    word_doc_idx = word_doc_idx[table_rows >= 0]
    table_rows = table_rows[table_rows >= 0]
    entry_idx = concat_ranges(starts[table_rows], counts[table_rows])
    gain_sums = np.bincount(
        np.repeat(word_doc_idx, counts[table_rows]) * common.n_languages
        + languages[entry_idx],
        gains[entry_idx],
    )
    doc_idx, lang_idx = np.divmod(np.flatnonzero(gain_sums), max(common.n_languages, 1))
    fields = [lang_idx.astype(np.int32), gain_sums[gain_sums > 0].astype(np.int64)]
    gain_structs = pa.StructArray.from_arrays(fields, ["language", "gain"])
    columns = [
        word_counts,
        pa.ListArray.from_arrays(np.searchsorted(doc_idx, doc_range), gain_structs),
        rare_words,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "gains", "rare"])

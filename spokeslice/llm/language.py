"""Language identification: assign each text to the language whose context tree compresses it best."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from spokeslice.llm.documents import text_bytes, unpack_rows
from spokeslice.llm.ppm import (
    MAX_ORDER,
    ContextLevel,
    code_lengths,
    build_context_tree,
    iter_gram_batches,
)
from spokeslice.llm.tasks import evaluate_once, stored

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class LanguageModel(NamedTuple):
    """The trained languages, sorted by name, with one context tree per language."""

    languages: list[str]
    trees: list[list[ContextLevel]]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _lower_case(texts: pa.Array) -> list[bytes]:
    return [
        text.decode(errors="replace").lower().encode() if text else b""
        for text in texts.to_pylist()
    ]


def sample_training_texts(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts and their ``lang`` by hash, with an equal byte budget per language.

    The sample exceeds ``sample_bytes`` by at most one text per language. A language smaller than its budget is included
    in full. Texts with no language label or no letters are excluded.
    """
    sample_key = (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", sample_key, text_bytes().alias("text")
    )
    lang_stats = labelled.groupBy("lang").agg(
        F.sum(length("text")).alias("bytes"), F.min("draw").alias("first_draw")
    )
    lang_stats = stored(lang_stats, "languages")
    bytes_per_lang = sample_bytes / max(1, lang_stats.count())
    # Prefilter so that only about twice the byte budget is sorted, however large the language is.
    candidates = labelled.join(lang_stats, "lang").filter(
        col("draw") <= greatest("first_draw", 2 * bytes_per_lang / col("bytes"))
    )
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.select("lang", "draw", "text")
        .distinct()
        .withColumn(
            "bytes_before",
            coalesce(F.sum(length("text")).over(preceding_window), lit(0)),
        )
        .filter(col("bytes_before") < bytes_per_lang)
        .select("lang", "text")
    )


def fit_language_model(
    docs: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit a tree of lowercased contexts of up to ``order`` bytes for each ``lang`` in ``sample_training_texts``.

    A tree has at most one leaf per byte, so ``sample_bytes`` bounds the size of the model that is collected to the
    driver and sent to tasks. If there are no labelled texts, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER or sample_bytes < 1:
        raise ValueError(
            f"the order must lie between 0 and {MAX_ORDER}, and the sample must not be empty"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = _lower_case(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for ngram_batch, _, _ in iter_gram_batches(texts, order):
                    ngrams, counts = np.unique(ngram_batch, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = sample_training_texts(docs, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    tables = [counts.filter(pc.field("lang") == language) for language in languages]
    return LanguageModel(
        languages,
        [
            build_context_tree(t["gram"].to_numpy(), t["count"].to_numpy(), order)
            for t in tables
        ],
    )


def with_language_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and its ``bits_per_byte``.

    Predictions use the full text and no other column. Ties go to the language that sorts first. If the text is null
    or has no letters, or the model has no languages, the result is ``und`` with score 0 and null ``bits_per_byte``.
    Rows are scored independently without a shuffle. Existing columns with these three names are replaced.
    """

    def predict_language(column: pa.Array) -> pa.Array:
        texts = _lower_case(column)
        sizes = np.array([len(text) for text in texts], np.int64)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scorable = (sizes > 0) & bool(model.languages)
        if is_scorable.any():
            bits = code_lengths(model.trees, texts)[is_scorable]
            min_bits = bits.min(axis=1)
            labels[is_scorable] = np.array(model.languages, object)[bits.argmin(axis=1)]
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = min_bits / sizes[is_scorable]
        fields = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    prediction = arrow_udf(predict_language, _PREDICTION_SCHEMA)(
        when(_has_letter(), text_bytes())
    )
    rows = docs.select(
        struct("*").alias("row"), evaluate_once(prediction).alias("verdict")
    )
    return unpack_rows(
        rows,
        {name: f"verdict.{name}" for name in rows.schema["verdict"].dataType.names},
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of ``with_language_predictions`` that confidently match one of the model's languages.

    A text is rejected if it has no letters, if its score is below ``min_score``, or if even the best language needs
    at least ``max_bits_per_byte`` to encode it, as with an unseen script. If the model has no languages, only the
    first check applies.
    """
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") < max_bits_per_byte
    )
    return with_language_predictions(docs, model).filter(
        is_confident if model.languages else _has_letter()
    )

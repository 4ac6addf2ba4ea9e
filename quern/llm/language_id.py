"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1. With feature hashing, it is a dot product of binary vectors.
The Nyström method restricts the solution to a few hundred landmark texts, whose coefficients are fitted by
one-vs-rest ridge regression. Scoring multiplies a batch of feature vectors by the landmark matrix and then by the
coefficients. The product of the last two is precomputed, so scoring cost is independent of the number of landmarks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, struct, when, xxhash64

from quern.llm.batches import code_points, map_texts, broadcast_lazy
from quern.llm.rows import sanitized_text, with_struct_fields
from quern.operators.arrays import to_matrix, pickle_module_by_value
from quern.operators.bounded import collect_bounded
from quern.operators.relational import top_k_per_group
from quern.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
FEATURE_HASH_BITS = 16
_TEXTS_PER_BATCH = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: the language labels and one column of hashed n-gram weights per language."""

    languages: list[str]
    weights: np.ndarray


def ngram_presence_matrix(texts: tuple[str, ...] | list[str]) -> np.ndarray:
    """Return one binary row of hashed n-grams per text. Texts are lowercased and padded with a space at each end."""
    features = np.zeros((len(texts), 2**FEATURE_HASH_BITS), bool)
    for row, text in zip(features, texts):
        char_codes, _ = code_points([f" {text.lower()} "])
        hashes = np.ones(len(char_codes) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ char_codes[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> 32 - FEATURE_HASH_BITS).astype(np.intp)] = True
    return features


def _normalise_rows(features: np.ndarray) -> np.ndarray:
    return features * np.array(
        [[np.count_nonzero(row) ** -0.5] for row in features], np.float32
    )


def _project_texts(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' normalised n-gram presence vectors by ``matrix``, in small batches."""
    return np.vstack(
        [
            _normalise_rows(ngram_presence_matrix(batch)) @ matrix
            for batch in batched(texts.to_pylist(), _TEXTS_PER_BATCH)
        ]
    )


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _training_sample(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Return a stratified sample of (lang, text, place) with the same row limit for each language.

    ``place`` numbers the rows of each language in a deterministic pseudo-random order.
    """
    sample_hash = pmod(xxhash64("doc_id", "text"), lit(_SAMPLE_HASH_RANGE)).alias(
        "draw"
    )
    labelled_df = docs.where(isnotnull("lang") & _has_letter()).select(
        "lang", sanitized_text().alias("text"), sample_hash
    )
    lang_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    quota = max(sample_rows // max(len(lang_counts), 1), 1)
    # Pre-filter to slightly more than each language's quota to avoid shuffling the whole corpus.
    threshold = lit(0)
    for lang, count in lang_counts:
        threshold = when(
            col("lang") == lang, _SAMPLE_HASH_RANGE * (quota * 5 // 4 + 32) // count
        ).otherwise(threshold)
    sample_df = top_k_per_group(
        labelled_df.where(col("draw") < threshold),
        ["lang"],
        ["draw", "text"],
        quota,
        "place",
    )
    return materialize(
        sample_df.drop("draw").repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
    )


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 4000,
    landmarks: int = 256,
    ridge_penalty: float = 1e-5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_rows`` documents, but at least one per language.

    Rows with no label or no letters are ignored; if none remain, the model has no languages. Executors compute
    the kernel between the sample and the ``landmarks``, and only that bounded system is solved on the driver.
    Class weights are balanced, so rare languages count as much as common ones.
    """
    sample_df = _training_sample(docs, sample_rows)

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(ngram_presence_matrix([text])).tobytes()
                for text in texts.to_pylist()
            ]
        )

    landmarks_df = materialize(sample_df.orderBy("place", "lang").limit(landmarks))
    packed_rows = landmarks_df.select(
        map_texts(col("text"), "binary", lambda: pack_features)
    ).collect()
    if not packed_rows:
        return LanguageModel([], np.empty((2**FEATURE_HASH_BITS, 0), np.float32))
    landmark_bits = np.array(
        [
            np.frombuffer(packed, np.uint8)
            for packed in sorted({bytes(row[0]) for row in packed_rows})
        ]
    )

    def make_kernel_fn() -> Callable[[pa.Array], pa.Array]:
        landmark_matrix = _normalise_rows(np.unpackbits(landmark_bits, axis=1)).T
        return lambda texts: pa.array(list(_project_texts(texts, landmark_matrix)))

    kernel_expr = map_texts(col("text"), "array<float>", make_kernel_fn).alias("kernel")
    kernel_table = (
        sample_df.select("place", "lang", kernel_expr)
        .toArrow()
        .sort_by([("place", "ascending"), ("lang", "ascending")])
    )
    languages, labels, counts = np.unique(
        kernel_table["lang"].to_pylist(), return_inverse=True, return_counts=True
    )
    kernel = to_matrix(kernel_table["kernel"])
    basis = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
    weighted_kernel = kernel.T / (len(languages) * counts[labels])
    normal_matrix = weighted_kernel @ kernel + ridge_penalty * (basis @ basis.T)
    coefficients = np.linalg.lstsq(
        normal_matrix, weighted_kernel @ np.eye(len(languages))[labels]
    )[0]
    return LanguageModel(languages.tolist(), basis.T @ coefficients.astype(np.float32))


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    get_model = broadcast_lazy(docs.sparkSession, lambda: model)

    def predict(texts: pa.Array) -> pa.Array:
        raw_scores = _project_texts(texts, get_model().weights).astype(np.float64)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        predictions = {
            "lang_pred": pa.array(get_model().languages).take(
                raw_scores.argmax(axis=1)
            ),
            "score": clipped_scores.max(axis=1) / clipped_scores.sum(axis=1),
        }
        return pa.record_batch(predictions).to_struct_array()

    prediction_expr = map_texts(
        sanitized_text(), "struct<lang_pred:string,score:double>", lambda: predict
    )
    return when(_has_letter(), prediction_expr).otherwise(undetermined)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score``, using the full text as the only input.

    ``score`` is the top language's fraction of the sum of positive scores. The result is 'und' with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties are broken alphabetically. No shuffle
    is required.
    """
    return with_struct_fields(docs, _prediction(docs, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where `identify_language` predicts a language with at least ``min_score``. No columns are added."""
    return docs.where(
        _prediction(docs, model)["score"] >= max(min_score, 1 / (MAX_LANGUAGES + 1))
    )


pickle_module_by_value(__name__)

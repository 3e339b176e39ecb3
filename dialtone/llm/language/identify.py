"""Train a language classifier on labelled documents and predict each document's language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.expressions import literal_array
from dialtone.llm.language.network import (
    PADDING,
    WINDOW_BYTES,
    ByteConvNet,
    to_byte_windows,
    train,
)
from dialtone.llm.workers import batch_by_size, ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_WINDOWS_PER_DOCUMENT = 16
_WINDOWS_PER_BATCH = 8192

# Each window is weighted by its number of bytes that are a-z or part of a non-ASCII character.
_IS_INFORMATIVE_BYTE = np.isin(
    np.arange(256), [*range(ord("a"), ord("z") + 1), *range(0x80, PADDING)]
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a network with one class per label (``None`` if untrained)."""

    languages: tuple[str, ...]
    network: ByteConvNet | None

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's weighted mean window probabilities; zeros if no byte is informative."""
        totals = np.zeros((len(texts), len(self.languages)))
        chunk_bytes = _WINDOWS_PER_BATCH * WINDOW_BYTES
        chunks = (
            (text_idx, to_byte_windows(text[start : start + chunk_bytes]))
            for text_idx, text in enumerate(texts)
            for start in range(0, len(text), chunk_bytes)
        )
        for batch in batch_by_size(
            chunks, lambda chunk: len(chunk[1]), _WINDOWS_PER_BATCH
        ):
            text_indices, chunk_windows = zip(*batch)
            windows = np.concatenate(chunk_windows)
            weighted = (
                self.network.probabilities(windows)
                * _IS_INFORMATIVE_BYTE[windows].sum(1)[:, None]
            )
            offsets = np.cumsum([0, *map(len, chunk_windows[:-1])])
            np.add.at(totals, list(text_indices), np.add.reduceat(weighted, offsets))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-12)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    labelled: DataFrame,
    max_windows: int = 40_000,
    steps_per_language: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_windows`` windows from random offsets in random documents. The sample is
    stratified by language, with an equal quota for every language that has enough data.
    """
    labelled = labelled.filter(F.col("lang").isNotNull()).select("lang", "text")
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} different values.")
    docs_per_lang = max_windows / max(len(lang_counts), 1) / _WINDOWS_PER_DOCUMENT
    rates = [
        {"lang": lang, "rate": docs_per_lang / count} for lang, count in lang_counts
    ]
    rate_map = F.map_from_entries(
        literal_array(rates, "struct<lang: string, rate: double>")
    )

    doc_hash = F.xxhash64(F.lit(seed), "text")
    sampled_docs = labelled.filter(
        (doc_hash / 2.0**64 + 0.5 <= rate_map[F.col("lang")]) & _has_letter()
    )
    sample = (
        _sample_windows(sampled_docs, doc_hash)
        .orderBy("ticket", "lang")
        .take(max_windows)
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows = np.concatenate([to_byte_windows(bytes(row.window)) for row in sample])
    network = train(windows, labels, steps_per_language * len(languages), seed)
    return LanguageModel(tuple(languages.tolist()), network)


def _sample_windows(docs: DataFrame, doc_hash: Column) -> DataFrame:
    num_bytes = F.length("content")
    num_windows = F.least(
        F.ceil(num_bytes / WINDOW_BYTES), F.lit(_WINDOWS_PER_DOCUMENT)
    )
    start = F.pmod("ticket", F.greatest(num_bytes - WINDOW_BYTES + 1, F.lit(1))).cast(
        "int"
    )
    return (
        docs.select(
            "lang",
            F.col("text").cast("binary").alias("content"),
            doc_hash.alias("ticket"),
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), num_windows)))
        .withColumn("ticket", F.xxhash64("ticket", "draw"))
        .select(
            "lang",
            "ticket",
            F.substring("content", start + 1, WINDOW_BYTES).alias("window"),
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and its ``score`` from 0 to 1.

    The score is the fraction of the text that the network assigns to that language; ties go to the
    language that sorts first. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model is untrained. Duplicate rows each get a prediction, and empty
    input gives empty output.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the documents that contain a letter and score at least ``min_score``, unchanged.

    If the model is untrained, only documents without a letter are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if model.network is None:
        return docs_with_letters
    return docs_with_letters.filter(
        _predict_language(docs.sparkSession, model).score >= min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    ship_library(spark)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1))
        if model.network is not None:
            scores = np.hstack([scores, model.shares(texts.to_pylist())])
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(), F.col("text")).otherwise("").cast("binary"))

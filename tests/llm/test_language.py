import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm.language.identify import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from dialtone.llm.language.network import WINDOW_BYTES, ByteConvNet, init_network
from dialtone.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, prose(40, n, lang), lang) for n in range(60) for lang in SYLLABLES]
    return documents(
        spark, rows + [(1, None, "aa"), (2, "12 34", "digits"), (3, "kaki", None)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps_per_language=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *[weight.astype(float) for weight in vars(init_network(3, rng)).values()]
    )
    windows = rng.integers(0, 256, (5, WINDOW_BYTES), np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    gradients = vars(network.gradients(windows, labels))
    for name, weight in vars(network).items():
        max_index = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        base_loss = compute_loss()
        weight[max_index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradients[name][max_index], rel=0.05
        )
        weight[max_index] -= 1e-4


def test_identification_handles_edge_cases_and_uses_full_text(spark, model):
    mixed_text = f"{prose(100_000, 0, 'aa')} {prose(150_000, 0, 'bb')}"
    expected = {
        None: "und",
        "": "und",
        "12 + 3 €": "und",
        prose(9, 0, "aa").upper(): "aa",
    }
    expected |= {prose(3, 0, "cc"): "cc", mixed_text: "bb"}
    docs_df = with_clashing_columns(
        documents(spark, [(None, text, "cc") for text in [*expected] * 2])
    )
    rows = identify_languages(
        docs_df.withColumn("score", F.lit("stale")), model
    ).collect()
    assert model.languages == tuple(SYLLABLES) and len(rows) == 2 * len(expected)
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_filter_drops_only_texts_without_a_dominant_language(spark, model):
    trilingual = " ".join(
        prose(999, 0, lang).encode()[:3000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    bilingual = f"{prose(100, 0, 'aa')} {prose(80, 0, 'bb')}"
    docs_df = with_clashing_columns(
        documents(spark, enumerate([prose(30, 1), bilingual, trilingual, "7", None]))
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_model_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        fit_language_model(labelled.repartition(n), 900, 3) for n in (1, 5)
    )
    assert np.array_equal(model_a.network.kernel, model_b.network.kernel)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "kaki"), (2, "12")])
    untrained_model = fit_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, untrained_model).collect()
    ] == [1]
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, fit_language_model(empty_df)).collect() == []


def test_document_languages_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_by_key(document_languages(spark, medium_data), "doc_id")
    is_correct = []
    for doc in read_table_rows(medium_data, "documents"):
        row = predictions.pop(doc["doc_id"])
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert not predictions and np.mean(is_correct) >= 0.98

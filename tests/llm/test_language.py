import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.gru import PADDING, ByteGru
from starwright.llm.language import train_identifier
from starwright.sources.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    create_labelled_documents,
    generate_text,
    with_conflicting_columns,
)

# Both languages have the same letter frequencies, so only an order-sensitive model can distinguish them.
SYLLABLES = {"up": "abc def ghi", "down": "cba fed ihg"}


def create_training_documents(spark):
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n in range(40)
        for lang in SYLLABLES
    ]
    return create_labelled_documents(
        spark, [*rows, (None, None, "unseen"), (90, "123", "unseen"), (91, "abc", None)]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        with_conflicting_columns(create_training_documents(spark)), steps=80
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.initial(3, 2, rng))
    )
    windows = np.array([[0, 1, 2, 1, 0], [2, 2, 0, PADDING, PADDING]], np.uint8)
    labels = np.array([0, 1])
    for weights, gradient in zip(
        network, network.gradients(windows, labels)[1], strict=True
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = network.gradients(windows, labels)[0]
        weights -= 2 * delta
        loss_minus = network.gradients(windows, labels)[0]
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=0
        )


def test_distinguishes_languages_that_differ_only_in_letter_order(spark, identifier):
    rows = [
        (n, generate_text(n, 12, SYLLABLES[lang]), lang)
        for n in range(100, 130)
        for lang in SYLLABLES
    ]
    assert identifier.languages == ("down", "up")
    assert (
        identifier.predict(create_labelled_documents(spark, rows))
        .filter("lang_pred = lang AND score > 0.8")
        .count()
        == 60
    )


def test_prediction_pools_over_entire_long_text(spark, identifier):
    text = generate_text(1, 60_000, SYLLABLES["up"]) + generate_text(
        2, 120_000, SYLLABLES["down"]
    )
    assert collect_sorted_rows(
        identifier.predict(documents(spark, [text])), "lang_pred", "score"
    ) == [("down", pytest.approx(2 / 3, abs=0.05))]


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 + 3 🙂", "漢", "漢"], lang=None)
    )
    predictions = collect_sorted_rows(
        identifier.predict(docs_df), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4
    assert (
        predictions[4][1] == predictions[5][1] in SYLLABLES
        and 0.5 <= predictions[4][2] <= 1
    )
    assert identifier.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = train_identifier(documents(spark, []))
    assert collect_sorted_rows(
        untrained_model.predict(documents(spark, ["abc"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_sampling_includes_rare_languages_and_is_independent_of_partitioning(spark):
    docs_df = create_training_documents(spark).union(
        documents(spark, ["zzz"], lang="rare")
    )
    first_model, second_model = (
        train_identifier(docs_df.repartition(n), sample_documents=30, steps=2)
        for n in (1, 5)
    )
    assert first_model.languages == ("down", "rare", "up")
    assert np.array_equal(first_model.network.inputs, second_model.network.inputs)


def test_query_holdout_accuracy(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, str(data_dir))
    joined_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    holdout_fraction, accuracy = joined_df.selectExpr(
        "avg(int(held_out))", "avg(IF(held_out, int(lang = lang_pred), NULL))"
    ).first()
    assert holdout_fraction == pytest.approx(0.25, abs=0.05) and accuracy > 0.98

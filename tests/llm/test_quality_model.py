import zlib
from itertools import combinations

import numpy as np
import pytest

from placegrid.llm.batches import RaggedArray
from placegrid.llm.factorisation import FactorisationMachine, SparseRows, sigmoid
from placegrid.llm.jobs import score_quality
from placegrid.llm.quality_model import drop_low_quality, fit_quality_model
from placegrid.llm.tables import sample_labelled_documents, read_training_labels
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, junk, prose
from tests.support import row_multiset

ROWS = SparseRows(
    RaggedArray(np.array([0, 2, 3, 1, 4, 0]), np.array([0, 3, 3, 4, 6])),
    np.array([1, 2, -1, 3, 0.5, 2]),
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_linear_time_score_matches_pairwise_sum():
    parameters = np.random.default_rng(1).normal(size=(4, 5))
    for row, score in enumerate(FactorisationMachine(0.3, parameters).log_odds(ROWS)):
        terms = (
            parameters[:, ROWS.features[row]]
            * RaggedArray(ROWS.amounts, ROWS.features.offsets)[row]
        ).T
        assert score == pytest.approx(
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_gradient_matches_finite_differences():
    parameters, direction = np.random.default_rng(2).normal(0, 0.3, (2, 4, 5))
    labels = np.array([1, 0, 0, 1])

    def log_loss(weights):
        probabilities = sigmoid(FactorisationMachine(0.1, weights).log_odds(ROWS))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    derivative = (
        FactorisationMachine(0.1, parameters).gradient(ROWS, labels) * direction
    ).sum()
    assert derivative == pytest.approx(
        (
            log_loss(parameters + 1e-6 * direction)
            - log_loss(parameters - 1e-6 * direction)
        )
        / 2e-6
    )


def test_learns_interaction_between_text_and_metadata(spark):
    rows = [
        (doc_id, ["apples pears", "stones rocks"][doc_id % 2]) for doc_id in range(200)
    ]
    docs_df = make_documents(spark, rows).selectExpr("*", "doc_id % 4 < 2 AS shop")
    labels = [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(200)]
    model = fit_quality_model(docs_df, make_labels(spark, labels[:120]), ["shop"])
    assert set(
        row_multiset(docs_df.select("doc_id", (model.score() > 0.5).cast("int")))
    ) == set(labels)


def test_scores_edge_case_documents_and_preserves_columns(spark):
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(30 + doc_id, doc_id))
        for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)] + [
        (None, 0),
        (130, None),
        (131, 0),
        (131, 1),
    ]
    docs_df = make_documents(
        spark, rows + EDGE_CASE_DOCUMENTS, "label", "score", "draw", "described"
    )
    model = fit_quality_model(docs_df, make_labels(spark, labels))
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert [scores[doc_id] for doc_id in (900, 901, 902)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())
    filtered_df = drop_low_quality(docs_df, model)
    counts = row_multiset(filtered_df, "doc_id")
    assert (
        filtered_df.columns == docs_df.columns
        and counts[905,] == 2
        and counts[None,] == 1
    )
    assert [counts[doc_id,] for doc_id in range(120, 160)] == [0, 1, 1, 1] * 10


def test_model_without_labels_scores_nonempty_text_as_one_half(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert row_multiset(
        make_documents(spark, [(1, "some words")]).select(model.score())
    ) == {(0.5,): 1}
    assert drop_low_quality(make_documents(spark, []), model).collect() == []


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    docs_df = make_documents(spark, [(i % 9, str(i)) for i in range(90)])
    assert (
        sample_labelled_documents(
            docs_df,
            make_labels(spark, [(doc_id, 1) for doc_id in range(9)]),
            5,
            docs_df.text,
        ).count()
        == 5
    )


def test_held_out_accuracy_on_sample_data(spark, tables):
    labels = dict(
        spark.read.parquet(f"{tables}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    scored_rows = score_quality(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    assert not held_out.keys() & {
        row.doc_id for row in read_training_labels(spark, tables).collect()
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.97
    )

"""Tests for the toxicity classifier. The "insults" in these tests are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.llm.queries import toxicity_scores
from orderlake.llm.text_cnn import TextCnn, hash_words_to_slots
from orderlake.llm.toxicity import calibrate_thresholds, fit_classifier
from orderlake.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import build_arrow_table, assert_same_rows, data_dir, get_query_plan


def example(seed):
    insult = f"Grumpf{seed % 3}!" if seed % 5 == 0 else ""
    return f"{generate_text(seed, 30, vocabulary=300)} {insult} {generate_text(-seed, 9, vocabulary=300)}"


def create_labels_df(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return spark.createDataFrame(build_arrow_table(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [(0, 0), (1, None), (None, 1)]
    return create_docs_df(
        spark, ((n, example(n)) for n in range(400))
    ), create_labels_df(spark, labels)


def test_classifies_held_out_documents(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    scores_df = toxicity_scores(spark, data_dir("sf0.1"))
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    for column in ("predicted", "rejected"):
        rates = held_out.groupby("toxic")[column].mean()
        assert rates[1] > 0.85 and rates[0] < 0.02


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    folder = data_dir("sf0.001")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pq.read_table(f"{folder}/documents.parquet").to_pandas()
    docs[::-1].assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    before, after = (
        dict(toxicity_scores(spark, path).select("doc_id", "score").collect())
        for path in (folder, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_drop_toxic_detects_last_word_of_long_text_and_keeps_edge_case_rows(
    spark, training
):
    clean_rows = [
        *enumerate(edge_case_texts()[:-1], 1000),
        (1000, None),
        (None, example(1), "fr"),
    ]
    toxic_rows = [
        (1000, f"{generate_text(7, 50_000, vocabulary=300)} grumpf1"),
        (None, example(5), "fr"),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, clean_rows + toxic_rows))
    classifier = fit_classifier(*training)
    assert all(0 <= row.score <= 1 for row in classifier.verdicts(docs_df).collect())
    filtered_df = classifier.drop_toxic(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and "hashpartitioning" not in get_query_plan(filtered_df)
    )
    assert get_query_plan(filtered_df, "simple").count("ArrowEvalPython") == 1
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row[:2] for row in clean_rows]
    )


def test_batch_scores_match_individual_scores(training):
    model = fit_classifier(*training).model
    texts = [
        "",
        "grumpf0",
        example(1),
        "grumpf1 w1",
        "w2 " * 32_700 + example(5),
        "",
        "w3",
    ]
    individual_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-6)


def test_training_sample_respects_row_and_byte_limits(training):
    assert 0 < fit_classifier(*training, max_rows=50).examples <= 50
    assert 0 < fit_classifier(*training, max_bytes=3000).examples <= 20


def test_calibrates_threshold_per_language(spark):
    scores = {"high": (0.745, 0.9), "low": (0.05, 0.205), None: (0.0, 1.0)}
    rows = [
        {"language": {"lang": lang}, "score": score, "label": label}
        for lang, pair in scores.items()
        for label, score in enumerate(pair)
    ] * 10
    rows.append({"language": {"lang": "one doubtful label"}, "score": 0.9, "label": 0})
    table = build_arrow_table(
        rows, "language struct<lang: string>, score double, label int"
    )
    assert_same_rows(
        calibrate_thresholds(spark.createDataFrame(table)).select(
            "language.lang", "threshold"
        ),
        [("high", 0.75), ("low", 0.2), (None, 0.5), ("one doubtful label", 0.5)],
    )


def test_gradients_match_finite_differences():
    model, rng = TextCnn(), np.random.default_rng(1)
    model.evidence[1:] = rng.normal(size=len(model.evidence) - 1)
    model.embeddings[:, 1:] = rng.normal(size=model.embeddings[:, 1:].shape)
    texts = pa.array([generate_text(n, 6) for n in range(4)])
    labels = np.array([0, 1, 1, 0])
    slots_per_text = hash_words_to_slots(texts)
    slots = np.hstack(slots_per_text)
    offsets = lengths_to_offsets([s.shape[1] for s in slots_per_text])[:-1]
    dense_grads, embedding_ids, embedding_grads = model.gradients(
        model.evidence[slots], slots, offsets, labels
    )

    def numeric_grad(weights, index):
        losses = []
        for step in (1e-3, -2e-3):
            weights[index] += step
            losses.append(-np.log(np.abs(1 - labels - model.scores(texts))).mean())
        weights[index] += 1e-3
        return pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-4)

    assert dense_grads[0][11, 20] == numeric_grad(model.filters, (11, 20))
    assert dense_grads[1][3] == numeric_grad(model.filter_bias, 3) and dense_grads[2][
        5
    ] == numeric_grad(model.output, 5)
    assert embedding_grads[
        embedding_ids == embedding_ids.max(), 2
    ].sum() == numeric_grad(model.embeddings, (2, embedding_ids.max()))


def test_rejects_nothing_when_labels_or_documents_are_empty(spark, training):
    docs_df = training[0]
    empty_df = create_docs_df(spark, [])
    assert (
        fit_classifier(docs_df, create_labels_df(spark, [])).drop_toxic(docs_df).count()
        == 400
    )
    assert fit_classifier(empty_df, training[1]).drop_toxic(empty_df).isEmpty()

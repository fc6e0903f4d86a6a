"""The quality classifier on rows that it has not seen. The junk texts are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
    split_on_whitespace,
)
from tourlake.llm import network, queries, word_vectors
from tourlake.llm.arrays import Words
from tourlake.llm.quality_classifier import (
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from tourlake.session import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    generator = TextGenerator(seed)

    def make_junk_text(words):
        keyword_stuffed = " ".join(words[:1] * len(words))
        return generator.draw.choice(
            ["$$ ".join(words), " ".join(words).upper(), keyword_stuffed]
        )

    word_lists = (
        generator.words(generator.draw.randint(30, 300)) for _ in range(count)
    )
    return [
        (" ".join(words), 1) if i % 2 else (make_junk_text(words), 0)
        for i, words in enumerate(word_lists)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(1, 300))
    label_rows = [*enumerate(labels), (0, 0), (1, None), (None, 1), (2, 7), (99_999, 0)]
    docs = make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    return train_quality_model(
        docs,
        create_local_dataframe(spark, label_rows, LABELS_SCHEMA),
        max_training_rows=200,
    )


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "a lamp shines"] * 5)
    )
    vectors = word_vectors.learn_word_vectors(docs)
    cat, dog, lamp = vectors[
        word_vectors.hash_words_to_buckets(Words.of(pa.array(["cat dog lamp"])))
    ]
    assert cat @ dog == pytest.approx(1) and cat @ lamp < 0.5
    assert np.array_equal(vectors, word_vectors.learn_word_vectors(docs.coalesce(1)))


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6_000, 2))
    labels = rng.random(6_000) < network.sigmoid(10 * features.prod(axis=1))
    scores = network.train_network(features[:3_000], labels[:3_000]).probabilities(
        features[3_000:]
    )
    accuracy = np.mean((scores >= 0.5) == labels[3_000:])
    assert accuracy > 0.85 and np.maximum(scores, 1 - scores).mean() == pytest.approx(
        accuracy, abs=0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < network.sigmoid(logits)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_unseen_documents_are_classified_on_full_text(spark, model):
    generator = TextGenerator(3)
    junk_with_good_prefix = (
        f"{generator.text(5_000)} {generator.text(200_000).upper()}",
        0,
    )
    texts, labels = zip(*make_labelled_texts(2, 100), junk_with_good_prefix)
    filtered_df = drop_low_quality(make_documents_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        filtered_df,
        with_colliding_columns(
            row for row, label in zip(enumerate(texts), labels) if label
        ),
    )


def test_each_edge_case_row_gets_one_score(spark, model):
    scored_rows = score_documents(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert_rows_equal(
        [row[:-2] for row in scored_rows], with_colliding_columns(make_edge_case_rows())
    )
    for row in scored_rows:
        assert 0 <= row.score <= bool(
            split_on_whitespace(row.text)
        ) and row.predicted == (row.score >= 0.5)


def test_model_without_training_data_rejects_nothing(spark):
    untrained = train_quality_model(
        make_documents_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_documents(make_documents_df(spark, []), untrained).collect() == []
    assert score_documents(make_documents_df(spark, [(1, "a")]), untrained).first()[
        -2:
    ] == (0.5, 1)


def test_job_is_accurate_on_held_out_samples(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    scores = queries.quality_scores(spark, data_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in scores if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    }
    assert held_out_ids.isdisjoint(
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97

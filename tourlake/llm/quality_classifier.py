"""Document quality classifier: a small, calibrated neural network over pooled random-indexing vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tourlake.llm.network import Network, train_network
from tourlake.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    workspace,
)
from tourlake.llm.tasks import map_texts
from tourlake.llm.word_vectors import (
    FEATURE_WEIGHTS,
    NUM_FEATURES,
    learn_word_vectors,
    pool_text_features,
)

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size word vector table and a classifier. ``network`` is None if there was no labelled data."""

    vectors: Broadcast
    network: Network | None

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is high quality. The score depends only on the text."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            features = pool_text_features(self.vectors.value, texts)
            has_words = features.any(axis=1)
            return np.where(
                has_words,
                self.network.probabilities(features) if self.network else 0.5,
                0.0,
            )

        return map_texts(spark, text, predict_proba, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the classifier on a sample of the labelled documents.

    ``labels`` must have ``doc_id`` and ``quality``. The sample is the ``max_training_rows`` labelled documents
    with the lowest hashes, and only their pooled vectors are collected to the driver. Labels other than 0 and
    1, null ids and labels with no matching document are ignored. Rows are deduplicated, and a document with
    conflicting labels appears in both classes. With no labels, every text that contains a word scores 0.5.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(learn_word_vectors(docs))
    valid_labels_df = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    labelled_df = (
        docs.select("doc_id", *document_key())
        .join(valid_labels_df.distinct(), "doc_id")
        .distinct()
    )
    sort_keys = (
        xxhash64(*DOCUMENT_KEY_COLUMNS, lit(seed)),
        *DOCUMENT_KEY_COLUMNS,
        "quality",
    )

    def extract_features(texts: pa.Array) -> list[np.ndarray]:
        return list(pool_text_features(vectors.value, texts))

    features = map_texts(spark, col("text"), extract_features, "array<double>")
    with workspace(spark, "quality-sample") as materialize:
        sample_df = materialize(
            labelled_df.drop("doc_id").orderBy(*sort_keys).limit(max_training_rows)
        )
        features_df = (
            select_keyed_texts(docs)
            .join(broadcast(sample_df), list(DOCUMENT_KEY_COLUMNS))
            .withColumn("features", features)
        )
        training_table = (
            materialize(features_df.drop("text").distinct())
            .orderBy(*sort_keys)
            .toArrow()
        )
    if not len(training_table):
        return QualityModel(vectors, None)
    feature_matrix = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        vectors,
        train_network(
            feature_matrix, training_table["quality"].to_numpy(), FEATURE_WEIGHTS, seed
        ),
    )


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` to ``docs``, overwriting any existing columns with those names.

    Rows are scored without a shuffle, so null ids, duplicate rows and empty input pass through.
    Texts that are null, empty or contain no words score 0. Long texts are not truncated. A score equal
    to the threshold predicts 1.
    """
    scored_df = docs.withColumn("score", model.score(docs.sparkSession, col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_documents`` predicts 1, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, col("text")) >= threshold)

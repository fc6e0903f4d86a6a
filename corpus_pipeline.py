"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels.parquet``
and ``benchmark.parquet``. Every stage except the last preserves its input columns, including extra columns
of any name. All stages return an empty DataFrame for empty input and process long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tourlake.llm.decontamination import drop_contaminated, with_line_dedup_variants
from tourlake.llm.line_dedup import drop_repeated_lines
from tourlake.llm.packing import pack_documents
from tourlake.llm.quality_classifier import drop_low_quality, train_quality_model
from tourlake.llm.queries import PACKING_TOKENIZER, read_table, read_training_labels
from tourlake.llm.simhash import drop_near_duplicates
from tourlake.llm.steps import stored, workspace
from tourlake.llm.tokenizing import default_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence of each, and recompute ``n_chars`` if present.

    No rows are dropped. Documents that lose all their lines become empty and are deduplicated by the next stage.
    """
    deduped_df = drop_repeated_lines(docs, report_as=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item or one of its line-deduplicated variants.

    Null and empty texts never match. Duplicate rows get the same result.
    """
    return drop_contaminated(
        docs, with_line_dedup_variants(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per segment. A null text becomes a single EOS token."""
    return pack_documents(docs, default_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))

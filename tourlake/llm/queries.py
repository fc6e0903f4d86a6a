"""Job entry points for the corpus operators, called as ``job(spark, data_dir)`` on ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tourlake.llm.decontamination import find_leaks
from tourlake.llm.language_id import identify_languages, train_text_model
from tourlake.llm.line_dedup import drop_repeated_lines
from tourlake.llm.packing import pack_documents
from tourlake.llm.quality_classifier import score_documents, train_quality_model
from tourlake.llm.quality_rules import (
    POLICIES,
    compute_ablations,
    apply_policy,
    build_ledger,
    read_ledger,
    write_ledger,
)
from tourlake.llm.simhash import simhash_components
from tourlake.llm.substring_dedup import drop_repeated_passages
from tourlake.llm.token_files import read_token_store, write_token_store
from tourlake.llm.tokenizing import default_tokenizer_path
from tourlake.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout split, the third of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_scratch_path(spark, "ledger")
    write_ledger(build_ledger(read_table(spark, data_dir, "documents")), path)
    return read_ledger(spark, path)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and its filter results under the initial and current policies."""
    results = apply_policy(_materialize_ledger(spark, data_dir))
    results = results.withColumn("base_failed", ~POLICIES[1].keeps(col("failure_bits")))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    leading_cols = "doc_id", *metric_cols, "base_failed", "kept"
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule in the current policy, count the documents and words rejected by that rule alone."""
    return compute_ablations(_materialize_ledger(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_documents(
        documents, train_quality_model(documents, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language, using a text likelihood model trained on all documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return drop_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        default_tokenizer_path(PACKING_TOKENIZER),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking documents within Hamming distance 4."""
    return simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as compressed planes, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents, path, default_tokenizer_path(STORE_TOKENIZER), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)

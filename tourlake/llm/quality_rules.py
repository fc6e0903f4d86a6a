"""Rule-based quality checks, with per-document results recorded in a ledger table.

Texts are scanned once. The ledger stores their metrics and one failure bit per rule, so applying a
policy, comparing policies or running rule ablations never requires rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tourlake.llm.tasks import map_texts
from tourlake.llm.text_measures import TEXT_METRICS, measure


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Never reuse a bit: persisted ledgers depend on its meaning."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(6, "shouting", "100 * n_capital_words > 50 * n_words"),
    Rule(7, "stuffed_word", "100 * n_top_word > 30 * n_words"),
    Rule(8, "only_a_list", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "teasers", "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "garbled", "100 * n_replaced > word_chars"),
)


def rules_to_bitmask(rules: Sequence[Rule]) -> int:
    """Return the combined bitmask of ``rules``. Each rule must use a unique bit from 0 to 62."""
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(rule.mask for rule in rules)


@dataclass(frozen=True)
class Policy:
    """A filter that keeps documents failing no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: int
    fatal: Sequence[Rule]
    minor: Sequence[Rule] = ()
    tolerance: int = 1

    @property
    def rules(self) -> tuple[Rule, ...]:
        return (*self.fatal, *self.minor)

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = bit_count(
            failure_bits.bitwiseAND(rules_to_bitmask(self.minor))
        )
        passes_policy = (failure_bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )
        required_mask = rules_to_bitmask(self.rules)
        missing_rules_error = raise_error(
            f"the ledger lacks rules of policy {self.version}; evaluate them first"
        )
        return when(
            col("evaluated_bits").bitwiseAND(required_mask) == required_mask,
            passes_policy,
        ).otherwise(missing_rules_error)


POLICIES = {
    1: Policy(1, fatal=RULES[:2]),
    2: Policy(2, fatal=RULES[:5]),
    3: Policy(
        3, fatal=(*RULES[:5], RULES[6], RULES[10]), minor=(RULES[5], *RULES[7:10])
    ),
}
CURRENT_POLICY = POLICIES[3]


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` against the stored metrics and update their bits, leaving other bits unchanged."""
    mask = rules_to_bitmask(rules)
    failure_masks = [
        when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    ]
    other_bits = col("failure_bits").bitwiseAND(~mask)
    failure_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failure_masks, other_bits
    )
    evaluated_bits = col("evaluated_bits").bitwiseOR(mask)
    return ledger.withColumns(
        {"failure_bits": failure_bits, "evaluated_bits": evaluated_bits}
    )


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, all ``TEXT_METRICS``, ``failure_bits`` and ``evaluated_bits`` for each input row.

    Metrics are computed per row without a shuffle, so null ids and duplicate rows pass through. Null or
    empty text has all-zero metrics and fails ``too_short``. Long texts are not truncated. A ratio equal
    to its threshold passes. Other columns are ignored, and empty input returns no rows.
    """
    metrics_schema = ", ".join(f"{name} long" for name in TEXT_METRICS)
    metrics = map_texts(docs.sparkSession, col("text"), measure, metrics_schema).alias(
        "measures"
    )
    initial_bits = dict.fromkeys(
        ["failure_bits", "evaluated_bits"], lit(0).cast("long")
    )
    metrics_df = docs.select("doc_id", metrics).select("doc_id", "measures.*")
    return evaluate_rules(metrics_df.withColumns(initial_bits), rules)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger as Parquet. Fails if the path already exists."""
    ledger.write.parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _decode_rule_names(bits: Column, rules: Sequence[Rule]) -> Column:
    return array_compact(
        array(*(when(bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in rules))
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (names of the policy's rules that failed) and ``policy_version``."""
    bits = col("failure_bits")
    result_cols = {
        "kept": policy.keeps(bits),
        "failed_rules": _decode_rule_names(bits, policy.rules),
    }
    return ledger.withColumns({**result_cols, "policy_version": lit(policy.version)})


def _aggregate_failure_patterns(ledger: DataFrame) -> DataFrame:
    """Count documents and words per combination of failures. Reports need only these aggregates."""
    totals = count("*").alias("documents"), F.sum("n_words").alias("words")
    return ledger.groupBy("failure_bits", "evaluated_bits").agg(*totals)


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each policy rule, count failing documents and the documents and words recovered by disabling it.

    ``always_with`` lists the other rules that all of the failing documents also fail, and ``ever_with``
    those that at least one fails. An empty ledger returns no rows.
    """
    rule_structs = [
        struct(lit(rule.name).alias("rule"), lit(rule.mask).cast("long").alias("mask"))
        for rule in policy.rules
    ]
    bits, mask = col("failure_bits"), col("mask")
    fails_rule = bits.bitwiseAND(mask) != 0
    other_bits = bits.bitwiseAND(bitwise_not(mask))
    is_recovered = (policy.keeps(other_bits) & ~policy.keeps(bits)).cast("long")
    return (
        _aggregate_failure_patterns(ledger)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(fails_rule.cast("long") * col("documents")).alias(
                "failing_documents"
            ),
            F.sum(is_recovered * col("documents")).alias("regained_documents"),
            F.sum(is_recovered * col("words")).alias("regained_words"),
            _decode_rule_names(
                bit_and(when(fails_rule, other_bits)), policy.rules
            ).alias("always_with"),
            _decode_rule_names(
                bit_or(when(fails_rule, other_bits)), policy.rules
            ).alias("ever_with"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by outcome under the old (``kept_before``) and new (``kept_after``) policy."""
    bits = col("failure_bits")
    outcome_cols = old_policy.keeps(bits).alias("kept_before"), new_policy.keeps(
        bits
    ).alias("kept_after")
    totals = (F.sum(name).alias(name) for name in ("documents", "words"))
    return _aggregate_failure_patterns(ledger).groupBy(*outcome_cols).agg(*totals)

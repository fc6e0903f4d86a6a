"""The rule ledger against plain Python. The junk texts are made up for the tests."""

from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    split_on_whitespace,
)
from tourlake.llm import quality_rules as rules
from tourlake.llm import queries
from tourlake.llm.steps import stored
from tourlake.llm.text_measures import measure

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_measures(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    generator = TextGenerator(1)
    texts = [
        generator.text(50),
        generator.text(49),
        "### ".join(generator.words(80)),
        "### ".join(generator.words(30)),
        generator.text(80).upper(),
        "\n".join(f"- {generator.text(12)}" for _ in range(6)),
        "\n".join(f"- {generator.text(12)}..." for _ in range(6)),
    ]
    return stored(rules.build_ledger(make_documents_df(spark, enumerate(texts))))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aä#  \n\r\N{NO-BREAK SPACE}", max_size=40), min_size=1, max_size=5
    )
)
def test_metrics_match_brute_force(texts):
    actual = [
        tuple(row[name] for name in BASE_METRICS)
        for row in measure(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(base_measures, texts))


def test_each_edge_case_row_gets_one_metrics_row(spark):
    rows = make_edge_case_rows()
    ledger = rules.build_ledger(make_documents_df(spark, rows))
    assert_rows_equal(
        ledger.select("doc_id", *BASE_METRICS),
        [(doc_id, *base_measures(text)) for doc_id, text in rows],
    )
    assert get_physical_plan(ledger).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    ledger = rules.build_ledger(make_documents_df(spark, []))
    assert (
        rules.apply_policy(ledger).collect()
        == rules.compute_ablations(ledger).collect()
        == []
    )


@pytest.mark.parametrize(
    ("version", "kept"), [(1, [0, 2, 4, 5, 6]), (2, [0, 4, 5, 6]), (3, [0, 5])]
)
def test_each_policy_version_applies_to_same_stored_bitmask(ledger, version, kept):
    verdicts = rules.apply_policy(ledger, rules.POLICIES[version])
    assert_rows_equal(
        verdicts.filter("kept").select("doc_id"), [(doc_id,) for doc_id in kept]
    )


def test_ablation_matches_policy_with_rule_removed(ledger):
    policy = rules.CURRENT_POLICY
    report = {row.rule: row for row in rules.compute_ablations(ledger).collect()}
    for name in ("too_short", "many_symbols", "teasers", "garbled"):
        fatal, minor = (
            [rule for rule in rule_group if rule.name != name]
            for rule_group in (policy.fatal, policy.minor)
        )
        kept_count = (
            rules.apply_policy(ledger, replace(policy, fatal=fatal, minor=minor))
            .filter("kept")
            .count()
        )
        assert report[name].regained_documents == kept_count - 2
    assert report["many_symbols"][1:] == (2, 1, 80, [], ["too_short"])
    assert report["teasers"].always_with == ["only_a_list"]


def test_policy_comparison_counts_documents_per_verdict_pair(ledger):
    comparison_df = rules.compare_policies(
        ledger, rules.POLICIES[2], rules.POLICIES[3]
    ).drop("words")
    assert_rows_equal(
        comparison_df, [(False, False, 3), (True, False, 2), (True, True, 2)]
    )


def test_new_rule_requires_evaluation_but_not_source_text(ledger):
    too_long = rules.Rule(62, "too_long", "n_words > 50")
    policy = rules.Policy(4, fatal=[rules.RULES[0], too_long])
    with pytest.raises(PySparkException, match="lacks rules of policy 4"):
        rules.apply_policy(ledger, policy).collect()
    verdicts = rules.apply_policy(rules.evaluate_rules(ledger, [too_long]), policy)
    assert_rows_equal(verdicts.filter("kept").select("doc_id"), [(0,)])


def test_job_matches_reference_metrics_and_sample_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    verdicts = queries.rule_verdicts(spark, data_dir).collect()
    expected = [(doc_id, *base_measures(text)) for doc_id, text in texts.items()]
    assert_rows_equal([row[:6] for row in verdicts], expected)
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))

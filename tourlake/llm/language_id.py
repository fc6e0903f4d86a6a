"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared code | language) * P(language | host)

The text likelihood comes from byte trigram counts in labelled documents. The other two factors are
estimated from the input pages by summing text-based soft votes. The host prior is smoothed hierarchically
(host -> domain -> suffix -> global), so hosts with few pages back off to broader groups. All vote counts
are leave-one-out: a page's own vote is excluded from the counts used to classify it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tourlake.llm.arrays import LETTER, flatten_text_bytes, reduce_runs
from tourlake.llm.steps import Materializer, look_up, look_up_few, stored, workspace
from tourlake.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    slice_batches,
    text_or_empty,
)
from tourlake.llm.web_pages import (
    declared_language,
    domain_of,
    host_of,
    suffix_of,
    visible_text,
)

# These two limits cap the model size at 34 MB regardless of the corpus.
BUCKET_BITS = 15
MAX_LANGUAGES = 256

# Country-code TLDs with a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
_TLD_CONFIDENCE = 0.7
_DECLARATION_CONFIDENCE = 0.8

_NUM_BUCKETS = 1 << BUCKET_BITS
_CASE_FOLD_TABLE = np.where(LETTER, np.arange(256), 0).astype(np.uint32)
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435769)
# Each byte appears in three trigrams, and bytes within a word are correlated. Treating trigrams as
# independent evidence would let a few words outweigh every other signal.
_TRIGRAM_WEIGHT = 1 / 6
# Fraction of each text assumed to be language-neutral, such as names and codes.
_NOISE = 0.01


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each letter, and per-text offsets. Non-letters act as spaces."""
    text_bytes, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    current_bytes = _CASE_FOLD_TABLE.take(text_bytes)
    prev_bytes, next_bytes = np.zeros((2, len(text_bytes) + 1), np.uint32)
    prev_bytes[1:], next_bytes[:-1] = current_bytes, current_bytes
    prev_bytes[offsets] = next_bytes[offsets] = 0
    letter_indices = np.flatnonzero(current_bytes)
    trigrams = (prev_bytes[:-1] << 16 | current_bytes << 8 | next_bytes[1:])[
        letter_indices
    ]
    return trigrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS, np.searchsorted(
        letter_indices, offsets
    )


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of the trigram buckets. ``languages`` is sorted."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the language likelihoods for each text, normalized to sum to 1."""
        buckets, offsets = _hash_trigrams(texts)
        buckets = buckets.astype(np.intp)
        log_sums = [
            reduce_runs(np.add, row.take(buckets), offsets, np.float64)
            for row in self.log_probabilities
        ]
        log_likelihoods = np.column_stack(log_sums) * _TRIGRAM_WEIGHT
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a trigram model on the full ``text`` of each row, labelled by ``lang``. Unlabelled rows are ignored."""
    labelled_df = (
        docs.select(lower("lang"), text_or_empty("text"))
        .toDF("lang", "text")
        .filter("lang != ''")
    )
    language_rows = (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(language for (language,) in language_rows))

    def count_trigrams(batches: Batches):
        counts = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                counts,
                np.repeat(lang_indices * _NUM_BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = map_batches(
        labelled_df, count_trigrams, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - _NOISE) * frequencies + _NOISE / _NUM_BUCKETS).astype(np.float32),
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL components, declared language, text ``likelihoods`` and soft ``votes``."""

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        return list(model.likelihoods(texts))

    host = col("host")
    html = col("html")
    likelihoods = col("likelihoods")
    # Uniform likelihoods carry no information, so those texts contribute no votes.
    is_informative = (array_max(likelihoods) > array_min(likelihoods)).cast("double")
    votes = transform(likelihoods, lambda likelihood: likelihood * is_informative)
    return pages.select(
        "page_id",
        host_of(col("url")).alias("host"),
        declared_language(html).alias("declared"),
        map_texts(
            pages.sparkSession, visible_text(html), score_texts, "array<double>"
        ).alias("likelihoods"),
    ).withColumns(
        {"domain": domain_of(host), "suffix": suffix_of(host), "votes": votes}
    )


def _sum_votes(num_languages: int) -> Column:
    """Sum ``votes`` element-wise. Decimal addition is order-independent, so the priors are deterministic."""
    sums = (
        F.sum(col("votes")[i].cast("decimal(8,7)")).cast("double")
        for i in range(num_languages)
    )
    return array(*sums)


def _leave_one_out_votes(level: str) -> Column:
    """Return the vote totals for ``level`` excluding the current page, or zeros if its group key is null."""
    totals = coalesce(f"{level}_votes", "votes")
    return zip_with(
        totals, "votes", lambda total, page_vote: greatest(total - page_vote, lit(0.0))
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return zip_with(
            values,
            array_repeat(total, size(values)),
            lambda value, divisor: value / divisor,
        )

    return transform(array(weights), normalize)[0]


def _host_prior(lang_codes: Column, strength: float) -> Column:
    """Compute the host prior, smoothing each level with ``strength`` pseudo-counts from its parent's prior."""
    tld_pairs = ((tld, code) for code, tlds in TLDS_BY_LANGUAGE.items() for tld in tlds)
    lang_by_tld = create_map(*(lit(item) for pair in tld_pairs for item in pair))
    tld_lang = try_element_at(lang_by_tld, substring_index("suffix", ".", -1))
    global_prior = _normalize_weights(
        transform(_leave_one_out_votes("all"), lambda votes: votes + 1)
    )
    odds = _TLD_CONFIDENCE / (1 - _TLD_CONFIDENCE)
    tld_boosts = transform(
        lang_codes, lambda code: when(code == tld_lang, odds).otherwise(0.0)
    )
    prior = _normalize_weights(
        zip_with(global_prior, tld_boosts, lambda prob, boost: prob + boost)
    )
    for level in ("suffix", "domain", "host"):
        prior = _normalize_weights(
            zip_with(
                _leave_one_out_votes(level),
                prior,
                lambda votes, prob: votes + strength * prob,
            )
        )
    return prior


def _declaration_likelihoods(lang_codes: Column, strength: float) -> Column:
    """Estimate P(declared code | language) among pages that declare a code. Use 1 if the page declares none."""
    declared = col("declared")
    error_prob = (1 - _DECLARATION_CONFIDENCE) / size(lang_codes)

    def smooth_votes(votes: Column, code: Column) -> Column:
        return votes + strength * (
            error_prob + (code == declared).cast("int") * _DECLARATION_CONFIDENCE
        )

    def to_likelihood(votes: Column, total: Column) -> Column:
        return when(declared.isNull(), 1.0).otherwise(votes / (total + strength))

    return zip_with(
        zip_with(_leave_one_out_votes("declared"), lang_codes, smooth_votes),
        _leave_one_out_votes("declaring"),
        to_likelihood,
    )


def _with_group_votes(
    signals_df: DataFrame, num_languages: int, materialize: Materializer
) -> DataFrame:
    """Add the vote totals of every group that each page belongs to."""
    joined_df = signals_df
    vote_sum = _sum_votes(num_languages)
    join_by_level = {
        "host": look_up,
        "domain": look_up,
        "suffix": look_up_few,
        "declared": look_up_few,
    }
    for level, join in join_by_level.items():
        totals_df = (
            signals_df.dropna(subset=[level])
            .groupBy(level)
            .agg(vote_sum.alias(f"{level}_votes"))
        )
        joined_df = join(joined_df, materialize(totals_df), level, "left")
    global_votes = dict(
        signals_df.groupBy(col("declared").isNotNull()).agg(vote_sum).collect()
    )
    declaring, non_declaring = (
        np.array(global_votes.get(key, [0.0] * num_languages)) for key in (True, False)
    )
    return joined_df.withColumns(
        {"all_votes": lit(declaring + non_declaring), "declaring_votes": lit(declaring)}
    )


def identify_languages(
    pages: DataFrame, model: TextModel, strength: float = 5.0
) -> DataFrame:
    """Return ``page_id``, the predicted ``lang``, its ``probability`` and per-signal predictions for each page.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The output also has ``text_lang``, ``declared_lang``,
    ``prior_lang``, ``host``, and the full ``posterior`` as a map. ``strength`` is the weight of a prior, as a
    pseudo-count of pages. The HTML is scanned once and only a few numbers per page are shuffled, so a
    skewed host, even one with a third of all pages, adds no extra cost.

    Pages that are null, empty or contain no letters have no ``text_lang`` and are classified from the other
    signals. A null or unparseable URL has no host and falls back to the global prior. Long pages are not
    truncated. Ties are broken alphabetically by language code. Null ids and duplicate rows are counted and
    preserved. Other columns are ignored, and empty input returns no rows. If the model has no languages,
    every page is labelled ``und``.
    """
    model = (
        model
        if model.languages
        else TextModel(("und",), np.zeros((1, _NUM_BUCKETS), np.float32))
    )
    lang_codes = lit(list(model.languages))

    def argmax_language(col_name: str) -> Column:
        return get(
            lang_codes, (array_position(col_name, array_max(col_name)) - 1).cast("int")
        )

    with workspace(pages.sparkSession, "language-id") as materialize:
        signals_df = _with_group_votes(
            materialize(_extract_language_signals(pages, model)),
            len(model.languages),
            materialize,
        )
        signals_df = signals_df.withColumn("prior", _host_prior(lang_codes, strength))
        joint_probs = col("prior")
        for factor in (
            col("likelihoods"),
            _declaration_likelihoods(lang_codes, strength),
        ):
            joint_probs = zip_with(
                joint_probs, factor, lambda left, right: left * right
            )
        return stored(
            signals_df.withColumn("posterior", _normalize_weights(joint_probs)).select(
                "page_id",
                argmax_language("posterior").alias("lang"),
                array_max("posterior").alias("probability"),
                when(array_max("votes") > 0, argmax_language("votes")).alias(
                    "text_lang"
                ),
                col("declared").alias("declared_lang"),
                argmax_language("prior").alias("prior_lang"),
                "host",
                map_from_arrays(lang_codes, "posterior").alias("posterior"),
            )
        )

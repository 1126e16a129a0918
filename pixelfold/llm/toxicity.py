"""Grade toxicity by cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds divide the scores into grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``. Features are all the words of a text and their
stems, so that unseen inflections of an insult also count. They are hashed into a fixed-width
vector with no feature selection; instead, less informative buckets are regularised more strongly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from pixelfold.llm.arrays import list_array, hash64, counts_to_row_indices
from pixelfold.llm.frames import sample_by_hash, null_to_empty
from pixelfold.llm.linear import SPARSE_TYPE, RowBlocks, SparseRows, minimise, sigmoid
from pixelfold.llm.words import Words, count_per_text, split_words, make_text_udf
from pixelfold.runtime.scratch import materialize_to_parquet

HASH_BUCKETS = 1 << 18

# One extra feature after the hash buckets holds the text length.
_NUM_FEATURES = HASH_BUCKETS + 1

# Lengths, in bytes, of the word prefixes used as stems.
_STEM_BYTES = (4, 5, 7)

# A bucket's evidence is the z-score of its texts' mean grade against the overall mean.
# Its weight's prior scale is 0.5 at this z-score and falls to the minimum with no evidence.
_HALF_EVIDENCE = 4.0
_MIN_PRIOR_SCALE = 0.01

# MinHash LSH: texts are near-duplicates if all their hashes match in at least one band.
_BANDS, _BAND_HASHES = 4, 8

# Approximate loss curvature per text for a fitted model. Affects convergence, not the optimum.
_TEXT_CURVATURE = 2e-4

# Feature vectors are collected in pages covering about this many bytes of text.
_FETCH_BYTES = 16 << 20

_GRADED_TYPE = (
    "struct<severity:double,grade:double,toxic:boolean,probabilities:array<double>>"
)


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights (hash buckets and length), the grades and the thresholds between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text in a slice."""
        scores = _vectorize_texts(texts).scores(self.weights)
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    sample_size: int = 50_000,
    penalty: float = 0.3,
) -> OrdinalModel:
    """Fit a model to the numeric ``grade`` column of ``labels``, with any number of levels.

    The model is fitted on at most ``sample_size`` distinct labelled texts, sampled by hash after
    deduplication. ``penalty`` is the L2 regularisation strength for the most informative features.

    Labels with a null id or grade, or with no matching document, are ignored. If a text has several
    labels, the highest is used. With a single grade the model always predicts that grade, and with
    no labels it predicts 0.
    """
    valid_labels = labels.select(
        "doc_id", col(grade).cast("double").alias("grade")
    ).dropna()
    features, grade_batches = RowBlocks(), []
    for table in _fetch_vectors(
        _sample_distinct_texts(docs, valid_labels, sample_size)
    ):
        features.extend(table["vector"])
        grade_batches.append(table["grade"].to_numpy())
    grades, levels = np.unique(np.concatenate(grade_batches), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            np.zeros(_NUM_FEATURES), np.append(grades, 0.0)[:1], np.zeros(0)
        )
    weights, thresholds = _fit_cumulative_link(
        features, levels, penalty / _estimate_prior_scales(features, levels) ** 2
    )
    return OrdinalModel(weights, grades, thresholds)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Return ``doc_id, severity, grade, toxic, probabilities`` for every row, without a shuffle.

    ``severity`` is the expected grade and ``grade`` is the median; a text is toxic if its median is
    above the lowest grade. A null or empty text is scored as a text with no words. Rows are graded
    independently, regardless of id, and other columns are ignored.
    """
    num_levels = len(model.grades)

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        median_level = (probs.cumsum(axis=1) < 0.5).sum(axis=1)
        columns = {
            "severity": probs @ model.grades,
            "grade": model.grades[median_level],
            "toxic": median_level > 0,
            "probabilities": list_array(
                probs.ravel(), np.arange(len(texts) + 1) * num_levels
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    prediction = make_text_udf(docs.sparkSession, predict_batch, _GRADED_TYPE)("text")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample distinct texts as ``digest, grade, text``. Only the sampled texts are shuffled."""
    digest = unhex(sha2(null_to_empty("text"), 256))
    labels = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    by_digest = (
        docs.select("doc_id", digest.alias("digest"))
        .join(labels, "doc_id")
        .groupBy("digest")
    )
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade")
    )
    sampled_keys = sample_by_hash(
        materialize_to_parquet(deduplicated, "graded-texts"), sample_size
    )
    sampled_keys = broadcast(sampled_keys.orderBy("lot").limit(sample_size))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_keys, "doc_id")
        .filter(digest == col("digest"))
    )
    sample = texts.groupBy("digest", "grade").agg(F.max("text").alias("text"))
    return materialize_to_parquet(sample, "graded-sample")


def _fetch_vectors(sample: DataFrame) -> Iterator[pa.Table]:
    """Yield pages of each text's ``grade`` and ``vector``, in an order independent of storage."""
    spark = sample.sparkSession
    vectorize = make_text_udf(
        spark, lambda texts: _vectorize_texts(texts).to_arrow(), SPARSE_TYPE
    )
    num_pages = (
        sample.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _FETCH_BYTES + 1
    for page in range(num_pages):
        page_df = sample.filter(pmod(xxhash64("digest"), lit(num_pages)) == page)
        table = page_df.select(
            "digest", "grade", vectorize("text").alias("vector")
        ).toArrow()
        yield table.sort_by("digest")


def _count_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_indices = [words.owners]
    hashes = [words.hashes]
    for size in _STEM_BYTES:
        has_stem = words.lengths > size
        text_indices.append(words.owners[has_stem])
        hashes.append(hash64(words.heads(size)[has_stem], size))
    return count_per_text(
        np.concatenate(text_indices), np.concatenate(hashes), len(words.counts)
    )


def _vectorize_texts(texts: pa.Array) -> SparseRows:
    """Return log-scaled feature counts and text length; the length controls for chance matches."""
    words = split_words(texts)
    hashes, counts, offsets = _count_features(words)
    buckets = (hashes % np.uint64(HASH_BUCKETS)).astype(np.int64)
    columns = np.insert(buckets, offsets[1:], HASH_BUCKETS)
    counts = np.insert(counts, offsets[1:], words.counts)
    return SparseRows(
        len(texts),
        counts_to_row_indices(np.diff(offsets) + 1),
        columns,
        np.log1p(counts),
    )


def _estimate_prior_scales(features: RowBlocks, levels: np.ndarray) -> np.ndarray:
    """Estimate the prior scale of each weight, up to 1 for the most informative features.

    With a uniform L2 penalty the model would overfit on the many ordinary words instead of learning
    the few insults. Near-duplicates are down-weighted to count as one sample, since they are not
    independent evidence.
    """
    sample_weights = 1 / _estimate_near_duplicate_counts(features, levels)
    deviations = levels - np.average(levels, weights=sample_weights)
    null_variance = features.totals(sample_weights, _NUM_FEATURES) * np.average(
        deviations**2, weights=sample_weights
    )
    z_squared = features.totals(
        sample_weights * deviations, _NUM_FEATURES
    ) ** 2 / np.where(null_variance > 0, null_variance, 1)
    prior_scales = np.maximum(
        z_squared / (z_squared + _HALF_EVIDENCE**2), _MIN_PRIOR_SCALE
    )
    prior_scales[HASH_BUCKETS] = 1
    return prior_scales


def _estimate_near_duplicate_counts(
    features: RowBlocks, levels: np.ndarray
) -> np.ndarray:
    """Estimate each text's number of near-duplicates with the same grade, including itself."""
    columns = np.arange(_NUM_FEATURES, dtype=np.uint64)
    duplicate_counts = np.ones(len(levels))
    for salts in np.arange(_BANDS * _BAND_HASHES).reshape(_BANDS, -1) + 1:
        band_hashes = levels.astype(np.uint64)
        for salt in salts:
            band_hashes = hash64(band_hashes + features.least(hash64(columns, salt)))
        _, group_ids, group_sizes = np.unique(
            band_hashes, return_inverse=True, return_counts=True
        )
        duplicate_counts = np.maximum(duplicate_counts, group_sizes[group_ids])
    return duplicate_counts


def _fit_cumulative_link(
    features: RowBlocks, levels: np.ndarray, l2_penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised log-likelihood, which is concave where the thresholds are ordered."""
    # Precondition the weights to roughly equal curvature so the optimiser converges faster.
    scales = (
        l2_penalties
        + _TEXT_CURVATURE * features.totals(np.ones(len(levels)), _NUM_FEATURES, 2)
    ) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_NUM_FEATURES] * scales
        thresholds = np.concatenate([[-np.inf], params[_NUM_FEATURES:], [np.inf]])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = features.scores(weights)
        gap = np.diff(thresholds)[levels]
        upper = thresholds[levels + 1] - scores
        lower = thresholds[levels] - scores
        losses = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
        )
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_upper = -sigmoid(-upper) - gap_term
        grad_lower = sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_weights = (
            features.totals(-grad_upper - grad_lower, _NUM_FEATURES, 1)
            + l2_penalties * weights
        )
        return losses.sum() + l2_penalties @ weights**2 / 2, np.concatenate(
            [grad_weights * scales, grad_thresholds]
        )

    cum_probs = np.bincount(levels).cumsum()[:-1] / len(levels)
    fitted_params = minimise(
        objective,
        np.concatenate([np.zeros(_NUM_FEATURES), np.log(cum_probs / (1 - cum_probs))]),
    )
    return fitted_params[:_NUM_FEATURES] * scales, fitted_params[_NUM_FEATURES:]

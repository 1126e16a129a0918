"""Classify documents as clean or low quality using weak supervision instead of manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation over the vote
pattern counts estimates each labeller's accuracy (Dawid and Skene, 1979), which gives every
document a probability of being clean. These soft labels train a linear classifier on hashed
features, which also scores the documents on which the labellers abstain.

Each defect type is a separate class. With a single low-quality class, the labellers for the most
common defect would agree so strongly that all the others would appear inaccurate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelfold.llm import labellers
from pixelfold.llm.arrays import hash64, counts_to_row_indices
from pixelfold.llm.frames import sample_by_hash
from pixelfold.llm.linear import SPARSE_TYPE, SparseRows, minimise, sigmoid
from pixelfold.llm.words import (
    TOKEN_TRANSLATION,
    count_per_text,
    split_words,
    make_text_udf,
)

HASH_BUCKETS = 1 << 14

# Marks the labellers that detect each class's defect. The first class is for clean documents.
_CLASS_LABELLER_MASK = np.equal.outer(
    ["", *labellers.DEFECT_TYPES],
    [labeller.fault for labeller in labellers.LABELLERS.values()],
)

# Pseudo-counts of accept and reject votes per class. They keep each class identifiable when the
# corpus has few or no documents of that class.
_PRIOR_VOTES = np.where(_CLASS_LABELLER_MASK, [[[1.0]], [[9.0]]], [[[2.0]], [[2.0]]])
_PRIOR_VOTES[:, 0] = [[99.0], [1.0]]

# Fixed classifier intercept in log odds. It is positive so that texts are clean by default.
_BIAS = 2.0

# Tokens up to this many bytes, mostly function words and symbols, are used as literal features.
_LITERAL_BYTES = 2

# Added to the token count to smooth frequencies, so that very short texts are weak evidence.
_PADDING_TOKENS = 20


@dataclass(frozen=True)
class LabelModel:
    """Class priors (clean class first) and each labeller's reject rate per class."""

    shares: np.ndarray
    reject_rates: np.ndarray

    @property
    def accuracy_on_clean(self) -> np.ndarray:
        """Each labeller's accuracy on clean documents."""
        return 1 - self.reject_rates[0]

    @property
    def accuracy_on_junk(self) -> np.ndarray:
        """Each labeller's accuracy on low-quality documents, across all defect types."""
        return np.average(self.reject_rates[1:], axis=0, weights=self.shares[1:])

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities, one row per vote pattern."""
        accepts, rejects = labellers.unpack_votes(patterns)
        log_likelihood = (
            accepts @ np.log1p(-self.reject_rates).T
            + rejects @ np.log(self.reject_rates).T
        )
        joint = self.shares * np.exp(log_likelihood)
        return joint / joint.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """The label model and the weights of the linear classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents.

    Only the vote pattern counts are collected to the driver: at most 3 ** labellers rows.
    """
    vote_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(labellers.compute_vote_patterns(texts)),
        "bigint",
    )
    pattern_counts = (
        docs.select(vote_udf("text").alias("pattern"))
        .groupBy("pattern")
        .count()
        .toArrow()
    )
    patterns, counts = (
        column.to_numpy() for column in pattern_counts.sort_by("pattern").columns
    )
    return estimate_accuracies(patterns, counts)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation until the soft labels converge. Abstentions are ignored."""
    votes = np.stack(labellers.unpack_votes(patterns))
    # Initialise patterns with two or more rejections to the rejecting labellers' defect types.
    is_low_quality = votes[1].sum(axis=1, keepdims=True) >= 2
    posteriors = np.hstack(
        [
            ~is_low_quality,
            is_low_quality * (votes[1].astype(float) @ _CLASS_LABELLER_MASK[1:].T),
        ]
    )
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    while True:
        expected_counts = posteriors.T * counts
        accept_counts, reject_counts = expected_counts @ votes + _PRIOR_VOTES
        class_sizes = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_sizes / class_sizes.sum(),
            reject_counts / (accept_counts + reject_counts),
        )
        posteriors, previous = model.posterior(patterns), posteriors
        if counts @ np.abs(posteriors - previous)[:, 0] <= 1e-6 * counts.sum():
            return model


def fit_quality(
    docs: DataFrame, sample_size: int = 20_000, l2_penalty: float = 0.01
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``sample_size`` of them.

    Documents are sampled by a hash of id and text, and those without votes are excluded.
    ``l2_penalty`` is the regularisation strength for the classifier's weights. A model fitted
    without any votes accepts every non-blank text.
    """
    label_model = fit_label_model(docs)

    def build_examples(texts: pa.Array) -> pa.Array:
        columns = {
            "pattern": labellers.compute_vote_patterns(texts),
            "vector": _vectorize_texts(texts).to_arrow(),
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = f"struct<pattern:bigint,vector:{SPARSE_TYPE}>"
    example_col = make_text_udf(docs.sparkSession, build_examples, return_type)(
        "text"
    ).alias("example")
    sampled_docs = sample_by_hash(docs.select("doc_id", "text"), sample_size)
    training_data = (
        sampled_docs.select("lot", example_col)
        .select("lot", "example.*")
        .dropDuplicates(["lot"])
    )
    training_data = (
        training_data.filter(col("pattern") > 0)
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )
    features = SparseRows.from_arrow(training_data["vector"])
    soft_labels = label_model.posterior(training_data["pattern"].to_numpy())[:, 0]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.scores(weights) + _BIAS
        loss = (
            np.logaddexp(0, logits) - soft_labels * logits
        ).sum() + l2_penalty / 2 * weights @ weights
        return (
            loss,
            features.gradient(sigmoid(logits) - soft_labels, HASH_BUCKETS)
            + l2_penalty * weights,
        )

    return QualityModel(label_model, minimise(objective, np.zeros(HASH_BUCKETS)))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, quality, kept`` for every row, without a shuffle.

    ``quality`` is the probability that the whole text is clean, or 0 for null, empty or blank text.
    Rows are scored independently regardless of id, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _quality_score(docs.sparkSession, model).alias("quality")
    )
    return scored.withColumn("kept", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as kept, preserving all columns."""
    return docs.filter(_quality_score(docs.sparkSession, model) >= threshold)


def _quality_score(spark: SparkSession, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        features = _vectorize_texts(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        return pa.array(sigmoid(features.scores(model.weights) + _BIAS) * has_words)

    return make_text_udf(spark, score_batch, "double")("text")


def _vectorize_texts(texts: pa.Array) -> SparseRows:
    """Return each text's relative frequencies of hashed token shapes and short literal tokens."""
    tokens = split_words(texts, TOKEN_TRANSLATION)
    is_short = tokens.lengths <= _LITERAL_BYTES
    token_features = labellers.extract_token_features(tokens)
    hashes = [
        hash64(feature.astype(np.uint64), salt)
        for salt, feature in enumerate(token_features, 1)
    ]
    hashes, counts, offsets = count_per_text(
        np.concatenate(
            [tokens.owners] * len(token_features) + [tokens.owners[is_short]]
        ),
        np.concatenate([*hashes, tokens.hashes[is_short]]),
        len(texts),
    )
    rows = counts_to_row_indices(np.diff(offsets))
    columns = (hashes % np.uint64(HASH_BUCKETS)).astype(np.int64)
    return SparseRows(
        len(texts), rows, columns, counts / (tokens.counts[rows] + _PADDING_TOKENS)
    )

"""A toxicity classifier trained to be insensitive to mentions of identity terms.

The model is a logistic regression with counterfactual logit pairing (Garg et al., 2019): each labelled text that
contains an identity term is also rewritten with other identity terms, and any change in its score is penalised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import fingerprints, segment_ids
from clicktide.llm.minhash import MinHash
from clicktide.llm.runtime import (
    Columns,
    materialize_step,
    text_bytes,
    with_text_block_columns,
)
from clicktide.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    list_lengths,
    to_list_array,
    text_blocks,
)
from clicktide.storage import scratch_folder

# Neutral terms for groups of people. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# A feature's prior weight grows with its log ratio once it is about twelve times as common in toxic texts.
_PRIOR_ONSET = 2.5
_PRIOR_SLOPE = 1.5
_PRIOR_BIAS = -3.0

_VECTOR_TYPE = "array<struct<feature:int,value:float>>"
_STEM_BYTES = range(3, 9)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class ToxicityModel(NamedTuple):
    """Logistic regression weights and bias. Each feature is the hash of a word or of a 3- to 8-byte word prefix."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def curvature_bound(self, row_weights: np.ndarray | float) -> np.ndarray:
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_weights * abs_matrix.times(np.ones(self.shape[1]))
        )

    def as_lists(self) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [self.columns, self.values], ["feature", "value"]
        )
        return to_list_array(
            np.searchsorted(self.rows, np.arange(self.shape[0] + 1)), entries
        )


def _vectorize(
    block: TextBlock, features: np.ndarray | None = None
) -> tuple[_SparseMatrix, pa.Array]:
    """Return a sparse text-by-feature matrix and its feature hashes, which default to all features in the block.

    Values are log-scaled term counts, weighted up to about three times higher in short texts, where each word
    carries more signal.
    """
    words = block.words(ALPHANUMERIC)
    vocabulary = pa.array(words.hashes()).dictionary_encode()
    word_ids = vocabulary.indices.to_numpy()
    occurrence_indices = np.empty(len(vocabulary.dictionary), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices]
    lengths = (words.ends - words.starts)[occurrence_indices]
    stem_hashes = (
        ~fingerprints(words.data, starts, np.minimum(lengths, size))
        for size in _STEM_BYTES
    )
    too_short = np.concatenate([lengths < size for size in (0, *_STEM_BYTES)])
    hashes = pa.array(
        np.concatenate([vocabulary.dictionary.to_numpy(), *stem_hashes]).view(np.int64),
        mask=too_short,
    )
    feature_hashes = (
        hashes.drop_null().unique() if features is None else pa.array(features)
    )
    feature_ids = (
        pc.index_in(hashes, feature_hashes)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_BYTES) + 1, len(occurrence_indices))
    )
    matched_indices = np.flatnonzero((feature_ids.max(axis=0) >= 0)[word_ids])
    coords = (
        segment_ids(words.counts)[matched_indices] << 32
        | feature_ids[:, word_ids[matched_indices]]
    )
    coords, counts = np.unique(coords[coords >= 0], return_counts=True)
    values = (
        np.log2(1 + counts) * (100 / words.counts.clip(20, 2_000))[coords >> 32] ** 0.25
    )
    return (
        _SparseMatrix(
            coords >> 32, coords & 0xFFFFFFFF, values, (len(block), len(feature_hashes))
        ),
        feature_hashes,
    )


def generate_counterfactuals(
    text: bytes, term_lookup: dict[bytes, tuple[Sequence[bytes], int]], count: int
) -> list[bytes]:
    """Return ``count`` lowercased variants of a text, with each identity term replaced by another from its group.

    The result is empty if the text has no identity terms.
    """
    text = text.lower()
    if term_lookup.keys().isdisjoint(_WORD.findall(text)):
        return []

    def swap_term(word: bytes, shift: int) -> bytes:
        group, index = term_lookup.get(word, ((word,), 0))
        return group[(index + 1 + shift % max(len(group) - 1, 1)) % len(group)]

    base_shift = zlib.crc32(text)
    return [
        _WORD.sub(lambda match: swap_term(match[0], base_shift + i), text)
        for i in range(count)
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by label and minimum shingle hash, so duplicates do not make their words look predictive."""

    def min_shingle_hash(block: TextBlock) -> Columns:
        return [
            [
                shingles[:1].view(np.int64).sum()
                for shingles in MinHash().shingle_sets(block)
            ]
        ]

    hashed_examples = with_text_block_columns(
        examples, "family bigint", min_shingle_hash
    )
    return (
        hashed_examples.groupBy("family", "label")
        .agg(F.max("text").alias("text"))
        .drop("family")
    )


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, block in text_blocks(batch["text"]):
            vectors, features = _vectorize(block)
            labels = batch["label"][row_slice].to_numpy()[vectors.rows]
            counts = [
                np.bincount(vectors.columns[labels == label], minlength=len(features))
                for label in (0, 1)
            ]
            yield pa.record_batch([features, *counts], ["feature", "clean", "toxic"])


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features whose toxic rate has the highest z-score relative to the base rate.

    Return their hashes and the log ratios of their frequency in toxic versus clean examples.
    """
    base_rate = (
        examples.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    counts = examples.mapInArrow(
        _document_frequencies, "feature bigint, clean bigint, toxic bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    scaled_z_score = (toxic - base_rate * (clean + toxic)) / F.sqrt(clean + toxic)
    log_ratio = F.log((toxic / base_rate + 2) / (clean / (1 - base_rate) + 2))
    candidates = totals.filter(
        (toxic > 1) & (toxic / base_rate > 2 * clean / (1 - base_rate))
    )
    top_features = (
        candidates.orderBy(scaled_z_score.desc(), "feature")
        .limit(max_features)
        .select("feature", log_ratio)
        .collect()
    )
    return np.array([row[0] for row in top_features], np.int64), np.array(
        [row[1] for row in top_features]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(
    examples: pa.Table,
    log_ratios: np.ndarray,
    pairing: float,
    shrinkage: float,
    num_iterations: int = 1_500,
) -> np.ndarray:
    """Minimise log loss, pairing penalty and L2 distance from a prior with Nesterov accelerated gradient descent.

    Abusive words tend to co-occur, so log loss alone would split the weight among them. The prior gives a feature that
    is almost absent from clean texts enough weight to matter on its own. The last returned weight is the bias.
    """
    num_features = len(log_ratios)
    labels = examples["label"].to_numpy()
    vectors, counterfactuals = (
        examples[name].combine_chunks() for name in ("vector", "swapped")
    )

    def to_entries(
        vector_lists: pa.Array, sign: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        columns, values = (
            field.to_numpy() for field in vector_lists.flatten().flatten()
        )
        return segment_ids(list_lengths(vector_lists)) << 32 | columns, sign * values

    def sum_entries(
        num_rows: int, *parts: tuple[np.ndarray, np.ndarray]
    ) -> _SparseMatrix:
        coords, values = map(np.concatenate, zip(*parts))
        coords, inverse = np.unique(coords, return_inverse=True)
        return _SparseMatrix(
            coords >> 32,
            coords & 0xFFFFFFFF,
            np.bincount(inverse, values),
            (num_rows, num_features + 1),
        )

    design_matrix = sum_entries(
        len(labels),
        to_entries(vectors),
        (np.arange(len(labels)) << 32 | num_features, np.ones(len(labels))),
    )
    source_rows = segment_ids(list_lengths(counterfactuals))
    pair_diffs = sum_entries(
        len(source_rows),
        to_entries(vectors.take(source_rows)),
        to_entries(counterfactuals.flatten(), -1),
    )
    pair_weights = 2 * pairing / list_lengths(counterfactuals)[source_rows]

    prior = np.append(
        _PRIOR_SLOPE * np.maximum(log_ratios - _PRIOR_ONSET, 0), _PRIOR_BIAS
    )
    l2_strength = np.append(np.full(num_features, shrinkage), 0.01)
    step_size = 1 / (
        design_matrix.curvature_bound(1 / 4)
        + pair_diffs.curvature_bound(pair_weights)
        + l2_strength
    )
    weights = lookahead = prior
    for iteration in range(num_iterations):
        gradient = design_matrix.transposed_times(
            _sigmoid(design_matrix.times(lookahead)) - labels
        ) + l2_strength * (lookahead - prior)
        gradient += pair_diffs.transposed_times(
            pair_weights * pair_diffs.times(lookahead)
        )
        prev_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    num_counterfactuals: int = 3,
    shrinkage: float = 0.3,
    max_examples: int = 30_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value in ``labels``.

    At most ``max_examples`` are used, sampled by a hash of their id. Spark counts their features and selects the
    ``max_features`` most predictive; only those sparse vectors are collected to the driver for fitting. ``pairing``
    weights the squared logit difference over ``num_counterfactuals`` variants relative to the log loss, and
    ``shrinkage`` sets the strength of regularisation towards the prior.

    Null labels and ids are ignored. Duplicate ids are reduced to their maximum label and maximum text. If there are
    no labelled documents, the model gives every text a low score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    )
    # Pre-filter by hash so that each task does not have to send its own full top-N for the limit.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() <= 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    term_groups = [
        [term.encode().lower() for term in group] for group in identity_terms
    ]
    term_lookup = {
        term: (group, index)
        for group in term_groups
        for index, term in enumerate(group)
    }

    with scratch_folder(documents.sparkSession, "toxicity-fit") as scratch:
        examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        examples = materialize_step(
            _deduplicate_examples(examples), "examples", scratch
        )
        features, log_ratios = _select_features(examples, max_features)

        def vectorize_examples(block: TextBlock) -> Columns:
            counterfactuals = pa.array(
                [
                    generate_counterfactuals(text, term_lookup, num_counterfactuals)
                    for text in block.texts
                ],
                pa.list_(pa.binary()),
            )
            counterfactual_vectors = _vectorize(
                TextBlock(counterfactuals.flatten().to_pylist()), features
            )[0].as_lists()
            return _vectorize(block, features)[0].as_lists(), to_list_array(
                counterfactuals.offsets.to_numpy(), counterfactual_vectors
            )

        vectorized = with_text_block_columns(
            examples,
            f"vector {_VECTOR_TYPE}, swapped array<{_VECTOR_TYPE}>",
            vectorize_examples,
        )
        training_table = (
            vectorized.withColumn("order", F.xxhash64("text", "label"))
            .drop("text")
            .toArrow()
        )
    weights = _fit(training_table.sort_by("order"), log_ratios, pairing, shrinkage)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full text. Null or empty texts get ``sigmoid(bias)``."""

    def score_block(block: TextBlock) -> Columns:
        vectors, _ = _vectorize(block, model.features)
        return [_sigmoid(model.bias + vectors.times(model.weights))]

    return with_text_block_columns(documents, "score double", score_block)

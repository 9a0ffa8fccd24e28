"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labeled good or bad. Unary potentials use the features of the line and its two neighbors,
and transition potentials link adjacent labels. Forward-backward gives each line's marginal probability of being
good, and the document score is the length-weighted mean of those marginals.

Features capture shape and repetition rather than vocabulary, so one model covers all space-delimited languages.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from medalshift.functions.solver import Loss, minimize
from medalshift.llm.arrays import (
    get_bytes_and_offsets,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from medalshift.llm.chains import Expectations, TimeMajorOrder, forward_backward
from medalshift.llm.frames import with_kernel_columns, sanitize_text
from medalshift.llm.words import byte_class, split_words
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

# Byte classes whose per-line ratio is a feature: uppercase letters, digits, prose punctuation, "!" or "?", and symbols.
BYTE_KINDS = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:'\"()-]",
        rb"[!?]",
        rb"[#$%&*+/<=>@\[-`{-~]",
    )
]
SENTENCE_ENDS = np.frombuffer(byte_class(rb"[.?\"]"), bool)
FEATURES = len(BYTE_KINDS) + 7
# Each line's input vector holds its own features, those of its two neighbors, and a bias term.
INPUTS = 3 * FEATURES + 1
BAD, GOOD = range(2)
MAX_LOG_ODDS = 30.0

# Labels are per document. Training chains cycle through these document counts, so the model sees both single
# documents, as it does at inference time, and transitions between good and bad lines.
DOCUMENTS_PER_CHAIN = (1, 1, 2)
TOLERANCE = 1e-4
MAX_EVALUATIONS = 300

RESULT = "score double, lines array<struct<number: int, good: double>>"


class LineModel(NamedTuple):
    """CRF parameters: feature scaling statistics, ``weights`` for the good label, and transition log potentials."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


UNDECIDED = LineModel(
    np.zeros(FEATURES), np.ones(FEATURES), np.zeros(INPUTS), np.zeros((2, 2))
)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF, labeling each line with its document's ``quality`` (1 or 0) from ``labels``, joined on ``doc_id``.

    Maximizes the conditional log-likelihood with L2 regularization of strength ``penalty``. Training uses a sample
    ordered by the hash of ``doc_id`` and capped at ``max_documents`` documents and ``max_lines`` total lines.

    Null and unmatched labels are ignored. Conflicting labels resolve to the lower value, and documents are
    deduplicated by ID. Unless both classes remain, returns ``UNDECIDED``, which scores every line 0.5.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels_df = valid_labels_df.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = materialize_as_parquet(
        matched_labels_df.orderBy(*hash_order).limit(max_documents)
    )
    texts = lookup(
        documents.select("doc_id", sanitize_text().alias("text")),
        sampled_labels_df,
        ["doc_id"],
        "inner",
    )
    features_df = with_kernel_columns(
        texts,
        [col("text")],
        _extract_feature_lists,
        "n_lines long, features array<float>",
    )
    features_df = features_df.filter(col("n_lines").between(1, max_lines)).groupBy(
        "doc_id", "quality"
    )
    features_df = materialize_as_parquet(
        features_df.agg(F.max(struct("n_lines", "features")).alias("lines"))
    )
    running_totals_df = features_df.select(
        "doc_id",
        F.sum("lines.n_lines").over(Window.orderBy(*hash_order)).alias("lines_so_far"),
    )
    within_limit_df = running_totals_df.filter(col("lines_so_far") <= max_lines)
    sample = (
        features_df.join(within_limit_df, "doc_id")
        .select("lines_so_far", "quality", "lines.*")
        .toArrow()
    )

    sample = sample.sort_by("lines_so_far")
    doc_labels = sample["quality"].to_numpy().astype(np.int64)
    lengths = sample["n_lines"].to_numpy()
    if len(set(doc_labels)) < 2:
        return UNDECIDED
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, FEATURES)
    )
    chain_starts = lengths_to_offsets(np.resize(DOCUMENTS_PER_CHAIN, len(lengths)))
    chain_lengths = np.add.reduceat(lengths, chain_starts[chain_starts < len(lengths)])
    return fit_chains(features, np.repeat(doc_labels, lengths), chain_lengths, penalty)


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``lines`` columns, computed from each row's ``text`` without a shuffle.

    ``lines`` holds the 1-based ``number`` of each non-blank line and its probability of being ``good``.
    Null, empty or blank texts have no lines and score 0. Texts are never truncated. Duplicate rows are kept, other
    columns may be null, existing ``score`` and ``lines`` columns are replaced, and empty input returns no rows.
    """
    return with_kernel_columns(
        documents, [sanitize_text()], partial(_score_chunk, model=model), RESULT
    )


def drop_low_quality(
    documents: DataFrame, model: LineModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    scored_df = score_quality(
        documents.select("text", struct("*").alias("document")), model
    )
    return scored_df.filter(col("score") >= min_score).select("document.*")


def fit_chains(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LineModel:
    """Fit the CRF on chains of the given ``lengths``, with one row of ``features`` and one label per line."""
    stddevs = features.std(axis=0)
    initial_model = UNDECIDED._replace(
        means=features.mean(axis=0), spreads=np.where(stddevs > 1e-3, stddevs, 1.0)
    )
    inputs = _build_feature_matrix(features, lengths, initial_model)
    order = TimeMajorOrder(lengths)
    has_previous = concat_ranges(0, lengths)[1:] > 0
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[has_previous], minlength=4
    )
    observed_counts = np.concatenate([labels @ inputs, transition_counts])

    def unpack_model(params: np.ndarray) -> LineModel:
        return initial_model._replace(
            weights=params[:INPUTS], transitions=params[INPUTS:].reshape(2, 2)
        )

    def compute_loss(params: np.ndarray) -> Loss:
        expected = _compute_expectations(inputs, order, unpack_model(params))
        expected_counts = np.concatenate(
            [order.restore(expected.marginals[GOOD]) @ inputs, expected.moves.ravel()]
        )
        loss = (
            expected.log_total
            - observed_counts @ params
            + penalty * (params @ params) / 2
        )
        return Loss(
            loss,
            expected_counts - observed_counts + penalty * params,
            len(labels) / 4 + penalty,
        )

    result = minimize(compute_loss, np.zeros(INPUTS + 4), TOLERANCE, MAX_EVALUATIONS)
    if not result.converged:
        log.warning(
            "The line model was still improving after %d evaluations", MAX_EVALUATIONS
        )
    return unpack_model(result.point)


def line_marginals(
    features: np.ndarray, lengths: np.ndarray, model: LineModel
) -> np.ndarray:
    """Return each line's marginal probability of being good, for chains of the given ``lengths``."""
    order = TimeMajorOrder(lengths)
    return order.restore(
        _compute_expectations(
            _build_feature_matrix(features, lengths, model), order, model
        ).marginals[GOOD]
    ).clip(0, 1)


def _build_feature_matrix(
    features: np.ndarray, lengths: np.ndarray, model: LineModel
) -> np.ndarray:
    """Stack the standardized features of each line and its neighbors, reusing the line itself at chain boundaries."""
    scaled = (features - model.means) / model.spreads
    indices = np.arange(len(features))
    positions = concat_ranges(0, lengths)
    prev_indices = indices - (positions > 0)
    next_indices = indices + (positions < np.repeat(lengths, lengths) - 1)
    return np.column_stack(
        [scaled, scaled[prev_indices], scaled[next_indices], np.ones(len(scaled))]
    )


def _compute_expectations(
    inputs: np.ndarray, order: TimeMajorOrder, model: LineModel
) -> Expectations:
    """Run forward-backward on log potentials shifted to avoid overflow, then add the shifts back to ``log_total``."""
    log_odds = order.arrange(inputs @ model.weights)
    shifts = np.maximum(log_odds, 0)
    evidence = np.exp(np.maximum([-shifts, log_odds - shifts], -MAX_LOG_ODDS))
    expected = forward_backward(order, np.ones(2), np.exp(model.transitions), evidence)
    return expected._replace(log_total=expected.log_total + shifts.sum())


class _LineFeatures(NamedTuple):
    counts: np.ndarray
    numbers: np.ndarray
    characters: np.ndarray
    features: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    """Count the non-blank lines in each text and extract their features."""
    line_lists = pc.split_pattern(texts, "\n")
    lines_per_text = pc.list_value_length(line_lists).to_numpy()
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    line_counts = segment_sums(is_non_blank, lines_per_text)

    data, offsets = get_bytes_and_offsets(lines)
    byte_counts = np.diff(offsets)
    raw_bytes = data.tobytes()
    words = split_words(lines)
    char_counts = pc.utf8_length(lines).to_numpy().astype(np.float64)
    class_positions = [
        np.flatnonzero(np.frombuffer(raw_bytes.translate(table), bool))
        for table in BYTE_KINDS
    ]
    # Pack the line index into the upper 32 bits, so equal keys identify the same word on the same line.
    word_keys = segment_ids(words.counts).view(np.uint64) << np.uint64(
        32
    ) | words.hashes() >> np.uint64(32)
    line_codes = lines.dictionary_encode().indices.to_numpy()
    _, inverse_indices, occurrences = np.unique(
        segment_ids(line_counts) << 32 | line_codes,
        return_inverse=True,
        return_counts=True,
    )
    features = [
        *[
            np.sqrt(np.diff(np.searchsorted(positions, offsets)) / (byte_counts + 10))
            for positions in class_positions
        ],
        np.log(char_counts),
        np.log(char_counts / words.counts),
        segment_sums(words.ends - words.starts == 1, words.counts) / (words.counts + 2),
        segment_sums(~run_start_mask(word_keys), words.counts) / (words.counts + 2),
        segment_sums(~run_start_mask(np.sort(word_keys)), words.counts)
        / (words.counts + 2),
        SENTENCE_ENDS[data[offsets[1:] - 1]],
        occurrences[inverse_indices] > 1,
    ]
    return _LineFeatures(
        line_counts,
        concat_ranges(1, lines_per_text)[is_non_blank],
        char_counts,
        np.column_stack(features),
    )


def _extract_feature_lists(texts: pa.Array) -> tuple:
    lines = _extract_line_features(texts)
    return lines.counts, to_list_array(
        lines.features.astype(np.float32).ravel(), lines.counts * FEATURES
    )


def _score_chunk(texts: pa.Array, model: LineModel) -> tuple:
    lines = _extract_line_features(texts)
    marginals = line_marginals(lines.features, lines.counts, model)
    scores = segment_sums(marginals * lines.characters, lines.counts) / np.maximum(
        segment_sums(lines.characters, lines.counts), 1
    )
    return scores, to_list_array(
        to_struct_array(number=lines.numbers, good=marginals), lines.counts
    )

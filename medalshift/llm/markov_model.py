"""A hidden Markov language model over the full vocabulary of a corpus.

Hidden states emit symbols. The most frequent words and the end-of-text token have dedicated symbols; every other
word maps to a spelling class and gets a count-based share of that class's probability. This bounds the size of the
parameters held by each task, while the word counts stay in a distributed table of any size.

Baum-Welch training accumulates expected counts per task, then aggregates them in Spark. Scoring runs the scaled
forward algorithm over each full text, which gives its exact likelihood over all state paths.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    length,
    log2,
    monotonically_increasing_id,
)

from medalshift.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    mix64,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from medalshift.llm.chains import TimeMajorOrder, forward, forward_backward
from medalshift.llm.frames import (
    with_kernel_columns,
    chunks,
    chunks_by_length,
    map_batches,
    sanitize_text,
)
from medalshift.llm.words import split_words
from medalshift.operators.relational import lookup
from medalshift.sources.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

# Symbol IDs are assigned in order: spelling classes, the end-of-text token, then the most frequent words.
NUM_SPELLING_CLASSES = 4_096
END = NUM_SPELLING_CLASSES
MAX_WORD_SYMBOLS = 8_192
MIN_SYMBOL_COUNT = 20
# Maximum number of word counts shipped to each task. Counts for all other words are looked up with a join.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 64

# Interpolation weight of the unigram distribution in each state's emissions, so no symbol has zero probability.
SMOOTHING = 0.02
INITIAL_SELF_TRANSITION_PROB = 0.99

SYMBOL_CHUNK_BYTES = 512 * 1024
WORDS_PER_FLUSH = 600_000
PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, log_rest double, rare_words array<binary>"


class Lexicon(NamedTuple):
    """The vocabulary subset shipped to tasks: common ``words`` by descending count, and each symbol's ``mass``.

    The mass is the sum of count + 1 over the symbol's words, including one unknown word per spelling class.
    """

    words: pa.Array
    counts: np.ndarray
    mass: np.ndarray


class HmmParameters(NamedTuple):
    """Initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class MarkovModel(NamedTuple):
    """A fitted model. ``tokens`` and ``distinct_tokens`` count the training tokens, including end-of-text tokens."""

    parameters: HmmParameters
    lexicon: Lexicon
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


def fit_markov_model(
    documents: DataFrame,
    states: int = 8,
    iterations: int = 4,
    seed: int = 0,
    common_words: int = MAX_COMMON_WORDS,
) -> MarkovModel:
    """Build the vocabulary and train an HMM with ``states`` hidden states for ``iterations`` Baum-Welch steps.

    Texts are split on ASCII whitespace, with A-Z lowercased, and each is terminated by one end token. Null texts
    are treated as empty, and rows are not deduplicated. Empty input produces a uniform model.
    ``common_words`` limits the number of words shipped to tasks.
    """
    texts = documents.select(sanitize_text().alias("text"))
    grouped_counts = map_batches(
        texts, _count_words, "word binary, spelling int, count long"
    ).groupBy("word")
    vocabulary_df = materialize_as_parquet(
        grouped_counts.agg(
            F.max("spelling").alias("spelling"), F.sum("count").alias("count")
        )
    )
    lexicon, n_tokens, n_distinct_tokens = _build_lexicon(
        vocabulary_df, texts.count(), common_words
    )
    encoded_df = with_kernel_columns(
        texts, [col("text")], partial(_pack_symbols, lexicon=lexicon), "symbols binary"
    )
    sequences_df = materialize_as_parquet(encoded_df.select("symbols"))
    parameters = _initial_parameters(lexicon, states, seed)
    for _ in range(iterations):
        parameters = baum_welch_step(sequences_df, parameters, lexicon)
    return MarkovModel(
        parameters, lexicon, vocabulary_df.drop("spelling"), n_tokens, n_distinct_tokens
    )


def score_texts(documents: DataFrame, model: MarkovModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` comes from the HMM, and ``base_score`` from a unigram baseline with add-one smoothing. A null or empty
    text is scored as just the end token, and texts are never truncated. Rows with a null or duplicate ``doc_id``
    are scored independently. Extra columns are ignored, and empty input returns no rows.
    """
    kernel = partial(
        _compute_partial_scores, lexicon=model.lexicon, parameters=model.parameters
    )
    partial_scores_df = with_kernel_columns(
        documents.select("doc_id", "text"),
        [sanitize_text()],
        kernel,
        PARTIAL_SCORES_SCHEMA,
        by_length=True,
    )
    partial_scores_df = materialize_as_parquet(
        partial_scores_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_df = lookup(
        partial_scores_df.select("row", explode("rare_words").alias("word")),
        model.vocabulary,
        ["word"],
        "inner",
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_counts")
    )
    log_counts = expr("log_counts + ifnull(rare_counts, 0)")
    log_total = float(np.log10(model.tokens + model.distinct_tokens + 1))
    return partial_scores_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + ifnull(rare_known, 0) AS n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


def baum_welch_step(
    sequences: DataFrame, parameters: HmmParameters, lexicon: Lexicon
) -> HmmParameters:
    """Run one EM iteration, re-estimating the parameters from expected counts over all ``symbols`` sequences."""
    partial_counts_df = map_batches(
        sequences,
        partial(_expected_counts, parameters=parameters),
        "cell int, count double",
    )
    cells = materialize_as_parquet(
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count"))
    ).toArrow()
    states = len(parameters.start)
    counts = np.zeros((states, 1 + states + len(lexicon.mass)))
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    start_counts, transition_counts, emission_counts = np.hsplit(
        counts, [1, 1 + states]
    )
    log.info("Tokens expected per state: %s", emission_counts.sum(axis=1).round())
    unigram_probs = _normalize_weights(lexicon.mass)
    emissions = (1 - SMOOTHING) * _normalize_weights(
        emission_counts + unigram_probs
    ) + SMOOTHING * unigram_probs
    return HmmParameters(
        _normalize_weights(start_counts.ravel() + 1),
        _normalize_weights(transition_counts + 1),
        emissions,
    )


def encode_symbols(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol sequences of all texts, each terminated by ``END``, and their lengths."""
    words = split_words(texts)
    spellings = words.spellings()
    ranks = (
        pc.index_in(spellings, lexicon.words[: len(lexicon.mass) - END - 1])
        .fill_null(-1)
        .to_numpy()
    )
    return _words_to_symbols(spellings, ranks, words.counts, lexicon), words.counts + 1


def _build_lexicon(
    vocabulary: DataFrame, texts: int, common_words: int
) -> tuple[Lexicon, int, int]:
    """Return the size-limited lexicon, the total token count and the distinct token count."""
    short_words_df = vocabulary.filter(length("word") <= MAX_COMMON_WORD_BYTES)
    # Bucket counts on a log scale (a few hundred buckets at most) and keep the top buckets that fit the limit in full.
    bucketed_df = short_words_df.withColumn("level", floor(8 * log2("count")))
    histogram = sorted(bucketed_df.groupBy("level").count().collect(), reverse=True)
    within_limit = np.cumsum([n_words for _, n_words in histogram]) <= common_words
    top_buckets = [
        bucket
        for (bucket, _), fits in zip(histogram, within_limit, strict=True)
        if fits
    ]
    top_words = bucketed_df.filter(col("level").isin(top_buckets)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    n_word_symbols = min(int((counts >= MIN_SYMBOL_COUNT).sum()), MAX_WORD_SYMBOLS)

    class_stats = (
        vocabulary.groupBy("spelling")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    tokens_per_class = class_stats["tokens"].to_numpy()
    words_per_class = class_stats["words"].to_numpy()
    mass = np.concatenate(
        [np.ones(NUM_SPELLING_CLASSES), [texts + 1], counts[:n_word_symbols] + 1]
    )
    mass[class_stats["spelling"].to_numpy()] += tokens_per_class + words_per_class
    np.subtract.at(
        mass,
        top_words["spelling"].to_numpy()[:n_word_symbols],
        counts[:n_word_symbols] + 1,
    )
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()), counts, mass
    )
    return (
        lexicon,
        int(tokens_per_class.sum()) + texts,
        int(words_per_class.sum()) + (texts > 0),
    )


def _initial_parameters(lexicon: Lexicon, states: int, seed: int) -> HmmParameters:
    """Initialize sticky transitions and random emissions so similar passages share a state from the first pass."""
    noise = np.random.default_rng(seed).lognormal(size=(states, len(lexicon.mass)))
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / states
    )
    return HmmParameters(
        np.full(states, 1 / states),
        transitions,
        _normalize_weights(noise * lexicon.mass),
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word to a class by its first two bytes and last byte, which signal language, suffix and punctuation."""
    data, offsets = get_bytes_and_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix_bits = (
        data[first].astype(np.uint64) << 16
        | data[np.minimum(first + 1, last)].astype(np.uint64) << 8
    )
    return (
        mix64(prefix_bits | data[last]) & np.uint64(NUM_SPELLING_CLASSES - 1)
    ).astype(np.int32)


def _lookup_ranks(spellings: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return each spelling's index in ``known_words``, or -1. The chunk has fewer words, so it is the build side."""
    encoded = spellings.dictionary_encode()
    positions = pc.index_in(known_words, encoded.dictionary).fill_null(-1).to_numpy()
    ranks = np.full(len(encoded.dictionary), -1)
    ranks[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    return ranks[encoded.indices.to_numpy()]


def _words_to_symbols(
    spellings: pa.Array, ranks: np.ndarray, words_per_text: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    word_symbols = ranks + (END + 1)
    symbols = np.where(
        (ranks >= 0) & (word_symbols < len(lexicon.mass)),
        word_symbols,
        _spelling_classes(spellings),
    )
    return np.insert(symbols.astype("<u2"), lengths_to_offsets(words_per_text)[1:], END)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a task, flushing periodically to bound memory use."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        words = words.dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        columns = [
            words.dictionary.cast(pa.binary()),
            _spelling_classes(words.dictionary),
            totals,
        ]
        return pa.record_batch(columns, ["word", "spelling", "count"])

    buffer: list[pa.StructArray] = []
    for batch in batches:
        for chunk in chunks(batch["text"]):
            buffer.append(split_words(batch["text"][chunk]).spellings().value_counts())
            if sum(map(len, buffer)) >= WORDS_PER_FLUSH:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def _pack_symbols(texts: pa.Array, lexicon: Lexicon) -> tuple:
    symbols, lengths = encode_symbols(texts, lexicon)
    return (to_binary_array(symbols, lengths_to_offsets(lengths)),)


def _expected_counts(
    batches: Iterable[pa.RecordBatch], parameters: HmmParameters
) -> Iterator[pa.RecordBatch]:
    """Yield a task's expected start, transition and emission counts as a sparse matrix with one row per state."""
    start, transitions, emissions = (probs.astype(np.float32) for probs in parameters)
    start_counts, transition_counts, emission_counts = (
        np.zeros(probs.shape) for probs in parameters
    )
    for batch in batches:
        for chunk in chunks_by_length(batch["symbols"], SYMBOL_CHUNK_BYTES):
            data, offsets = get_bytes_and_offsets(batch["symbols"].take(chunk))
            order = TimeMajorOrder(np.diff(offsets) // 2)
            symbols = order.arrange(data.view("<u2")).astype(np.intp)
            expected = forward_backward(
                order, start, transitions, emissions.take(symbols, axis=1)
            )
            start_counts += expected.marginals[:, order.first].sum(axis=1)
            transition_counts += expected.moves
            for state, marginals in enumerate(expected.marginals):
                emission_counts[state] += np.bincount(
                    symbols, marginals, emission_counts.shape[1]
                )
    counts = np.column_stack([start_counts, transition_counts, emission_counts])
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": counts.flat[cells]})


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, parameters: HmmParameters
) -> tuple:
    """Return each text's task-local score terms, along with the rare words whose counts must be joined in.

    A token's probability given its symbol is (count + 1) / mass. ``log_counts`` sums the logs of the numerators,
    and ``log_rest`` is the log-likelihood of the symbol sequence minus the logs of the masses.
    """
    words = split_words(texts)
    spellings = words.spellings()
    lengths = words.counts + 1
    ranks = _lookup_ranks(spellings, lexicon.words)
    symbols = _words_to_symbols(spellings, ranks, words.counts, lexicon)
    order = TimeMajorOrder(lengths)
    evidence = (parameters.emissions / lexicon.mass).take(
        order.arrange(symbols), axis=1
    )
    _, scales = forward(order, parameters.start, parameters.transitions, evidence)

    is_rare, end_mass = ranks < 0, lexicon.mass[END]
    n_rare = segment_sums(is_rare, words.counts)
    log_counts = segment_sums(
        np.log10(np.append(lexicon.counts, 0) + 1)[ranks], words.counts
    ) + np.log10(end_mass)
    log_rest = segment_sums(np.log10(order.restore(scales)), lengths)
    n_known = words.counts - n_rare + (end_mass > 1)
    return (
        lengths,
        n_known,
        log_counts,
        log_rest,
        to_list_array(spellings.filter(is_rare), n_rare),
    )

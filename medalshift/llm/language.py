"""Language identification for whole documents and for spans within mixed-language documents.

A word is a run of letters in a single script. The script narrows the candidates to the languages that use it in the
training data, character n-grams score the word for each candidate, and Viterbi decoding labels the words of a text
with a penalty for every language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from medalshift.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    run_start_mask,
    code_points,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from medalshift.llm.chains import TimeMajorOrder, viterbi
from medalshift.llm.frames import (
    CHUNK_BYTES,
    with_kernel_columns,
    chunks,
    map_batches,
    sanitize_text,
)
from medalshift.sources.scratch import materialize_as_parquet

UNDETERMINED = "und"

# Unicode scripts that get their own code. Letters in any other script map to OTHER_SCRIPT.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()
NO_LETTER, MARK, OTHER_SCRIPT, FIRST_SCRIPT = range(4)
NUM_SCRIPT_CODES = FIRST_SCRIPT + len(SCRIPTS)

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS
# The model takes 256 KiB per language, so this bounds the data sent to every task.
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight for the mean over all languages, so that an unseen n-gram does not rule a language out.
SMOOTHING = 0.01
# The maximum log-odds penalty from a single word's n-grams, and the score for a script mismatch.
MAX_WORD_EVIDENCE = 8.0
SCRIPT_MISMATCH_SCORE = -1e4

SCORE_BUFFER_BYTES = 32 * 1024**2
RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class Alphabet(NamedTuple):
    """Lookup tables from code point to script code and to lowercase (up to the last code point with a mapping)."""

    scripts: np.ndarray
    lower: np.ndarray


class LanguageModel(NamedTuple):
    """Per-language log probabilities for each n-gram bucket, and flags for the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model from the script and character n-gram counts of ``text``, ignoring rows with a null ``lang``.

    Duplicate rows are each counted. If there are no labelled rows, the model has no languages.
    """
    labelled_df = documents.filter(col("lang").isNotNull()).select(
        sanitize_text(), col("lang").cast("string")
    )
    labelled_df = labelled_df.toDF("text", "lang")
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} values of lang")
    count_features = partial(
        _count_features, languages=languages, alphabet=_build_alphabet()
    )
    sparse_counts = (
        map_batches(labelled_df, count_features, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    sparse_counts = materialize_as_parquet(sparse_counts).toArrow()
    counts = np.zeros((len(languages), NUM_BUCKETS + NUM_SCRIPT_CODES))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [NUM_BUCKETS])
    )
    background = (
        ngram_freqs.sum(axis=0) / max(len(languages), 1) + SMOOTHING / NUM_BUCKETS
    )
    log_probabilities = np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING * background)
    return LanguageModel(
        languages,
        log_probabilities.astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from each row's ``text`` without a shuffle.

    ``spans`` are single-language ranges of code points from ``start`` to ``end`` (exclusive). ``lang_pred`` is the
    language with the most letters, with ties broken alphabetically. ``score``, from 0 to 1, is that language's
    fraction of all letters, each weighted by the probability that its span is in that language. Letters in a script
    that no known language uses do not count toward any language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Texts are never truncated. Duplicate rows are kept, other columns may be null, existing columns with the output
    names are replaced, and empty input stays empty.
    """
    predict = partial(
        _predict_languages,
        model=model,
        alphabet=_build_alphabet(),
        penalty=switch_penalty,
    )
    chunk_bytes = min(CHUNK_BYTES, SCORE_BUFFER_BYTES // max(len(model.languages), 1))
    return with_kernel_columns(
        documents,
        [sanitize_text()],
        predict,
        RESULT_SCHEMA,
        chunk_bytes,
        by_length=True,
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows that ``identify_languages`` assigns a known language with a score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select("text", struct("*").alias("document")), model
    )
    return predictions.filter((size("spans") > 0) & (col("score") >= min_score)).select(
        "document.*"
    )


@cache
def _build_alphabet() -> Alphabet:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = {MARK: r"\p{M}+", OTHER_SCRIPT: r"\p{L}+"}
    patterns |= {
        code: rf"(?V1)[\p{{Script={name}}}&&\p{{L}}]+"
        for code, name in enumerate(SCRIPTS, FIRST_SCRIPT)
    }
    scripts = np.full(len(characters), NO_LETTER, np.uint8)
    for code, pattern in patterns.items():
        for script_range in regex.finditer(pattern, characters):
            scripts[script_range.start() : script_range.end()] = code
    uppercase_chars = regex.findall(r"[\p{Lu}\p{Lt}]", characters)
    lower = np.arange(ord(uppercase_chars[-1]) + 1, dtype=np.uint32)
    lower[[ord(char) for char in uppercase_chars]] = [
        ord(char.lower()[0]) for char in uppercase_chars
    ]
    return Alphabet(scripts, lower)


class _Words(NamedTuple):
    """Tokenized words for a batch of texts, with the n-gram buckets of each word type (distinct spelling)."""

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    spelling: np.ndarray
    buckets: list[np.ndarray]
    buckets_per_spelling: np.ndarray


def _tokenize(texts: pa.Array, alphabet: Alphabet) -> _Words:
    char_codes, text_lengths = code_points(texts)
    offsets = lengths_to_offsets(text_lengths)
    scripts = alphabet.scripts[char_codes]
    mark_positions = np.flatnonzero(scripts == MARK)
    is_text_start = np.isin(mark_positions, offsets)
    is_run_start = (
        run_start_mask(mark_positions - np.arange(len(mark_positions))) | is_text_start
    )
    scripts[mark_positions] = np.where(
        is_text_start, NO_LETTER, scripts[mark_positions - 1]
    )[is_run_start][np.cumsum(is_run_start) - 1]

    is_boundary = np.append(run_start_mask(scripts), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(scripts[boundaries[:-1]] != NO_LETTER)
    starts = boundaries[word_runs]
    encoded_words = (
        to_binary_array(char_codes, boundaries).take(word_runs).dictionary_encode()
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    starts_and_lengths = (
        starts - np.repeat(offsets[:-1], counts),
        boundaries[word_runs + 1] - starts,
    )
    ngrams = _ngram_buckets(encoded_words.dictionary, alphabet)
    return _Words(
        counts,
        *starts_and_lengths,
        scripts[starts],
        encoded_words.indices.to_numpy(),
        *ngrams,
    )


def _ngram_buckets(
    word_types: pa.Array, alphabet: Alphabet
) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length, hash the n-grams ending at each letter and at the end of each word into buckets."""
    data, offsets = get_bytes_and_offsets(word_types)
    char_codes = data.view("<u4")
    lengths = np.diff(offsets) // 4
    starts = lengths_to_offsets(lengths + MAX_NGRAM_LENGTH) + MAX_NGRAM_LENGTH
    padded = np.zeros(starts[-1], np.uint64)
    lowercased = np.where(
        char_codes < len(alphabet.lower),
        alphabet.lower.take(char_codes, mode="clip"),
        char_codes,
    )
    padded[concat_ranges(starts[:-1], lengths)] = lowercased
    ends = concat_ranges(starts[:-1], lengths + 1)
    hashes = np.zeros(len(ends), np.uint64)
    buckets = []
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[ends - lag] + np.uint64(1)) * GOLDEN_GAMMA
        buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
    return buckets, lengths + 1


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: list[str], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-gram buckets and letters per script, as a sparse language-by-feature matrix."""
    counts = np.zeros((len(languages), NUM_BUCKETS + NUM_SCRIPT_CODES))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts = counts[languages.index(language.as_py())]
            for chunk_slice in chunks(texts):
                words = _tokenize(texts[chunk_slice], alphabet)
                occurrences = np.repeat(
                    np.bincount(words.spelling).astype(float),
                    words.buckets_per_spelling,
                )
                for buckets in words.buckets:
                    language_counts[:NUM_BUCKETS] += np.bincount(
                        buckets, occurrences, NUM_BUCKETS
                    )
                language_counts[NUM_BUCKETS:] += np.bincount(
                    words.scripts, words.lengths, NUM_SCRIPT_CODES
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonzero_indices.astype(np.int32),
            "count": counts.flat[nonzero_indices].astype(np.int64),
        }
    )


def _score_word_types(words: _Words, model: LanguageModel) -> np.ndarray:
    """Return the log odds for each language and word type, relative to the best candidate for the word's script."""
    scripts = np.empty(len(words.buckets_per_spelling), np.uint8)
    scripts[words.spelling] = words.scripts
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0))[:, scripts]
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = (
            sum(model.log_probabilities[language][buckets] for buckets in words.buckets)
            / MAX_NGRAM_LENGTH
        )
        np.copyto(
            scores[language],
            segment_sums(letter_scores, words.buckets_per_spelling),
            where=is_candidate[language],
        )
    return np.where(
        is_candidate,
        np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE),
        np.float32(SCRIPT_MISMATCH_SCORE),
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, alphabet: Alphabet, penalty: float
) -> tuple:
    label_names = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    if not num_languages:
        return (
            pa.repeat(UNDETERMINED, len(texts)),
            np.zeros(len(texts)),
            pa.array([[]] * len(texts)),
        )
    words = _tokenize(texts, alphabet)
    scores = _score_word_types(words, model)
    order = TimeMajorOrder(words.counts)
    labels = order.restore(
        viterbi(order, scores.take(order.arrange(words.spelling), axis=1), penalty)
    )

    word_text_ids = segment_ids(words.counts)
    first_words = np.flatnonzero(run_start_mask(labels, word_text_ids))
    words_per_span = np.diff(first_words, append=len(labels))
    last_words = first_words + words_per_span - 1
    span_text_ids = word_text_ids[first_words]
    span_labels = labels[first_words]
    span_scores = np.array(
        [segment_sums(row[words.spelling], words_per_span) for row in scores],
        np.float64,
    )
    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[span_labels, np.arange(len(first_words))] / odds.sum(axis=0)

    letters_per_span = segment_sums(
        words.lengths * model.uses_script.any(axis=0)[words.scripts], words_per_span
    )
    letter_counts = np.bincount(
        span_text_ids * num_languages + span_labels,
        letters_per_span,
        len(texts) * num_languages,
    )
    predictions = np.where(
        words.counts > 0,
        letter_counts.reshape(-1, num_languages).argmax(axis=1),
        num_languages,
    )
    weighted_counts = np.bincount(
        span_text_ids,
        letters_per_span * confidence * (span_labels == predictions[span_text_ids]),
        len(texts),
    )
    span_ends = words.starts[last_words] + words.lengths[last_words]
    spans = to_struct_array(
        start=words.starts[first_words],
        end=span_ends,
        lang=label_names.take(span_labels),
    )
    text_scores = weighted_counts / np.maximum(
        segment_sums(words.lengths, words.counts), 1
    )
    return (
        label_names.take(predictions),
        text_scores,
        to_list_array(spans, np.bincount(span_text_ids, minlength=len(texts))),
    )

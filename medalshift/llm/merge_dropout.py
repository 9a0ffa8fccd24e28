"""SentencePiece encoding with seeded BPE-dropout, and the matching decoder.

A BPE model starts from single characters and keeps a priority queue of adjacent pieces that could merge. The
best-ranked candidate is merged first, with ties going to the leftmost. With dropout (Provilkov et al., "BPE-Dropout",
2020), a dequeued candidate may be skipped, based on a hash of the seed, the document, its position and the merged
piece. The same word therefore gets many segmentations across a corpus and across seeds, while the ids for a given
row and seed are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from medalshift.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    code_points,
    to_binary_array,
    mix64,
    mix64_scalar,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from medalshift.llm.frames import with_kernel_columns, sanitize_text

# SentencePiece's space marker. A literal occurrence uses byte fallback; otherwise it would decode to a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Runs of mergeable characters are bucketed by these widths for vectorised merging. Longer runs each use a heap.
WIDTHS = (3, 5, 7, 9, 12, 16, 32, 64)
PLACE_BITS = 6
ABSORBED = -1


class PairTable(NamedTuple):
    """A sparse lookup table keyed by id pairs, using row displacement to pack rows without collisions."""

    shifts: np.ndarray
    holders: np.ndarray
    values: np.ndarray
    default: int

    @classmethod
    def of(cls, rows: dict[int, dict[int, int]], ids: int, default: int) -> PairTable:
        """Build a table from ``rows[left][right]``, for ids less than ``ids``."""
        capacity = 4 * sum(map(len, rows.values())) + ids
        shifts, holders = np.zeros(ids, np.int32), np.full(capacity + ids, -1, np.int32)
        values, rng = np.zeros_like(holders), np.random.default_rng(0)
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            right_ids = np.fromiter(row, np.int64)
            free_shifts = (
                shift
                for shift in rng.integers(capacity, size=200)
                if (holders[shift + right_ids] < 0).all()
            )
            shifts[left] = shift = next(free_shifts, len(holders))
            if shift == len(holders):
                holders, values = (
                    np.pad(column, (0, ids), constant_values=-1)
                    for column in (holders, values)
                )
            holders[shift + right_ids], values[shift + right_ids] = left, list(
                row.values()
            )
        return cls(shifts, holders, values, default)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the value of each pair, returning the default for missing pairs."""
        slots = self.shifts.take(left) + right
        return np.where(
            self.holders.take(slots) == left, self.values.take(slots), self.default
        )


class PieceModel(NamedTuple):
    """The vocabulary of a SentencePiece BPE model, stored as arrays.

    ``merges`` maps a pair of pieces to their merged piece. Pairs that cannot merge map to one of two sentinel ids
    that rank last: ``merges.default - 1`` for characters that are adjacent in some piece, else ``merges.default``.
    """

    surfaces: pa.Array
    characters: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merges: PairTable
    ranks: np.ndarray
    adds_space: bool


def load_piece_model(model_file: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, which only needs to be readable on the driver.

    Lossless encoding requires a BPE model with byte fallback and no input normalisation; other models are rejected.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    vocab_size = processor.get_piece_size()
    unknown_id = processor.unk_id()
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    vocab = {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(vocab_size)
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    surfaces = dict.fromkeys(range(vocab_size), b"") | {unknown_id: REPLACEMENT}
    surfaces |= {piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)}
    surfaces |= {piece_id: piece.encode() for piece, piece_id in vocab.items()}
    char_ids = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    characters = np.full(max(char_ids) + 2, unknown_id, np.int32)
    characters[list(char_ids)] = list(char_ids.values())

    merges: dict[int, dict[int, int]] = defaultdict(dict)
    for piece, piece_id in vocab.items():
        for split in range(1, len(piece)):
            if piece[split - 1] in vocab and piece[split] in vocab:
                merges[vocab[piece[split - 1]]].setdefault(
                    vocab[piece[split]], vocab_size
                )
            if piece[:split] in vocab and piece[split:] in vocab:
                merges[vocab[piece[:split]]][vocab[piece[split:]]] = piece_id
    _, ranks = np.unique(
        [-processor.get_score(piece_id) for piece_id in range(vocab_size)],
        return_inverse=True,
    )
    model = PieceModel(
        surfaces=pa.array(list(surfaces.values()), pa.binary()),
        characters=characters,
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=unknown_id,
        merges=PairTable.of(merges, vocab_size, default=vocab_size + 1),
        ranks=np.append(ranks, [vocab_size, vocab_size]).astype(np.int32),
        adds_space=processor.normalize("a").startswith(SPACE_MARK),
    )

    sample = "  Unmistakably overcomplicated \N{LATIN SMALL LIGATURE FI}gures,\t \n1234 \N{EGYPTIAN HIEROGLYPH A001} "
    expected, (ids, _) = processor.encode(sample), encode_chunk(
        pa.array([sample]), np.zeros(1, np.uint64), model, 0.0
    )
    if processor.decode(expected) != sample or ids.tolist() != expected:
        raise ValueError(
            f"{model_file} is not a merge-type model with byte fallback that keeps its input as it is"
        )
    return model


def encode_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each ``text`` without truncation, adding ``ids`` and a ``lossless`` flag from a round-trip check.

    ``dropout`` is the probability of skipping a candidate merge: 0 gives the standard segmentation and 1 gives single
    characters. Null or empty text yields no ids. Sampling depends on ``seed``, ``doc_id`` (nullable) and the text, so
    duplicate rows get identical ids. Existing output columns are overwritten, and empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    key = xxhash64(lit(seed).cast("long"), "doc_id", sanitize_text())
    encode = partial(_encode_and_verify, model=model, dropout=dropout)
    return with_kernel_columns(
        documents, [sanitize_text(), key], encode, "ids array<int>, lossless boolean"
    )


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    Null and empty arrays decode to an empty string, and control ids are skipped. Null ids, out-of-vocabulary ids
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    decode = partial(_decode_lists, model=model)
    decoded = with_kernel_columns(
        rows, [col("ids").try_cast("array<int>")], decode, "decoded binary"
    )
    return decoded.withColumn("decoded", sanitize_text("decoded"))


class _Segmentation:
    """BPE merge state for a chunk of text. Each piece is stored at the position of its first character."""

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        model: PieceModel,
        dropout: float,
    ) -> None:
        self.symbols, self._model = symbols, model
        self._last_rank = int(model.ranks[-1])
        self._skip_below = np.uint64(round(dropout * 2**63))
        self._keys = (
            np.repeat(keys, lengths)
            + concat_ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA
        )
        self._offers = model.merges.get(symbols, np.roll(symbols, -1))
        self._opens_run = np.append(True, self._offers == model.merges.default)
        self._opens_run[lengths_to_offsets(lengths)] = True
        self._following = np.arange(1, len(symbols) + 2)
        self._preceding = np.arange(-1, len(symbols))

    def merge_all(self) -> None:
        """Process the merge candidates of every run, a span whose boundaries no piece can cross."""
        boundaries = np.flatnonzero(self._opens_run)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in pairwise((1, *WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_in_step(starts[bucket], lengths[bucket], width)
        for run in np.flatnonzero(lengths > WIDTHS[-1]):
            self._merge_by_heap(int(starts[run]), int(lengths[run]))

    def _survives(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self._keys.take(positions) ^ pieces.astype(np.uint64)) >> np.uint64(1)
            >= self._skip_below
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Process one candidate per run in each vectorised step. Each queue is a column of packed (rank, position)."""
        positions = np.arange(width, dtype=np.int32)[:, None]
        sentinel = self._last_rank << PLACE_BITS
        ranks = self._model.ranks.take(
            self._offers.take(starts + positions, mode="clip")
        )
        queues = np.where(
            positions < lengths - 1, ranks << PLACE_BITS | positions, sentinel
        )

        def enqueue_candidates(
            runs: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            within_run = np.flatnonzero(~self._opens_run.take(right))
            runs = runs.take(within_run)
            left = left.take(within_run)
            right = right.take(within_run)
            self._offers[left] = merged = self._model.merges.get(
                self.symbols.take(left), self.symbols.take(right)
            )
            position = left - starts.take(runs)
            queues.ravel()[position * len(starts) + runs] = (
                self._model.ranks.take(merged) << PLACE_BITS | position
            )

        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < sentinel)):
            position = best.take(runs) & (2**PLACE_BITS - 1)
            if 2 * len(runs) < len(starts):
                queues, starts, runs = (
                    queues.take(runs, axis=1),
                    starts.take(runs),
                    np.arange(len(runs)),
                )
            slots, left = (
                position * np.int64(len(starts)) + runs,
                starts.take(runs) + position,
            )
            queues.ravel()[slots] = sentinel
            pieces = self._offers.take(left)
            accepted = np.flatnonzero(self._survives(left, pieces))
            runs, slots, left = (
                runs.take(accepted),
                slots.take(accepted),
                left.take(accepted),
            )
            right = self._following.take(left)
            successor = self._following.take(right)
            self.symbols[left], self.symbols[right] = pieces.take(accepted), ABSORBED
            self._following[left], self._preceding[successor] = successor, left
            queues.ravel()[slots + (right - left) * len(starts)] = sentinel
            enqueue_candidates(runs, left, successor)
            enqueue_candidates(runs, self._preceding.take(left), left)

    def _merge_by_heap(self, start: int, length: int) -> None:
        """Apply the same merges to one long run using a heap, as scanning the queue at each step would be quadratic."""
        candidates, symbols, next_pos, prev_pos, is_run_start, keys = map(
            memoryview,
            (
                self._offers,
                self.symbols,
                self._following,
                self._preceding,
                self._opens_run,
                self._keys,
            ),
        )
        ranks = memoryview(self._model.ranks)
        merges = self._model.merges
        get_merged_piece = cache(lambda left, right: int(merges.get(left, right)))
        heap = [
            (ranks[candidates[left]], left, candidates[left])
            for left in range(start, start + length - 1)
        ]
        heapq.heapify(heap)
        while heap and heap[0][0] < self._last_rank:
            _, left, piece = heapq.heappop(heap)
            if (
                candidates[left] != piece
                or mix64_scalar(keys[left] ^ piece) >> 1 < self._skip_below
            ):
                continue
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right] = piece, ABSORBED
            next_pos[left], prev_pos[successor] = successor, left
            candidates[left] = candidates[right] = merges.default
            for first, second in ((left, successor), (prev_pos[left], left)):
                if not is_run_start[second]:
                    candidates[first] = get_merged_piece(
                        symbols[first], symbols[second]
                    )
                    heapq.heappush(
                        heap, (ranks[candidates[first]], first, candidates[first])
                    )


def encode_chunk(
    texts: pa.Array, keys: np.ndarray, model: PieceModel, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text token counts, seeding dropout with one 64-bit key per text."""
    chars, lengths = code_points(texts)
    if model.adds_space:
        chars = np.insert(
            chars, lengths_to_offsets(lengths)[:-1][lengths > 0], ord(" ")
        )
        lengths = lengths + (lengths > 0)
    segmentation = _Segmentation(
        model.characters.take(chars, mode="clip"), lengths, keys, model, dropout
    )
    segmentation.merge_all()

    is_piece = segmentation.symbols != ABSORBED
    pieces = segmentation.symbols[is_piece]
    unknown_chars = chars[segmentation.symbols == model.unknown_id]
    ids_per_piece = np.ones(len(pieces), np.int64)
    ids_per_piece[pieces == model.unknown_id] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
    )
    ids = np.repeat(pieces, ids_per_piece)
    unknown_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == model.unknown_id] = model.byte_ids[unknown_bytes]
    return ids, segment_sums(ids_per_piece, segment_sums(is_piece, lengths))


def _decode(ids: np.ndarray, counts: np.ndarray, model: PieceModel) -> pa.Array:
    data, offsets = get_bytes_and_offsets(model.surfaces.take(ids))
    texts = to_binary_array(data, offsets[lengths_to_offsets(counts)])
    if not model.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _encode_and_verify(
    texts: pa.Array, keys: pa.Array, model: PieceModel, dropout: float
) -> tuple:
    ids, counts = encode_chunk(texts, keys.to_numpy().view(np.uint64), model, dropout)
    return to_list_array(ids, counts), pc.equal(
        _decode(ids, counts, model), texts.cast(pa.large_binary())
    )


def _decode_lists(lists: pa.ListArray, model: PieceModel) -> tuple:
    ids = lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    return (_decode(ids, pc.list_value_length(lists).fill_null(0).to_numpy(), model),)

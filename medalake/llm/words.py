"""Vectorized tokenization and word hashing for operators that process Arrow batches in tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process batches in slices of roughly this many bytes of text to keep intermediate arrays small.
SLICE_BYTES = 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashing is vectorized over 8-byte chunks. The rare long words are hashed individually.
_BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 24


def slice_by_size(texts: pa.Array) -> list[slice]:
    """Return one or more consecutive slices of whole texts, roughly `SLICE_BYTES` each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply ``func`` to each slice of a batch and concatenate the results."""
    sliced_args = (
        [array[span] for array in (texts, *others)] for span in slice_by_size(texts)
    )
    return pa.concat_arrays([func(*args) for args in sliced_args])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def extend_hash(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    return (prefix_hash ^ (prefix_hash >> np.uint64(29))) * _ODD_MULTIPLIER + word_hash


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start position."""
    result = hashes[starts]
    for offset in range(1, length):
        result = extend_hash(result, hashes[offset:][starts])
    return result


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.

    Each code is an index into ``vocabulary``, or the word's hash if there is no vocabulary.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array | None = None

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def grams(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` hashed words, including those that span texts."""
        return sequence_hashes(
            self.codes, slice(max(len(self.codes) - length + 1, 0)), length
        )

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of the n-grams of ``length`` words that fit in one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII whitespace. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    bounds = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return TokenizedTexts(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-joined text bytes, padded with spaces at both ends, and a whitespace mask."""
    parts = [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    return data, (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))


def hash_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like `split_words`, encoding words as 64-bit hashes stable across batches."""
    data, is_space = _concat_text_bytes(texts)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
        return uint64_view[offset:][starts[word_indices]] & mask

    hashes = extend_hash(read_chunk(slice(None), 0), lengths.view(np.uint64))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        longer_indices = np.flatnonzero(lengths > offset)
        hashes[longer_indices] = extend_hash(
            hashes[longer_indices], read_chunk(longer_indices, offset)
        )
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return TokenizedTexts(
        extend_hash(hashes, 0), np.searchsorted(starts, np.append(0, text_ends))
    )


def normalize_word_spacing(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return all words as bytes, each followed by one space, and the word boundary offsets."""
    data, is_space = _concat_text_bytes(texts)
    normalized = np.where(is_space, ord(" "), data)[1:][~(is_space[1:] & is_space[:-1])]
    return normalized.tobytes(), np.append(
        0, np.flatnonzero(normalized == ord(" ")) + 1
    )

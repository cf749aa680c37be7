"""Executor-side text helpers: size-bounded slicing, tokenization and vectorized hashing."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory is tens of times this size, or that of its longest text if larger.
SLICE_BYTES = 1 << 21
ROW_OVERHEAD_BYTES = 256

# Constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of several texts: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> "Tokens":
        """Dictionary-encode the flattened tokens of all texts."""
        encoded = pc.dictionary_encode(values)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start of every window of ``size`` tokens that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths() - size + 1, 0))

    def respelled(self, replacements: pa.Array) -> "Tokens":
        """Replace each vocabulary entry and re-encode, merging entries that become equal."""
        merged = Tokens.of(replacements, self.bounds)
        return merged._replace(codes=merged.codes[self.codes])

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, token code, count) arrays, sorted by text."""
        return count_pairs(self.rows(), self.codes)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes of text each, without splitting any text."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    slice_ids = np.cumsum(row_sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy each retain freed memory, and neither can reuse the other's. Workers are reused
    across jobs, so they would otherwise hold the sum of both peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace. The vocabulary may contain an unused empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Tokens.of(word_lists.flatten(), word_lists.offsets.to_numpy())
    empty_indices = np.flatnonzero(
        words.codes == pc.index(words.vocabulary, "").as_py()
    )
    offsets = words.bounds - np.searchsorted(empty_indices, words.bounds)
    return Tokens(words.vocabulary, np.delete(words.codes, empty_indices), offsets)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and trim surrounding punctuation, leaving punctuation-only words unchanged."""
    trimmed = pc.ascii_trim(words, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    return pc.ascii_lower(pc.if_else(pc.equal(trimmed, ""), words, trimmed))


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets of its strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading zero."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values = (values ^ values >> np.uint64(30)) * MIX_1
    values = (values ^ values >> np.uint64(27)) * MIX_2
    return values ^ values >> np.uint64(31)


def byte_hash_prefix_sums(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums of the (position in word, byte) hashes, and the word offsets.

    The difference between two sums is the hash of a word or of one of its prefixes.
    """
    data, offsets = get_string_buffers(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64((positions << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return prefix_sums, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    prefix_sums, offsets = byte_hash_prefix_sums(words)
    return np.diff(prefix_sums[offsets])


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= MIX_1
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)

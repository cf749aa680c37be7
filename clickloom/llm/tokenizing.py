"""Pre-tokenization into terms, and encoding with a ``tokenizers`` file using a per-term cache."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.batches import (
    GOLDEN,
    MIX_1,
    Tokens,
    lengths_to_offsets,
    to_list_array,
    get_string_buffers,
)

MAX_CACHE_BYTES = 48 << 20
TEXTS_PER_CALL = 256
TERMS_PER_LINE = 128
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Per-term encoding is only used if it produces the same ids as full-text encoding for this text.
PROBE_TEXT = "  It's 12 o'clock,\n\n\tsaid Zoe..  Café! ́ x_y.1\r\n"


class Terms(NamedTuple):
    """ASCII-lowercased texts, split on whitespace and where punctuation follows a letter.

    Term ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's term offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Split texts into terms."""
        data, text_bounds = get_string_buffers(pc.ascii_lower(texts))
        in_term = _is_non_whitespace(data)
        is_letter = data - ord("a") < 26
        is_delimiter = (data < 0x80) & ~is_letter & (data - ord("0") > 9)
        # 0xC3 is the UTF-8 lead byte of the accented Latin-1 letters, and of the signs × and ÷.
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & 0x1F != 0x17)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (in_term[:-1] != in_term[1:]) | is_letter[
            :-1
        ] & is_delimiter[1:]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(in_term & is_boundary[:-1])
        ends = np.flatnonzero(in_term & is_boundary[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def rows(self) -> np.ndarray:
        """Return the row index of each term's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def only(self, indices: np.ndarray) -> "Terms":
        """Select the terms at ``indices``, which must be in ascending order."""
        bounds = np.searchsorted(indices, self.bounds)
        return Terms(self.data, self.starts[indices], self.ends[indices], bounds)

    def hashes(self, bits: int) -> np.ndarray:
        """Compute a fast hash of each term from its length and its first and last eight bytes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        n_bytes = np.minimum(lengths, 8)
        shift = (64 - 8 * n_bytes).view(np.uint64)
        head = uint64_view[self.starts] << shift
        tail = uint64_view[self.ends - n_bytes] << shift
        hashes = (head * MIX_1 + (tail >> shift) + lengths.view(np.uint64)) * GOLDEN
        return (hashes >> np.uint64(64 - bits)).view(np.int64)

    def tokens(self) -> Tokens:
        """Dictionary-encode the terms as indices into their exact vocabulary."""
        buffers = (
            lengths_to_offsets(self.ends - self.starts),
            self.data[_is_non_whitespace(self.data)],
        )
        strings = pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )
        return Tokens.of(strings, self.bounds)


class CorpusTokenizer:
    """A broadcastable tokenizer: the file is read once, and each worker keeps its own cache."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array, terms: Tokens) -> pa.ListArray:
        """Encode ``texts`` without adding special tokens; ``terms`` must come from those texts."""
        if self._tokenizer is None:
            self._load()
        if not self._by_term:
            return self._encoded(texts.to_pylist())
        ids_per_term = self._of_vocabulary(terms.vocabulary.cast(pa.string())).take(
            terms.codes
        )
        bounds = ids_per_term.offsets.to_numpy()[terms.bounds]
        ids = to_list_array(ids_per_term.values.to_numpy(), np.diff(bounds))

        # Added tokens are matched before lowercasing, so re-encode any text that may contain one.
        if not self._holds_added_token(terms.vocabulary).any():
            return ids
        rows = np.flatnonzero(self._holds_added_token(texts))
        indices = np.arange(len(texts))
        indices[rows] = len(texts) + np.arange(len(rows))
        return pa.concat_arrays(
            [ids, self._encoded(texts.take(rows).to_pylist())]
        ).take(indices)

    def _load(self) -> None:
        # Spark gives each task one core, and every extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_terms = (
            Terms.of(pa.array(added_tokens, pa.string()))
            .tokens()
            .vocabulary.to_pylist()
        )
        probe = Terms.of(pa.array([PROBE_TEXT])).tokens()
        ids_per_term = self._encoded(probe.vocabulary.to_pylist()).take(probe.codes)
        self._by_term = ids_per_term.flatten() == self._encoded([PROBE_TEXT]).flatten()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def _forget(self) -> None:
        self._terms, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        has_match = np.zeros(len(texts), bool)
        lowercased = pc.ascii_lower(texts)
        for term in self._added_terms:
            has_match |= pc.match_substring(lowercased, term).to_numpy(
                zero_copy_only=False
            )
        return has_match

    def _of_vocabulary(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._terms.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Look up cached terms in the vocabulary so the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._terms, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_word = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        cache_misses = np.concatenate([word_misses, other_misses])
        cache_indices[cache_misses] = len(self._terms) + np.arange(len(cache_misses))
        new_terms = vocabulary.take(cache_misses)
        strings = new_terms.to_numpy(zero_copy_only=False).tolist()
        new_ids = self._of_words(strings[: len(word_misses)]), self._encoded(
            strings[len(word_misses) :]
        )
        self._terms = pa.concat_arrays([self._terms, new_terms])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _of_words(self, words: list[str]) -> pa.ListArray:
        """Encode words joined into lines (twice as fast), then split on end-of-word tokens."""
        starts = range(0, len(words), TERMS_PER_LINE)
        lines = [" ".join(words[start : start + TERMS_PER_LINE]) for start in starts]
        ids = self._encoded(lines).flatten().to_numpy()
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._encoded(words)
        return to_list_array(ids, np.diff(ends, prepend=-1))

    def _encoded(self, texts: list[str]) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)

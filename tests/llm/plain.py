"""Plain Python reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from tokenizers import Tokenizer

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: list, size: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(size))))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_secret_matches(text: str | None) -> tuple:
    """Return the match count for each secret type and a SHA-256 digest of all matched spans."""
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(pattern_index for _, pattern_index, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span for _, _, span in spans)),
    )


def base_phrases(text: str | None) -> tuple:
    """Return the word count, match count, first and last match positions, and license labels."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: LICENSE_PHRASES[" ".join(window)]
        for size in (2, 3)
        for start, window in enumerate(sliding_windows(tokens, size))
        if " ".join(window) in LICENSE_PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(tokens),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    """Return whether any alignment has at least 10 matching words in a 13-word window."""
    return any(
        sum(
            a == b
            for a, b in zip(doc_words[doc_pos : doc_pos + 13], item_words[item_pos:])
        )
        >= 10
        for doc_pos in range(len(doc_words))
        for item_pos in range(len(item_words))
    )


def deduplicate_substrings(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start, ngram in enumerate(sliding_windows(tokens, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
    return deduplicated


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(sliding_windows(tokens, min(size, len(tokens))))


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def similarity_classes(
    texts: dict[int, str | None], size: int
) -> dict[int, tuple[int, int]]:
    """Return each text's shingle count and connected component, by all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, size))) for doc_id, text in texts.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        passes_length_filter = 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0
        return passes_length_filter and 9 * len(a & b) >= 4 * (len(a) + len(b))

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    roots = components(list(shingle_sets), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return total, in-vocabulary and training token counts and the log10 probability per text."""
    counts = Counter(
        token for text in train_texts for token in [*words(ascii_lower(text)), None]
    )
    total = counts.total()
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*words(ascii_lower(text)), None]]
        score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in frequencies
        )
        scores.append((len(frequencies), sum(n > 0 for n in frequencies), total, score))
    return scores


def assert_valid_packing(
    chunks: list, texts: dict, tokenizer_path: str, capacity: int
) -> None:
    """Assert that chunks exactly cover each document's tokens and are packed without gaps."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_document[chunk["doc_id"]].append(chunk)
        by_sequence[chunk["sequence_id"]].append(chunk)

    def get_contiguous_length(spans: list[dict], start_key: str) -> int:
        spans.sort(key=lambda span: span[start_key])
        *starts, end = accumulate((span["length"] for span in spans), initial=0)
        assert [span[start_key] for span in spans] == starts and all(
            span["length"] for span in spans
        )
        return end

    assert set(by_document) == set(texts)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    for doc_id, encoding in zip(texts, encodings):
        token_ids = [*encoding.ids, 1]
        assert get_contiguous_length(by_document[doc_id], "start") == len(token_ids)
        for chunk in by_document[doc_id]:
            chunk_tokens = token_ids[chunk["start"] : chunk["start"] + chunk["length"]]
            assert chunk["ids_crc32"] == zlib.crc32(
                struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)
            )
            assert chunk["doc_tokens"] == len(token_ids)
    assert all(
        get_contiguous_length(spans, "offset") <= capacity
        for spans in by_sequence.values()
    )

"""Sparse document features: hashed words, structural statistics and hashed metadata."""

import string
import zlib

import numpy as np
import pyarrow as pa

from alphaloom.llm.arrays import (
    sizes_to_offsets,
    flatten_binary_array,
    split_words,
    lower_ascii,
    offsets_to_segment_ids,
    split_on_whitespace,
    segment_sums,
)
from alphaloom.llm.factorization_machine import SparseRows

# Feature index layout: words first, then metadata, then statistics.
WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 12
N_STATISTICS = 14
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS

# Byte classes whose frequencies are used as features: uppercase, lowercase, digits, prose
# punctuation, other symbols, newlines and non-ASCII bytes.
_PROSE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    b"\n",
    bytes(range(0x80, 0x100)),
)


def featurize(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Build one sparse feature row per text. `metadata` holds one row of hashes per text."""
    words, word_offsets = split_on_whitespace(lower_ascii(texts))
    encoded_words = words.dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded_words.dictionary.to_pylist()), np.int64
    )[encoded_words.indices]
    n_words = np.diff(word_offsets)
    text_ids, buckets, counts = _count_values_per_text(
        offsets_to_segment_ids(word_offsets), hashes % WORD_BUCKETS
    )
    term_frequencies = counts / n_words[text_ids]

    vocabulary_offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    statistics = np.column_stack(
        [
            np.ones(len(texts)),
            *_layout_statistics(texts, n_words),
            np.diff(vocabulary_offsets) / np.maximum(n_words, 1),
            np.sqrt(segment_sums(term_frequencies**2, vocabulary_offsets)),
            _repeated_bigram_ratio(hashes, word_offsets),
        ]
    )
    fixed_features = np.column_stack(
        [
            WORD_BUCKETS + metadata % METADATA_BUCKETS,
            np.broadcast_to(
                np.arange(N_FEATURES - N_STATISTICS, N_FEATURES), statistics.shape
            ),
        ]
    )
    fixed_values = np.column_stack([np.ones(metadata.shape), statistics])
    insert_positions = np.repeat(vocabulary_offsets[1:], fixed_features.shape[1])
    return SparseRows(
        np.insert(buckets, insert_positions, fixed_features.ravel()).astype(np.int32),
        np.insert(
            np.sqrt(term_frequencies), insert_positions, fixed_values.ravel()
        ).astype(np.float32),
        vocabulary_offsets + np.arange(len(texts) + 1) * fixed_features.shape[1],
    )


def _layout_statistics(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Compute features for word count, word length, duplicate line ratio and byte class ratios."""
    data, offsets = flatten_binary_array(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    byte_counts = np.array(
        [np.bincount(t, minlength=256) for t in np.split(data, offsets[1:-1])]
    )
    lines, line_offsets = split_words(data, offsets, data == ord("\n"))
    text_ids, _, _ = _count_values_per_text(
        offsets_to_segment_ids(line_offsets),
        np.asarray(lines.dictionary_encode().indices),
    )
    n_lines = np.diff(line_offsets)
    return [
        np.log1p(n_words) / 8,
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 4,
        (n_lines - np.bincount(text_ids, minlength=len(texts)))
        / np.maximum(n_lines, 1),
        *(
            np.sqrt(byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes)
            for byte_class in _BYTE_CLASSES
        ),
    ]


def _repeated_bigram_ratio(hashes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return each text's number of repeated word bigrams divided by its word count."""
    text_ids = offsets_to_segment_ids(word_offsets)
    is_same_text = text_ids[1:] == text_ids[:-1]
    bigram_hashes = (hashes[:-1] * 31 + hashes[1:]) & 0xFFFFFFFF
    text_ids, _, counts = _count_values_per_text(
        text_ids[1:][is_same_text], bigram_hashes[is_same_text]
    )
    n_words = np.diff(word_offsets)
    return np.bincount(text_ids, counts - 1, len(n_words)) / np.maximum(n_words, 1)


def _count_values_per_text(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text id, 32-bit value) pairs and their counts."""
    keys, counts = np.unique(text_ids << 32 | values, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts

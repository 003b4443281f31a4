import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alphaloom.llm import queries
from alphaloom.llm.online_packing import Piece, fill_windows, pack_documents
from tests.llm import corpus

LENGTHS = st.lists(st.integers(1, 12), max_size=80)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.tokenizer_file(queries.PACKING_TOKENIZER_FILE)


def pieces(lengths) -> list[Piece]:
    return [
        Piece(i, n, 0, np.arange(n, dtype="<u4").tobytes())
        for i, n in enumerate(lengths)
    ]


def fill(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def brute_force_levels(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted window fill levels from brute-force sum-of-squares bin packing.

    Each length is tried in every existing window and a new one, recomputing the cost from scratch.
    """
    levels = []
    for length in lengths:
        candidates = []
        for index, level in enumerate([*levels, 0]):
            new_levels = [*levels[:index], level + length, *levels[index + 1 :]]
            cost = sum(
                n**2
                for fill_level, n in Counter(new_levels).items()
                if fill_level < capacity
            )
            if level + length <= capacity:
                candidates.append((cost, -level, new_levels))
        levels = min(candidates)[2]
    return sorted(levels)


def validate_and_get_sequence_lengths(rows: list) -> list[int]:
    """Assert that each sequence's pieces are contiguous from offset 0; return sequence lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert min(lengths) > 0 and list(offsets) == [0, *accumulate(lengths[:-1])]
    return [
        sum(length for _, length in placements) for placements in sequences.values()
    ]


@given(LENGTHS)
def test_placement_minimizes_sum_of_squares(lengths):
    windows = list(fill_windows(pieces(lengths), 12, False, 10**6))
    assert sorted(map(fill, windows)) == brute_force_levels(lengths, 12)
    assert sorted(piece for window in windows for piece in window) == pieces(lengths)


@given(LENGTHS, st.booleans(), st.integers(1, 9))
def test_each_token_is_packed_once_for_any_open_window_limit(
    lengths, cut_to_fill, max_open
):
    windows = list(fill_windows(pieces(lengths), 12, cut_to_fill, max_open))
    packed_tokens = [
        (piece.doc_id, position, token)
        for window in windows
        for piece in window
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    ]
    assert sorted(packed_tokens) == [
        (i, j, j) for i, length in enumerate(lengths) for j in range(length)
    ]
    partial_lengths = [fill(window) for window in windows if fill(window) != 12]
    assert all(0 < length < 12 for length in partial_lengths)
    if cut_to_fill:
        assert sum(partial_lengths) < 12 and all(
            length.bit_count() == 1 for length in partial_lengths
        )


def test_padding_is_low_and_cut_to_fill_splits_few_documents():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.2, 1)) % 4_096 + 1 for _ in range(20_000)]
    unsplit_windows = list(fill_windows(pieces(lengths), 4_096, False, 2_048))
    assert 4_096 * len(unsplit_windows) < 1.003 * sum(lengths)
    filled_windows = fill_windows(pieces(lengths), 4_096, True, 2_048)
    assert (
        len(
            {
                piece.doc_id
                for window in filled_windows
                for piece in window
                if piece.start
            }
        )
        < 100
    )


def test_emits_partial_window_when_open_window_limit_is_exceeded():
    piece_iter = iter(pieces([7] * 1_000))
    next(fill_windows(piece_iter, 12, False, 20))
    assert len(list(piece_iter)) == 979


@pytest.mark.parametrize("cut_to_fill", [False, True])
def test_preserves_all_tokens_of_edge_case_documents(
    spark, tokenizer_path, cut_to_fill
):
    texts = corpus.make_edge_case_rows(5_000)
    docs = corpus.with_clashing_columns(corpus.documents(spark, texts))
    rows = (
        pack_documents(docs, tokenizer_path, 2, 64, cut_to_fill).coalesce(1).collect()
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = Counter()
    for doc_id, text in texts:
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in rows
        for position, token in enumerate(
            np.frombuffer(row.ids, "<u4", row.length), row.start
        )
    )
    lengths = validate_and_get_sequence_lengths(rows)
    assert max(lengths) == 64
    if cut_to_fill:
        assert all(length.bit_count() == 1 for length in lengths)
    else:
        assert all(row.start % 64 == 0 for row in rows)


def test_empty_input_returns_no_pieces(no_documents, tokenizer_path):
    assert pack_documents(no_documents, tokenizer_path, 2).collect() == []

import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from alphaloom.llm.packing import assemble_sequences, pack
from alphaloom.llm.queries import PACKING_TOKENIZER_FILE, tokenizer_file
from alphaloom.llm.token_pieces import tokenize_into_pieces
from tests.llm import corpus
from tests.support import make_df


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def validate_and_group_sequences(rows: list, capacity: int) -> list[list[int]]:
    """Assert that pieces are contiguous and within capacity; return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def run_packing(spark, lengths: list, capacity: int) -> list:
    rows = pack(
        make_df(spark, "length long", [(n,) for n in lengths]), capacity
    ).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    return rows


def test_assigns_pieces_by_best_fit_decreasing(spark):
    # The gap of 3 is the best fit for both length-3 pieces. The second falls back to the gap of 4.
    assert validate_and_group_sequences(
        run_packing(spark, [2, 3, 3, 6, 7, 8], 10), 10
    ) == [[6, 3], [7, 3], [8, 2]]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(512, int(rng.lognormvariate(4.3, 1)) + 1),
        lambda rng: rng.randint(1, 512),
        lambda rng: rng.choice([1, 1, 1, 257]),
        lambda rng: 171,
    ],
    ids=["long-tailed", "uniform", "mostly tiny", "all equal"],
)
def test_packing_is_as_tight_as_sequential_best_fit(scattered, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3_000)]
    n_sequences = len(
        validate_and_group_sequences(run_packing(scattered, lengths, 512), 512)
    )
    assert n_sequences <= 1.005 * sequential_best_fit(lengths, 512)


def test_pieces_with_invalid_lengths_are_returned_unassigned(spark):
    pieces = make_df(
        spark, "length long", [(None,), (0,), (-1,), (11,), (10,), (5,), (5,)]
    )
    rows = pack(
        corpus.with_clashing_columns(pieces).withColumn("offset", lit("x")), 10
    ).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, -1, 11}
    assert validate_and_group_sequences(
        [row for row in rows if row.offset is not None], 10
    ) == [[5, 5], [10]]
    corpus.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_and_only_long_documents_are_split(
    spark, name
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAtsİ' \n\t1.,é́ 漢", k=30)) for _ in range(300)
    ]
    boundary_texts = [" ".join(["a"] * n) for n in (62, 63, 64, 127)]
    rows = corpus.make_edge_case_rows() + list(
        enumerate(random_texts + boundary_texts, 100)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected[doc_id, start // 64, start, len(piece), piece.tobytes()] += 1
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    pieces = tokenize_into_pieces(docs, tokenizer_file(name), end_id=1, max_tokens=64)
    assert Counter(map(tuple, pieces.collect())) == expected


def test_empty_input_returns_no_sequences(spark):
    assert run_packing(spark, [], 10) == []


def test_assemble_sequences_concatenates_ids_in_offset_order(spark):
    schema = (
        "doc_id long, piece int, length long, ids binary, sequence_id long, offset long"
    )
    one_token = np.array([1], "<u4").tobytes()
    two_tokens = np.array([49_407, 1], "<u4").tobytes()
    rows = [
        (None, 0, 1, one_token, 0, 2),
        (7, 0, 2, two_tokens, 0, 0),
        (7, 0, 2, two_tokens, 1, 0),
    ]
    pieces = corpus.with_clashing_columns(
        make_df(spark, schema, [*rows, (8, 0, 0, b"", None, None)])
    )
    assert sorted(assemble_sequences(pieces).collect()) == [
        (0, two_tokens + one_token, [(0, 2, 7, 0), (2, 1, None, 0)]),
        (1, two_tokens, [(0, 2, 7, 0)]),
    ]
    assert assemble_sequences(pieces.limit(0)).collect() == []

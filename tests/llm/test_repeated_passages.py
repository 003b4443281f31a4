import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alphaloom.llm.anchors import Anchors, find_periodic_spans
from alphaloom.llm.arrays import sizes_to_offsets
from alphaloom.llm.repeated_passages import remove_repeated_passages
from alphaloom.llm.scratch import Scratch
from alphaloom.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm import corpus
from tests.llm.corpus import generate_prose

FILLERS = [" ", "-", "\0", "─", ". ", "🙂"]


def make_padded_table(seed: int, filler: str, widths: range, n_cells: int) -> str:
    """Generate random cells, each padded with filler of an approximate byte width from `widths`."""
    rng = random.Random(seed)
    filler_size = len(filler.encode())
    cells = (
        rng.randbytes(5).hex() + filler * (rng.choice(widths) // filler_size)
        for _ in range(n_cells)
    )
    return "".join(cells)


def brute_force_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    def sliding_windows(text: bytes) -> list[bytes]:
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    counts = Counter(window for text in texts for window in sliding_windows(text))
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def assert_matches_brute_force(rows: list, length: int) -> None:
    texts = [(row.text or "").encode() for row in rows]
    for row, text, spans in zip(rows, texts, brute_force_spans(texts, length)):
        assert [tuple(span) for span in row.spans] == spans
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        kept_segments = [
            text[start:stop] for start, stop in zip(edges[::2], edges[1::2])
        ]
        assert row.kept_bytes == b"".join(kept_segments)
        decoded_text = "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        assert row.kept_text == (decoded_text if spans else row.text)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("depth", [3, 64, 200, 5_000])
def test_buckets_form_suffix_array_with_long_common_prefixes(depth):
    rng = random.Random(depth)
    passage = bytes(rng.choices(b"ab\0", k=300))
    parts = [
        passage[rng.randrange(50) : rng.randrange(100, 300)] + b"\xff"
        for _ in range(15)
    ]
    text = b"".join([*parts, b"a" * 500, b"abc" * 150])
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth)
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), bucket_size=256))
    suffix_array = np.concatenate(buckets).tolist()
    assert len(buckets) > 4 and sorted(suffix_array) == list(range(len(text)))
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 14),
    st.integers(0, 13),
)
def test_runs_cover_all_windows_and_equal_windows_share_an_anchor(texts, length, width):
    data = "".join(texts).encode()
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    anchors = Anchors(
        np.frombuffer(data, np.uint8), offsets, length, width % length + 1
    )
    runs = anchors.runs()
    hashes = anchors.hashes(runs.anchor_start)
    anchor_by_window = {}
    starts = []
    for first_window, n_windows, anchor in zip(
        runs.first_window, runs.n_windows, hashes
    ):
        for start in range(first_window, first_window + n_windows):
            assert (
                anchor_by_window.setdefault(data[start : start + length], anchor)
                == anchor
            )
            starts.append(start)
    assert starts == [
        s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - length + 1)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 60)))),
    st.integers(1, 20),
)
def test_skipped_periodic_windows_occur_twice_among_retained_windows_of_same_text(
    text_specs, length
):
    texts = ["".join(unit * n for unit, n in spec).encode() for spec in text_specs]
    data = b"".join(texts)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    edges = find_periodic_spans(np.frombuffer(data, np.uint8), offsets, length)
    assert edges == sorted(set(edges))
    skipped = {start for span in zip(edges[::2], edges[1::2]) for start in range(*span)}
    for text_start, text_end in zip(offsets, offsets[1:]):
        window_starts = set(range(text_start, text_end - length + 1))
        retained_counts = Counter(
            data[start : start + length] for start in window_starts - skipped
        )
        assert all(
            retained_counts[data[start : start + length]] > 1
            for start in window_starts & skipped
        )
        skipped -= window_starts
    assert not skipped


def test_long_periodic_texts_produce_few_pieces(spark, monkeypatch):
    row_counts = Counter()
    original_store = Scratch.store

    def counting_store(scratch, df, label):
        stored_df = original_store(scratch, df, label)
        row_counts[label] += stored_df.count()
        return stored_df

    monkeypatch.setattr(Scratch, "store", counting_store)
    periodic_texts = [" " * 2_000_000, "-=é" * 250_000, ("\0" * 60 + "x") * 8_000]
    texts = [
        f"{generate_prose(n, 60)}{text}{generate_prose(-n, 60)}"
        for n, text in enumerate(periodic_texts, 1)
    ]
    texts += [f"<{text[7:207]}>" for text in periodic_texts]
    docs = corpus.documents(spark, enumerate(texts))
    assert_matches_brute_force(remove_repeated_passages(docs).collect(), 200)
    assert 0 < row_counts["pieces"] < 2_000


@pytest.mark.parametrize("filler", FILLERS)
@pytest.mark.parametrize("widths", [range(20, 60), range(60, 200), range(200, 400)])
def test_padded_text_produces_few_runs(filler, widths):
    data = np.frombuffer(make_padded_table(0, filler, widths, 1_000).encode(), np.uint8)
    offsets = np.array([0, len(data)])
    runs = Anchors(data, offsets, 200, 67).runs(find_periodic_spans(data, offsets, 200))
    assert len(runs.text) < len(data) / 18


def test_padded_tables_match_brute_force(spark):
    texts = [
        make_padded_table(n, filler, range(5, 400), 150)
        for n, filler in enumerate(FILLERS * 2)
    ]
    texts += [text[1_003:2_500] for text in texts[::2]]
    docs = corpus.documents(spark, enumerate(texts))
    assert_matches_brute_force(
        remove_repeated_passages(docs, pieces_per_anchor=20).collect(), 200
    )


def test_edge_case_rows_match_brute_force(spark):
    ascii_prose = generate_prose(20, 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_prose[:200]
    below_threshold = ascii_prose[300:499]
    split_passage = ascii_prose[600:900]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4{generate_prose(21, 50)}5{at_threshold}",
        f"6{below_threshold}7",
        f"8{below_threshold}9",
        *(split_passage[:150], split_passage[150:], split_passage),
        "z" * 200,
        "y" * 201,
        "on and " * 3_000,
        # The trailing characters share their first two UTF-8 bytes, the leading ones their last two.
        f"あ{ascii_prose[1000:1200]}あ",
        f"䁂{ascii_prose[1000:1200]}い",
        # Spans also split 2- and 4-byte characters. Adjacent U+FFFD characters must be preserved.
        f"\ufffdé{ascii_prose[1300:1500]}🙂\ufffd",
        f"\ufffd©{ascii_prose[1300:1500]}🙃\ufffd",
        f"🙂{ascii_prose[1550:1750]}\ufffd",
        f"😂{ascii_prose[1550:1750]}x",
        generate_prose(0, 30_000)[70_000:70_400],
    ]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts, 100))
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = remove_repeated_passages(docs.withColumn("spans", docs.text)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert_matches_brute_force(result, 200)
    n_spans = {row.doc_id: len(row.spans) for row in result}
    assert [n_spans[doc_id] for doc_id in range(100, 110)] == [
        1,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("length", [5, 200])
def test_skewed_anchors_are_split_without_missing_repeats(scattered, length):
    passage = generate_prose(30, 60)
    line = generate_prose(31, 25)
    texts = [
        f"{generate_prose(i, 40)} {passage} {generate_prose(-i, 30)} {line} {i}"
        for i in range(1, 40)
    ]
    texts += [texts[0]] * 30 + [texts[1][:450] + "!"]
    docs = corpus.documents(scattered, enumerate(texts))
    assert_matches_brute_force(
        remove_repeated_passages(docs, length, pieces_per_anchor=3).collect(), length
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []

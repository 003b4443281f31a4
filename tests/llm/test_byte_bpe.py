import random
import re
import string

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from alphaloom.errors import InputError
from alphaloom.llm import byte_bpe
from alphaloom.llm.queries import BYTE_BPE_RANKS_FILE, tokenizer_file
from tests.llm import corpus
from tests.support import make_df


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return tokenizer_file(BYTE_BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def encoder(ranks_path) -> byte_bpe.Encoder:
    return byte_bpe.Encoder(byte_bpe.read_ranks(ranks_path), byte_bpe.split_pattern())


@pytest.fixture(scope="module")
def library(ranks_path):
    return build_reference_encoder(byte_bpe.read_ranks(ranks_path))


def build_reference_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def encode_texts(encoder: byte_bpe.Encoder, texts: list[str]) -> list[list[int]]:
    return encoder(pa.array(texts, pa.binary())).to_pylist()


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks_path, library):
    docs_df = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    two_step_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks_path), ranks_path)
    single_pass_df = byte_bpe.encode_and_decode(
        docs_df.withColumn("ids", docs_df.text), ranks_path
    )
    for result_df in (two_step_df, single_pass_df):
        rows = result_df.collect()
        assert len(rows) == len(corpus.make_edge_case_rows())
        for row in rows:
            assert row.ids == library(row.text or "")
            assert row.decoded == (row.text or "").encode()
        corpus.assert_conflicting_columns_preserved(rows)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("atsS' \n\t1.é  \x1c漢", max_size=24), min_size=1, max_size=8))
def test_chunking_does_not_change_tokenization(encoder, library, texts):
    assert encode_texts(encoder, texts) == [library(text) for text in texts]


def test_very_long_words_match_tiktoken(encoder, library):
    rng = random.Random(0)
    texts = [
        "a" * 100_001,
        " " + "a" * 20_000,
        "x" + "ha" * 9_000,
        "y" + " " * 5_000 + "z",
        "." + "-" * 7_777,
        "1" * 1_000,
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
        "".join(rng.choices("漢字日本語中文", k=3_000)),
    ]
    assert encode_texts(encoder, texts) == [library(text) for text in texts]


def test_merges_leftmost_lowest_rank_pair_first():
    merged_tokens = [b"bc", b"aa", b"ab", b"aaa", b"xyz"]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    texts = ["abc", "aaaaa", "aab", "xyz", "xyzz"]
    token_ids = encode_texts(byte_bpe.Encoder(ranks, byte_bpe.split_pattern()), texts)
    assert token_ids == [[97, 256], [257, 259], [257, 98], [260], [120, 121, 122, 122]]
    assert token_ids == [build_reference_encoder(ranks)(text) for text in texts]


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(spark, ranks_path):
    lead_byte_id = byte_bpe.read_ranks(ranks_path)[b"\xc3"]
    id_lists = [
        None,
        [],
        [lead_byte_id],
        [lead_byte_id, 10**6],
        [None],
        [-1],
        [lead_byte_id, lead_byte_id],
    ]
    ids_df = make_df(
        spark, "n int, ids array<int>", list(enumerate(id_lists))
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.decode(ids_df, ranks_path).collect()]
    assert decoded == [b"", b"", b"\xc3", None, None, None, b"\xc3\xc3"]


def test_empty_input_returns_no_rows(no_documents, ranks_path):
    assert byte_bpe.encode_and_decode(no_documents, ranks_path).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))


def test_pretokenization_matches_tiktoken_for_all_code_points():
    # With these ranks each full regex match is one token, so tiktoken's IDs reveal its split points.
    ranks = {bytes([byte]): byte for byte in range(256)}
    pretokenize = re.compile(byte_bpe.split_pattern()).findall
    for plane in range(17):
        code_points = (
            n for n in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= n < 0xE000
        )
        text = "".join(f"a{chr(n)}'s 1{chr(n)}." for n in code_points)
        words = [word.encode() for word in pretokenize(text)]
        vocab = {
            word: rank for rank, word in enumerate(dict.fromkeys([*ranks, *words]))
        }
        assert build_reference_encoder(vocab)(text) == [vocab[word] for word in words]


def test_recent_unicode_letters_match_tiktoken(encoder, library):
    texts = [
        f"a{chr(n)}'s" for n in [*range(0xA7C0, 0xA7F2), *range(0x10000, 0x34000, 61)]
    ]
    assert encode_texts(encoder, texts) == [library(text) for text in texts]

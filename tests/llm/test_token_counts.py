import struct
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from alphaloom.llm.queries import SENTENCEPIECE_MODEL_FILE, tokenizer_file
from alphaloom.llm.token_counts import UnigramCounter, count_tokens
from tests.llm import corpus

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
PIECES = st.text("ab▁é", min_size=1, max_size=3)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(SENTENCEPIECE_MODEL_FILE)


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    return Unigram([("<unk>", 0.0), *BYTE_PIECES, *scores.items()], 0, byte_fallback)


def build_reference_counter(model_path: str) -> Callable[[str], int]:
    """Build a token counter from the model file's normal pieces, using `tokenizers` Unigram."""
    model = SentencePieceProcessor(model_file=model_path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(259, len(model))}
    reference_model = build_reference_model(scores, byte_fallback=True)
    return lambda text: len(reference_model.tokenize(model.normalize(text)))


def counts(counter: UnigramCounter, texts: list[str]) -> list[int]:
    return counter(pa.array(texts, pa.binary())).to_pylist()


def test_counts_match_reference_unigram_model(spark, model_path):
    reference_counter = build_reference_counter(model_path)
    # Skip texts containing a literal byte-piece name, which `tokenizers` treats as that piece.
    rows = [
        row for row in corpus.make_edge_case_rows() if "<0x41>" not in (row[1] or "")
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = count_tokens(docs.withColumn("n_tokens", docs.text), model_path).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.n_tokens == reference_counter(row.text or "")
    corpus.assert_conflicting_columns_preserved(result)


def test_counts_match_sentencepiece_in_unigram_mode(model_path):
    # Later protobuf fields override earlier ones, so this sets the trainer's model type to unigram.
    proto = Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    # Runs of spaces score -1e9, which swamps other scores in SentencePiece's float32 arithmetic.
    proto = proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    model = SentencePieceProcessor(model_proto=proto)
    texts = [corpus.generate_prose(seed, 60) for seed in range(600)] + [
        "a <s> <0x41>",
        "two\nlines",
    ]
    expected = [len(ids) for ids in model.encode(texts)]
    assert counts(UnigramCounter.of_model(model), model.normalize(texts)) == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    # abc + d and a + b + cd both score -3.
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert counts(UnigramCounter(scores, byte_fallback=False), ["abcd", "abc"]) == [
        3,
        1,
    ]


@pytest.mark.parametrize(("byte_fallback", "expected"), [(False, 3), (True, 7)])
def test_unknown_characters_fuse_or_fall_back_to_bytes(byte_fallback, expected):
    assert counts(UnigramCounter({"a": -1.0}, byte_fallback), ["aé漢a"]) == [expected]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(PIECES, st.sampled_from([-1.0, -2.0, -3.0]), min_size=1),
    st.lists(st.text("ab▁éz", max_size=14), min_size=1, max_size=4),
    st.booleans(),
)
def test_counts_match_reference_with_tied_scores(scores, texts, byte_fallback):
    reference_model = build_reference_model(scores, byte_fallback)
    expected = [len(reference_model.tokenize(text)) for text in texts]
    assert counts(UnigramCounter(scores, byte_fallback), texts) == expected


def test_empty_input_returns_no_counts(no_documents, model_path):
    assert count_tokens(no_documents, model_path).collect() == []

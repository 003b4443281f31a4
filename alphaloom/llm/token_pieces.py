"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from alphaloom.llm.arrays import (
    WordCache,
    make_batched_udf,
    sizes_to_offsets,
    flatten_binary_array,
    build_binary_array,
    split_at_pretoken_boundaries,
    concat_lists_by_segment,
    build_list_array,
    get_offsets,
)
from alphaloom.llm.rows import text_bytes

ID_BYTES = 4

# Detects whether a tokenizer ignores case and whitespace, and splits letters from other characters.
_PROBE_TEXT = "The  cat's HAT,\n\n\tisn't it? x9 2024 a-b (c_d) naïve ÉTÉ é 漢字 word.Word \r\nend "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Return one row per piece, with `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each document is encoded as the ids of its full `text` followed by `end_id`, so a null or empty
    text yields one id. Only documents longer than `max_tokens` are split, every `max_tokens` ids.
    `ids` is packed as little-endian uint32. Null `doc_id`s and duplicate rows are processed as usual.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenize_udf = make_batched_udf(
        docs.sparkSession,
        lambda: PieceTokenizer(tokenizer_json, end_id, max_tokens),
        "array<binary>",
    )
    tokenized_df = docs.select("doc_id", tokenize_udf(text_bytes()).alias("pieces"))
    return tokenized_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class PieceTokenizer:
    """Tokenizes texts into pieces, caching ids per word if words are encoded independently."""

    def __init__(self, tokenizer_json: str, end_id: int, max_tokens: int):
        self._end_id = end_id
        self._max_tokens = max_tokens
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        self._phrase_ids = WordCache(self._encode_phrases)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._goes_by_word = self._encode_by_word(probe).equals(
            self._encode_whole(probe)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        n_ids = np.diff(get_offsets(ids))
        terminated_ids = np.insert(
            np.asarray(ids.flatten()), np.cumsum(n_ids), self._end_id
        )
        piece_offsets = sizes_to_offsets(n_ids // self._max_tokens + 1)
        lengths = np.full(piece_offsets[-1], self._max_tokens)
        lengths[piece_offsets[1:] - 1] = n_ids % self._max_tokens + 1
        packed = terminated_ids.astype("<u4", copy=False).view(np.uint8)
        return build_list_array(
            build_binary_array(packed, sizes_to_offsets(lengths) * ID_BYTES),
            piece_offsets,
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        if not self._goes_by_word:
            return self._encode_whole(texts)
        ids = self._encode_by_word(texts)
        # Added tokens (e.g. end-of-text) may span words, so re-encode texts containing one in full.
        data, offsets = flatten_binary_array(texts)
        find = data.tobytes().find
        fallback_rows = [
            row
            for token in self._added_tokens
            for row in range(len(texts) if find(token) >= 0 else 0)
            if find(token, offsets[row], offsets[row + 1]) >= 0
        ]
        if not fallback_rows:
            return ids
        indices = np.arange(len(texts))
        indices[fallback_rows] = len(texts) + np.arange(len(fallback_rows))
        return pa.concat_arrays(
            [ids, self._encode_whole(texts.take(fallback_rows))]
        ).take(indices)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        phrases, text_offsets = split_at_pretoken_boundaries(texts)
        return concat_lists_by_segment(self._phrase_ids(phrases), text_offsets)

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        """Encode phrases, passing words of only ASCII letters directly to the model.

        Once stripped and lowercased, these need no further normalisation or pre-tokenization.
        """
        words = [phrase.lstrip().lower() for phrase in phrases.to_pylist()]
        is_alpha = np.fromiter(map(bytes.isalpha, words), bool)
        tokenize = self._tokenizer.model.tokenize
        alpha_ids = _to_id_list_array(
            [[t.id for t in tokenize(w.decode())] for w in words if w.isalpha()]
        )
        other_ids = self._encode_whole(phrases.filter(~is_alpha))
        order = np.argsort(~is_alpha, kind="stable")
        return pa.concat_arrays([alpha_ids, other_ids]).take(
            np.argsort(order, kind="stable")
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        return _to_id_list_array(
            [encode(string, add_special_tokens=False).ids for string in strings]
        )


def _to_id_list_array(ids: list[list[int]]) -> pa.Array:
    sizes = np.fromiter(map(len, ids), np.int64)
    return build_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(sizes)
    )

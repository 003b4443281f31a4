"""Byte-level BPE encoding and decoding, run as SQL on an in-process DuckDB database in each task.

Texts are pre-tokenized into words with the split pattern. Each distinct word is expanded to one
row per byte, and a recursive query merges its leftmost lowest-rank pair until no pair is in the
merge table. Decoding joins the ids to the vocabulary and concatenates the tokens in order. Neither
direction requires a shuffle.
"""

import base64
import re
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from alphaloom.errors import InputError
from alphaloom.llm.arrays import (
    Kernel,
    WordCache,
    make_batched_udf,
    bounded_slices,
    sizes_to_offsets,
    flatten_binary_array,
    build_binary_array,
    split_at_pretoken_boundaries,
    concat_lists_by_segment,
    build_list_array,
    get_offsets,
    offsets_to_segment_ids,
)
from alphaloom.llm.rows import text_bytes, unwrap_row, wrap_row

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
# Merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query recurses once per merge, so long words are processed in overlapping windows.
_WINDOW_STEP = 96
_WINDOW_OVERLAP = 32
_ROWS_PER_QUERY = 2_000_000
_IDS_PER_QUERY = 250_000

# Each row holds a token, its byte range and the next token. A token's id is also its rank, so a
# word's minimum `choice` is its leftmost lowest-rank pair. The pair's right row becomes the merged
# token, its left row is dropped, and the preceding row's successor is updated.
BPE_MERGE_SQL = """
WITH RECURSIVE steps AS (
    SELECT word, 0 AS step, start, start + 1 AS stop, token, successor FROM symbols
    UNION ALL
    SELECT word, step + 1,
           CASE WHEN stop = pair_stop THEN pair_start ELSE start END,
           stop,
           CASE WHEN stop = pair_stop THEN merged ELSE token END,
           CASE WHEN stop = pair_start THEN merged ELSE successor END
    FROM steps JOIN (
        SELECT word, (choice >> 40)::INTEGER AS merged,
               ((choice >> 20) & 1048575)::INTEGER AS pair_start,
               (choice & 1048575)::INTEGER AS pair_stop
        FROM (
            SELECT word, min(merged * 1099511627776 + start::BIGINT * 1048577 + width) AS choice
            FROM steps JOIN merges USING (token, successor)
            GROUP BY word
        )
    ) USING (word)
    WHERE start <> pair_start
)
SELECT word, start, token
FROM steps SEMI JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY word, start
"""

# Individual tokens may not be valid UTF-8, so they are concatenated as hex strings.
DECODE_TEXTS_SQL = """
SELECT text, count(*) AS n_tokens, unhex(string_agg(digits, '' ORDER BY position)) AS bytes
FROM tokens JOIN vocabulary USING (token)
GROUP BY text
ORDER BY text
"""


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add an `ids` column with the token ids of `text`, matching tiktoken without special tokens.

    Null and empty texts produce no ids. Among pairs of equal rank, the leftmost is merged first.
    Texts and words may be of any length, and duplicate rows are encoded identically.
    """
    ranks = read_ranks(ranks_path)
    pattern = split_pattern()
    encode_udf = make_batched_udf(
        docs.sparkSession, lambda: Encoder(ranks, pattern), "array<int>"
    )
    return docs.withColumn("ids", encode_udf(text_bytes()))


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `ids`.

    An empty or null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ranks = read_ranks(ranks_path)
    decode_udf = make_batched_udf(
        encoded_df.sparkSession, lambda: Decoder(ranks), "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", array())))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF pass instead of two."""
    ranks = read_ranks(ranks_path)
    pattern = split_pattern()

    def build_kernel() -> Kernel:
        encoder = Encoder(ranks, pattern)
        decoder = Decoder(ranks)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return round_trip

    round_trip_udf = make_batched_udf(
        docs.sparkSession, build_kernel, "ids array<int>, decoded binary"
    )
    wrapped_df = wrap_row(docs, coded=round_trip_udf(text_bytes()))
    return unwrap_row(wrapped_df, ids=col("coded.ids"), decoded=col("coded.decoded"))


@cache
def split_pattern() -> str:
    """Return `SPLIT_PATTERN` with its letter, digit and whitespace classes expanded to ranges.

    Each regex library defines these classes from its own Unicode version. Rank files target
    tiktoken, so the ranges are derived by having tiktoken match each class against every character.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    encoding_kwargs = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }

    def expand_class(char_class: str) -> str:
        matched = tiktoken.Encoding(
            "class", pat_str=char_class, **encoding_kwargs
        ).encode_ordinary(all_chars)
        code_points = np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    # First wrap each class in brackets, unless it is already inside a bracket expression.
    pattern = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    pattern = re.sub(r"\[(.*?)]|(\\p\{[LN]}|\\s)", r"[\1\2]", pattern)
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(char_class, expand_class(char_class))
    return pattern


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank, len(token))
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 4).T
    return pa.table(list(columns), names=["token", "successor", "merged", "width"])


def _database(table_name: str, table: pa.Table):
    """Create a single-threaded in-process database with one table. Spark handles parallelism."""
    connection = duckdb.connect(config={"threads": "1", "temp_directory": ""})
    connection.register("given", table)
    connection.execute(f"CREATE TABLE {table_name} AS FROM given")
    return connection


class Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._database = _database("merges", build_merge_table(ranks))
        self._tokens = pa.array(ranks, pa.binary())
        self._single_ids = build_list_array(
            pa.array(ranks.values(), pa.int32()), np.arange(len(ranks) + 1)
        )
        self._widths = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = re.compile(pattern).findall
        self._phrase_ids = WordCache(self._encode_phrases)

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Phrases repeat heavily, so with caching only a small fraction reach the regex and query.
        phrases, text_offsets = split_at_pretoken_boundaries(texts)
        return concat_lists_by_segment(self._phrase_ids(phrases), text_offsets)

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        matches = [
            self._split(phrase.decode(errors="replace"))
            for phrase in phrases.to_pylist()
        ]
        words = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists_by_segment(
            ids, sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. One found in the vocabulary is a single token, even if no merges reach it."""
        vocab_indices = pc.index_in(words, self._tokens)
        is_token = np.asarray(vocab_indices.is_valid())
        is_long = np.diff(get_offsets(words)) > _WINDOW_STEP + _WINDOW_OVERLAP
        short_rows = np.flatnonzero(~is_token & ~is_long)
        long_rows = np.flatnonzero(~is_token & is_long)
        long_ids = [
            self._contract_long(word) for word in words.take(long_rows).to_pylist()
        ]
        ids = [
            self._single_ids.take(vocab_indices.drop_null()),
            self._contract(words.take(short_rows)),
            pa.array(long_ids, self._single_ids.type),
        ]
        order = np.concatenate([np.flatnonzero(is_token), short_rows, long_rows])
        return pa.concat_arrays(ids).take(np.argsort(order, kind="stable"))

    def _contract(self, words: pa.Array) -> pa.Array:
        """Run the recursive merge query to its fixpoint and return each word's token ids."""
        results = [self._single_ids[:0]]
        for batch in bounded_slices(
            np.diff(get_offsets(words)) ** 2 // 2, _ROWS_PER_QUERY
        ):
            data, offsets = flatten_binary_array(words[batch])
            word = offsets_to_segment_ids(offsets).astype(np.int32)
            token = self._byte_ids[data]
            successor = np.roll(token, -1)
            successor[offsets[1:] - 1] = -1
            start = (np.arange(len(data)) - offsets[word]).astype(np.int32)
            symbols = {
                "word": word,
                "start": start,
                "token": token,
                "successor": successor,
            }
            self._database.register("symbols", pa.table(symbols))
            merged = self._database.sql(BPE_MERGE_SQL).to_arrow_table()
            sizes = np.bincount(merged["word"])
            results.append(
                build_list_array(
                    merged["token"].combine_chunks(), sizes_to_offsets(sizes)
                )
            )
        return pa.concat_arrays(results)

    def _contract_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows and splice them at a shared token.

        The result is exact: a token sequence is a word's fixpoint if every adjacent pair is the
        fixpoint of its own bytes, which holds for any pair within one window. If two windows share
        no token, the later one is re-encoded from a progressively earlier start.
        """
        window_ranges = [
            (max(0, offset - _WINDOW_OVERLAP), offset + _WINDOW_STEP)
            for offset in range(0, len(word), _WINDOW_STEP)
        ]
        windows = list({word[start:stop] for start, stop in window_ranges})
        ids_by_window = dict(
            zip(windows, self._contract(pa.array(windows)).to_pylist())
        )

        def encode_with_offsets(start: int, stop: int) -> list[tuple[int, int]]:
            if (window := word[start:stop]) not in ids_by_window:
                ids_by_window[window] = self._contract(pa.array([window]))[0].as_py()
            ids = ids_by_window[window]
            return list(zip(accumulate(map(self._widths.get, ids), initial=start), ids))

        tokens = []
        for start, stop in window_ranges:
            lookback = _WINDOW_OVERLAP
            while start and not (
                shared := set(tokens[-lookback:])
                & set(encode_with_offsets(start, stop))
            ):
                start = tokens[-lookback:][0][0]
                lookback *= 2
            tail = tokens[-lookback:]
            window_tokens = encode_with_offsets(start, stop)
            if start:
                splice_at = min(shared)
                tokens[-lookback:] = (
                    tail[: tail.index(splice_at)]
                    + window_tokens[window_tokens.index(splice_at) :]
                )
            else:
                tokens = window_tokens
        return [token for _, token in tokens]


class Decoder:
    """Decodes a batch of token id lists into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        hex_tokens = [token.hex() for token in ranks]
        vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "digits": hex_tokens}
        )
        self._database = _database("vocabulary", vocabulary)

    def __call__(self, ids: pa.Array) -> pa.Array:
        batches = bounded_slices(np.diff(get_offsets(ids)), _IDS_PER_QUERY)
        return pa.concat_arrays([self._decode(ids[batch]) for batch in batches])

    def _decode(self, ids: pa.Array) -> pa.Array:
        n_tokens = np.diff(get_offsets(ids))
        text_index = offsets_to_segment_ids(sizes_to_offsets(n_tokens)).astype(np.int32)
        position = np.arange(len(text_index), dtype=np.int32)
        tokens = pa.table(
            {"text": text_index, "position": position, "token": ids.flatten()}
        )
        self._database.register("tokens", tokens)
        decoded = self._database.sql(DECODE_TEXTS_SQL).to_arrow_table()
        n_matched, n_bytes = np.zeros((2, len(ids)), np.int64)
        data, offsets = flatten_binary_array(decoded["bytes"].combine_chunks())
        n_matched[decoded["text"]], n_bytes[decoded["text"]] = decoded[
            "n_tokens"
        ], np.diff(offsets)
        return pc.if_else(
            n_matched == n_tokens,
            build_binary_array(data, sizes_to_offsets(n_bytes)),
            None,
        )

"""Compare the built-in queries with Python or SQL reference implementations on sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from alphaloom.llm import byte_bpe, queries, queries_sql
from tests.llm import test_embedding_dedup, test_simhash
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.llm.test_online_packing import validate_and_get_sequence_lengths
from tests.llm.test_packing import validate_and_group_sequences, sequential_best_fit
from tests.llm.test_repeated_passages import brute_force_spans
from tests.llm.test_token_counts import build_reference_counter
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def test_token_counts(spark, data_dir, texts):
    count_tokens = build_reference_counter(
        queries.tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = {
        doc_id: (len(text.encode()), count_tokens(text))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.token_counts(spark, data_dir)) == expected


def test_repeated_passages(spark, data_dir, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = {}
    for doc_id, text, spans in zip(texts, encoded, brute_force_spans(encoded, 200)):
        kept_bytes = bytearray(text)
        for start, stop in reversed(spans):
            del kept_bytes[start:stop]
        expected[doc_id] = (
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
    assert collect_by_id(queries.repeated_passages(spark, data_dir)) == expected


def test_simhash_groups(spark, data_dir, texts):
    expected = test_simhash.brute_force(list(texts.items()))
    expected = {
        doc_id: (f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    }
    assert collect_by_id(queries.simhash_groups(spark, data_dir)) == expected


def test_quality_scores_are_accurate_on_held_out_labels(spark, data_dir, texts):
    scores = collect_by_id(queries.quality_scores(spark, data_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    assert {doc_id: row[0] for doc_id, row in scores.items()} == {
        i: i in held_out for i in texts
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for quality in (0, 1):
        ids = held_out & {
            label["doc_id"] for label in labels if label["quality"] == quality
        }
        assert np.mean([scores[doc_id][2] == quality for doc_id in ids]) >= 0.95


def test_exact_copies(spark, data_dir):
    expected = run_sql(queries_sql.EXACT_COPIES, data_dir)
    assert_same_rows(queries.exact_copies(spark, data_dir), expected)


def test_byte_bpe_round_trip(spark, data_dir, texts):
    encode = build_reference_encoder(
        byte_bpe.read_ranks(queries.tokenizer_file(queries.BYTE_BPE_RANKS_FILE))
    )
    expected = {}
    for doc_id, text in texts.items():
        ids = encode(text)
        ids_csv = ",".join(map(str, ids))
        expected[doc_id] = (len(ids), sha256(ids_csv.encode()), sha256(text.encode()))
    assert collect_by_id(queries.byte_bpe_round_trip(spark, data_dir)) == expected


def test_balanced_shards(spark, data_dir, texts):
    shards = collect_by_id(queries.balanced_shards(spark, data_dir))
    shard_sizes, group_sizes = Counter(), Counter()
    for doc_id, text in texts.items():
        size, checksum, size_metric, shard, _, grown_shard = shards[doc_id]
        assert (size - 1, checksum) == (len(text.encode()), zlib.crc32(text.encode()))
        assert (size_metric, grown_shard) == ("bytes", None)
        shard_sizes[shard] += size
        group_sizes[text, shard] += size
    assert len(group_sizes) == len(set(texts.values())) and sorted(shard_sizes) == list(
        range(8)
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_similar_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    expected = test_embedding_dedup.brute_force_dedup(
        np.array(table["embedding"].to_pylist())
    )
    expected = {
        ids[index]: (n, ids[canonical_index], index == canonical_index)
        for index, n, canonical_index in expected
    }
    assert collect_by_id(queries.similar_embeddings(spark, data_dir)) == expected


def reference_pieces(texts) -> Counter:
    """Return the pieces that best-fit packing should produce for (doc_id, text) pairs."""
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_file(queries.PACKING_TOKENIZER_FILE)
    )
    pieces = Counter()
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4_096)):
            piece_ids = ids[start : start + 4_096]
            pieces[
                doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)
            ] += 1
    return pieces


def test_packed_sequences(spark, data_dir, texts):
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert Counter(row[:5] for row in rows) == reference_pieces(texts.items())
    lengths = [row.length for row in rows]
    assert len(validate_and_group_sequences(rows, 4_096)) <= sequential_best_fit(
        lengths, 4_096
    )


def test_benchmark_matches(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_MATCHES, data_dir)
    assert_same_rows(queries.benchmark_matches(spark, data_dir), expected)


def test_unpadded_sequences(spark, data_dir, texts):
    encode = Tokenizer.from_file(
        queries.tokenizer_file(queries.PACKING_TOKENIZER_FILE)
    ).encode
    ids = {
        i: [*encode(text, add_special_tokens=False).ids, 2] for i, text in texts.items()
    }
    rows = sorted(queries.unpadded_sequences(spark, data_dir).collect())
    tokens_seen = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in rows:
        assert (start, doc_tokens) == (tokens_seen[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert all(
        n <= 4_096 and n.bit_count() == 1
        for n in validate_and_get_sequence_lengths(rows)
    )

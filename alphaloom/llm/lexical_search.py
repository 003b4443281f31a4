"""Exact BM25 search of a corpus for a set of queries (items), such as benchmark questions.

A single pass reduces each document to its length and the term frequencies of the query terms. The
corpus statistics are computed from these vectors. Each task then builds FP-trees over its partition
and searches them with branch and bound (`document_tree`), so only each task's top-k documents are
shuffled. There are no posting lists, so very frequent terms or texts cause no skew.

Queries are broadcast in size-limited batches. Each batch takes one pass over the corpus.

Scores are integers, so they do not depend on summation order. Given N documents with at least one
term and L terms in total, a term in df documents has weight
w = floor(1000 ln((2N + 2) / (2df + 1))). A document with n terms has length normalisation
m = 100 - b + b n N div L, and each query term that occurs tf times in it contributes
w (10^9 tf div (1000 tf + k1 m)). Here b is in percent and k1 in tenths.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    xxhash64,
)

from alphaloom.errors import SettingError
from alphaloom.llm.arrays import (
    bounded_batches,
    bounded_slices,
    sizes_to_offsets,
    flatten_binary_array,
    build_binary_array,
    build_list_array,
    lower_ascii,
    get_offsets,
    cache_per_worker,
    offsets_to_segment_ids,
)
from alphaloom.llm.document_tree import (
    DocumentTree,
    QueryBatch,
    TopKResults,
    TermVectors,
)
from alphaloom.llm.rows import text_bytes
from alphaloom.llm.scratch import Scratch, store
from alphaloom.plans.groups import union_by_name

N_BEST = 10
K1_TENTHS = 8
B_PERCENT = 90
LOT_BYTES = 4 << 20

_ROW_BYTES = 16
_TEXT_BYTES_AT_ONCE = 1 << 20
_TERMS_PER_BLOCK = 1 << 13
_COUNTS_PER_TREE = 1 << 23
_TASKS_PER_MERGE = 1_024
_HITS = pa.schema(dict.fromkeys(["item_id", "doc_id", "score"], pa.int64()))


def search(
    docs: DataFrame,
    queries: DataFrame,
    n_best: int = N_BEST,
    k1_tenths: int = K1_TENTHS,
    b_percent: int = B_PERCENT,
    lot_bytes: int = LOT_BYTES,
) -> DataFrame:
    """Return the top `n_best` documents scoring above 0 for each query.

    The output columns are `item_id`, `rank`, `doc_id` and `score`. Ties are broken by `doc_id`.

    Terms are runs of digits, ASCII letters and non-ASCII characters in `text`, with A to Z
    lowercased. Neither texts nor terms are truncated. Null and empty texts have no terms and match
    nothing. Repeated terms in a query count once.

    Every row of `docs` is a document, including duplicates. Documents with a null id count towards
    the statistics but are not returned. Rows of `queries` with the same `item_id`, even a null one,
    are merged into one query. Other columns are ignored. `lot_bytes` limits the broadcast size and
    does not affect the result.
    """
    if min(n_best, k1_tenths, lot_bytes) < 1 or not 0 <= b_percent < 100:
        raise SettingError(
            "n_best, k1_tenths and lot_bytes must be positive, b_percent 0 to 99"
        )
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    queries = queries.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    results = []
    with Scratch() as shared_scratch:
        for query_batch in _iter_query_batches(
            shared_scratch.store(queries, "items"), lot_bytes
        ):
            with Scratch() as scratch:
                hits = _search_query_batch(
                    texts, query_batch, n_best, k1_tenths, b_percent, scratch
                )
                merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
                hits = _best(
                    hits.withColumn("merge", merge_group), ["item_id", "merge"], n_best
                )
                results.append(
                    store(_best(hits, ["item_id"], n_best), "best-documents")
                )
    return union_by_name(results)


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise `texts` into a flat array of terms, and return it with each text's offsets into it."""
    data, text_offsets = flatten_binary_array(lower_ascii(texts))
    in_term = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    follows_term = np.append(False, in_term)
    follows_term[text_offsets] = False
    starts_term = in_term & ~follows_term[:-1]
    byte_offsets = np.flatnonzero(np.append(starts_term[in_term], True))
    return build_binary_array(data[in_term], byte_offsets), np.searchsorted(
        np.flatnonzero(starts_term), text_offsets
    )


def _iter_query_batches(queries: DataFrame, lot_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition queries into batches that exceed `lot_bytes` by at most their largest query."""
    sizes = queries.groupBy("item_id").agg(
        F.sum(length("text") + _ROW_BYTES).alias("size")
    )
    n_batches = 1
    while True:
        bucket = pmod(xxhash64("item_id"), lit(n_batches))
        batch_sizes = sizes.groupBy(bucket).agg(
            (F.sum("size") - F.max("size")).alias("load")
        )
        max_batch_size = batch_sizes.agg(F.max("load")).first()[0] or 0
        if max_batch_size <= lot_bytes:
            return (
                queries.filter(bucket == batch_id).toArrow()
                for batch_id in range(n_batches)
            )
        n_batches = math.ceil(n_batches * max_batch_size / lot_bytes)


def _search_query_batch(
    texts: DataFrame,
    query_batch: pa.Table,
    n_best: int,
    k1_tenths: int,
    b_percent: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each partition's top `n_best` documents for every query in the batch."""
    terms, term_offsets = extract_terms(query_batch["text"].combine_chunks())
    terms = terms.dictionary_encode()
    vectors = scratch.store(
        _build_term_vectors(texts, terms.dictionary), "term-vectors"
    )
    n_docs, n_terms = vectors.agg(count("*"), F.sum("n_terms")).first()
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(terms.dictionary), np.int64)
    doc_freqs[np.asarray(doc_counts["term"])] = np.asarray(doc_counts["count"])

    item_ids = (
        query_batch["item_id"]
        .combine_chunks()
        .take(offsets_to_segment_ids(term_offsets))
    )
    blocks = _build_query_blocks(item_ids, np.asarray(terms.indices), doc_freqs, n_docs)
    get_blocks = cache_per_worker(texts.sparkSession, lambda: blocks)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_results = [
            TopKResults(len(block.item_ids), n_best) for block in get_blocks()
        ]
        for batch in batches:
            for block, top_k in zip(get_blocks(), block_results):
                for tree in block.trees(batch):
                    tree.search(block.items, top_k)
        for block, top_k in zip(get_blocks(), block_results):
            query_index, doc_id, score = (
                np.array(list(top_k), np.int64).reshape(-1, 3).T
            )
            yield pa.record_batch(
                [block.item_ids.take(query_index), doc_id, score], _HITS
            )

    norm = k1_tenths * _relative_length(n_docs, n_terms or 1, b_percent)
    candidates = vectors.filter(col("doc_id").isNotNull() & (size("terms") > 0))
    return candidates.withColumn("norm", norm).mapInArrow(
        search_partition, "item_id long, doc_id long, score long"
    )


def _relative_length(n_docs: int, n_terms: int, b_percent: int) -> Column:
    """Return the length normalisation m, which is 100 for a document of average length.

    The intermediate product is a decimal because it can overflow 64 bits.
    """
    product = col("n_terms").cast("decimal(12, 0)") * (b_percent * n_docs)
    return 100 - b_percent + call_function("div", product, lit(n_terms))


def _build_term_vectors(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return `n_terms`, the in-vocabulary `terms` and their `counts` for each document with terms."""
    get_vocabulary = cache_per_worker(texts.sparkSession, lambda: vocabulary)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            terms, term_offsets = extract_terms(batch["text"])
            term_ids = np.asarray(pc.index_in(terms, get_vocabulary()).fill_null(-1))
            doc_term_keys = (offsets_to_segment_ids(term_offsets) << 32 | term_ids)[
                term_ids >= 0
            ]
            doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
            doc_offsets = np.searchsorted(
                doc_term_keys, np.arange(len(batch) + 1) << 32
            )
            vectors = {
                "doc_id": batch["doc_id"],
                "n_terms": np.diff(term_offsets),
                "terms": build_list_array(doc_term_keys.astype(np.int32), doc_offsets),
                "counts": build_list_array(counts.astype(np.int32), doc_offsets),
            }
            yield pa.record_batch(vectors).filter(vectors["n_terms"] > 0)

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    return texts.mapInArrow(count_terms, schema)


class _QueryBlock(NamedTuple):
    """Queries searched in one tree traversal.

    `vocabulary` lists their terms in descending order of document frequency.
    """

    item_ids: pa.Array
    items: QueryBatch
    vocabulary: pa.Array

    def trees(self, vectors: pa.RecordBatch) -> Iterator[DocumentTree]:
        """Yield size-limited trees over the documents, restricted to this block's vocabulary."""
        docs_per_tree = max(1, _COUNTS_PER_TREE // len(self.vocabulary))
        for start in range(0, len(vectors), docs_per_tree):
            chunk = vectors[start : start + docs_per_tree]
            terms = np.asarray(
                pc.index_in(chunk["terms"].flatten(), self.vocabulary).fill_null(-1)
            )
            is_query_term = terms >= 0
            offsets = get_offsets(chunk["terms"])
            filtered_vectors = TermVectors(
                np.asarray(chunk["doc_id"]),
                np.asarray(chunk["norm"]),
                terms[is_query_term],
                np.asarray(chunk["counts"].flatten())[is_query_term],
                sizes_to_offsets(is_query_term)[offsets - offsets[0]],
            )
            yield DocumentTree(filtered_vectors, len(self.vocabulary))


def _build_query_blocks(
    item_ids: pa.Array, terms: np.ndarray, doc_freqs: np.ndarray, n_docs: int
) -> list[_QueryBlock]:
    """Group (query, term) occurrences into blocks, dropping terms that cannot affect any score."""
    weights = [
        int(1_000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    weights = np.array(weights, np.int64)
    affects_score = (doc_freqs[terms] > 0) & (weights[terms] > 0)
    terms_by_freq = np.argsort(-doc_freqs, kind="stable").astype(np.int32)
    encoded_ids = item_ids.filter(affects_score).dictionary_encode(
        null_encoding="encode"
    )
    pairs = np.stack(
        [encoded_ids.indices, np.argsort(terms_by_freq)[terms[affects_score]]]
    )
    query_indices, term_ranks = np.unique(pairs, axis=1)
    offsets = sizes_to_offsets(np.bincount(query_indices))

    blocks = []
    for block_slice in bounded_slices(np.diff(offsets), _TERMS_PER_BLOCK):
        block_offsets = offsets[block_slice.start : block_slice.stop + 1]
        block_ranks, block_terms = np.unique(
            term_ranks[block_offsets[0] : block_offsets[-1]], return_inverse=True
        )
        vocabulary = terms_by_freq[block_ranks]
        queries = QueryBatch(
            block_terms,
            weights[vocabulary][block_terms],
            block_offsets - block_offsets[0],
        )
        block_item_ids = encoded_ids.dictionary.take(
            np.arange(block_slice.start, block_slice.stop)
        )
        blocks.append(_QueryBlock(block_item_ids, queries, pa.array(vocabulary)))
    return blocks


def _best(hits: DataFrame, partition_cols: list[str], n_best: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
    )
    ranked = hits.select("item_id", rank.alias("rank"), "doc_id", "score")
    return ranked.filter(col("rank") <= n_best)

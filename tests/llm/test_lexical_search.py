import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alphaloom.llm import lexical_search
from alphaloom.llm.arrays import sizes_to_offsets
from alphaloom.llm.document_tree import (
    DocumentTree,
    QueryBatch,
    TopKResults,
    TermVectors,
)
from alphaloom.llm.lexical_search import search, extract_terms
from tests.llm import corpus
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(
    docs: list, items: list, top_k: int = 10, k1: int = 8, b: int = 90
) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(query_terms: set, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        idf = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms
        }
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in query_terms
        )

    hits = Counter()
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(query_terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        top_docs = enumerate(ranked[:top_k], 1)
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_docs
            if neg_score
        )
    return hits


def found(spark, docs: list, items: list, *args, **kwargs) -> Counter:
    input_dfs = corpus.documents(spark, docs), make_df(spark, ITEMS_SCHEMA, items)
    hits_df = search(*map(corpus.with_clashing_columns, input_dfs), *args, **kwargs)
    return Counter(map(tuple, hits_df.collect()))


@given(
    st.lists(st.text(st.characters(max_codepoint=0x17F) | st.sampled_from("🙂İ 9Zz")))
)
def test_extract_terms_matches_reference_regex(texts):
    tokens, offsets = extract_terms(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(terms, texts))


def test_score_matches_manual_calculation(spark):
    # With 2 docs and 4 terms, idf = floor(1000 ln 2) = 693 and length_norm = 10 + 90 * 3 * 2 // 4 = 145.
    expected = {(5, 1, 1, 693 * (2 * 10**9 // (2_000 + 8 * 145))): 1}
    assert (
        found(spark, [(1, "Cat, cat dog"), (2, "dog"), (3, "?")], [(5, "CAT cat")])
        == expected
    )


def test_tree_search_returns_top_k_and_prunes_most_documents():
    rng = np.random.default_rng(0)
    tf_matrix = rng.poisson(8 / np.arange(1, 401), (3_000, 400))
    doc_idx, term_idx = np.nonzero(tf_matrix)
    doc_ids = rng.permutation(len(tf_matrix))
    norms = rng.integers(700, 900, len(tf_matrix))
    vectors = TermVectors(
        doc_ids,
        norms,
        term_idx,
        tf_matrix[doc_idx, term_idx],
        sizes_to_offsets(np.bincount(doc_idx)),
    )
    query_terms = np.array([rng.choice(400, 4, replace=False) for _ in range(30)])
    top_k_results = TopKResults(len(query_terms), 5)
    queries = QueryBatch(
        query_terms.ravel(),
        query_terms.ravel() + 1,
        np.arange(0, query_terms.size + 1, 4),
    )
    n_bounds_computed = DocumentTree(vectors, 400).search(queries, top_k_results)

    tf_scores = 10**9 * tf_matrix // (1_000 * tf_matrix + norms[:, None])
    scores = (tf_scores[:, query_terms] * (query_terms + 1)).sum(axis=2).T
    expected = [
        (query_idx, doc_ids[top_idx], query_scores[top_idx])
        for query_idx, query_scores in enumerate(scores)
        for top_idx in np.lexsort((doc_ids, -query_scores))[:5]
    ]
    assert sorted(top_k_results) == sorted(expected)
    assert n_bounds_computed < scores.size / 2


def test_results_are_independent_of_batch_block_and_tree_sizes(scattered, monkeypatch):
    monkeypatch.setattr(lexical_search, "_TERMS_PER_BLOCK", 40)
    monkeypatch.setattr(lexical_search, "_COUNTS_PER_TREE", 1_000)
    docs = [
        (n, corpus.generate_prose(n if n % 3 else 0, 5 + n % 90 if n % 3 else 50))
        for n in range(600)
    ]
    items = [(n, corpus.generate_prose(n, 3 + 5 * n)) for n in range(12)]
    expected = brute_force_bm25(docs, items, 7, 12, 75)
    assert found(scattered, docs, items, 7, 12, 75, lot_bytes=1_200) == expected


def test_breaks_score_ties_by_doc_id(spark):
    docs = [(doc_id, "same words") for doc_id in range(500, -500, -1)] + [
        (-900, "other")
    ] * 2_000
    hits = found(spark, docs, [(0, "words")])
    assert sorted(hit[1:3] for hit in hits) == list(enumerate(range(-499, -489), 1))


def test_edge_case_rows_match_brute_force(spark):
    docs = corpus.make_edge_case_rows() + [
        (2**63 - 1, "a " * 70_000),
        (-(2**63), "A one"),
    ]
    items = [*enumerate(corpus.EDGE_CASE_TEXTS), (4, "two"), (4, "two"), (99, "absent")]
    items += [
        (None, corpus.generate_prose(3, 80)),
        (None, "x"),
        (50, corpus.generate_prose(9, 60_000)),
    ]
    assert found(spark, docs, items) == brute_force_bm25(docs, items)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_inputs_and_null_texts_return_no_hits(spark, docs, items):
    assert not found(spark, docs, items)

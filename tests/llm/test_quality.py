import math
import re
import string
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import length, lit, when
from pytest import approx

from alphaloom.llm import queries
from alphaloom.llm.factorization_machine import FactorizationMachine, SparseRows
from alphaloom.llm.quality import QualityClassifier
from tests.llm import corpus
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text by uppercasing prose and adding punctuation."""
    return "!! ".join(corpus.generate_prose(seed, 60).upper().split())


def reference_features(
    text: str | None, metadata: list[bytes]
) -> list[tuple[int, float]]:
    """Return (index, value) features for a text and its metadata.

    Metadata values must be passed as the raw bytes that Spark hashes.
    """
    data = (text or "").encode()
    common_punctuation = set(b".,;:?'\"-()")
    hashes = [zlib.crc32(word + b" ") for word in data.lower().split()]
    n_words = max(len(hashes), 1)
    n_bytes = max(len(data), 1)
    term_freqs = {
        word: n / n_words for word, n in Counter(h % 2**16 for h in hashes).items()
    }
    lines = [line for line in re.split(b"(?=\n)", data) if line]
    bigrams = [(31 * first + second) % 2**32 for first, second in pairwise(hashes)]
    byte_classes = [range(65, 91), range(97, 123), range(48, 58), common_punctuation]
    byte_classes += [
        set(string.punctuation.encode()) - common_punctuation,
        b"\n",
        range(128, 256),
    ]
    statistics = [
        1,
        math.log1p(len(hashes)) / 8,
        math.log1p(n_bytes / n_words) / 4,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *(
            math.sqrt(sum(map(data.count, byte_class)) / n_bytes)
            for byte_class in byte_classes
        ),
        len(term_freqs) / n_words,
        math.hypot(*term_freqs.values()),
        (len(bigrams) - len(set(bigrams))) / n_words,
    ]
    seeds = (
        xxhash.xxh64_intdigest(n.to_bytes(4, "little"), 42)
        for n in range(len(metadata))
    )
    metadata_features = [
        (2**16 + h % 2**12, 1) for h in map(xxhash.xxh64_intdigest, metadata, seeds)
    ]
    word_features = [(word, math.sqrt(freq)) for word, freq in term_freqs.items()]
    return [*word_features, *metadata_features, *enumerate(statistics, 2**16 + 2**12)]


def reference_score(model: FactorizationMachine, text: str | None) -> float:
    """Compute the `quality_scores` query's score by explicitly summing pairwise interactions."""
    size_class = (len((text or "").encode()) + 1).bit_length() - 1
    metadata = [
        size_class.to_bytes(8, "little"),
        (text or "").isascii().to_bytes(4, "little"),
    ]
    terms = np.array(
        [model.parameters[i] * x for i, x in reference_features(text, metadata)], float
    )
    margin = terms[:, 0].sum() + np.triu(terms[:, 1:] @ terms[:, 1:].T, 1).sum()
    return 1 / (1 + math.exp(-margin))


@pytest.fixture
def random_case() -> tuple[FactorizationMachine, SparseRows]:
    rng = np.random.default_rng(0)
    features = np.array([0, 3, 4, 7, 1, 3, 9])
    offsets = np.array([0, 4, 4, 7])
    model = FactorizationMachine(rng.normal(0, 0.5, (10, 4)))
    return model, SparseRows(features, rng.normal(size=7), offsets)


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions(random_case):
    model, rows = random_case
    expected = []
    for start, stop in zip(rows.bounds, rows.bounds[1:]):
        terms = (
            model.parameters[rows.features[start:stop]] * rows.values[start:stop, None]
        )
        margin = terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-margin)))
    assert model.probabilities(rows) == approx(expected)


def test_gradient_matches_finite_differences(random_case):
    (model, rows), labels = random_case, np.array([1.0, 0.0, 0.0])

    def log_loss(parameters: np.ndarray) -> float:
        probabilities = FactorizationMachine(parameters).probabilities(rows)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).sum()

    step = np.random.default_rng(1).normal(0, 1e-6, model.parameters.shape)
    features, gradient = model.gradient(rows, labels)
    loss_delta = log_loss(model.parameters + step) - log_loss(model.parameters - step)
    assert loss_delta == approx(2 * (gradient * step[features]).sum(), rel=1e-5)


def test_fit_uses_every_example_equally_often(monkeypatch):
    n_rows, usage_counts = 100_000, Counter()
    rows = SparseRows(np.zeros(n_rows, int), np.ones(n_rows), np.arange(n_rows + 1))

    def counting_gradient(model, batch, labels):
        usage_counts.update(labels.tolist())
        return np.array([0]), np.zeros((1, 2))

    monkeypatch.setattr(FactorizationMachine, "gradient", counting_gradient)
    FactorizationMachine.fit(rows, np.arange(n_rows), 1, 1)
    assert len(usage_counts) == n_rows and len(set(usage_counts.values())) == 1


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    texts = {
        i: generate_corrupted_text(i) if i % 4 == 0 else corpus.generate_prose(i, 60)
        for i in range(80)
    }
    texts |= enumerate(corpus.EDGE_CASE_TEXTS, 100)
    held_out = {i for i in texts if zlib.crc32(b"%d" % i) % 5 == 0}
    scores = []
    for flip in (0, 1):
        data_dir = f"{tmp_path}/{flip}"
        rows = [
            (i, text, f"{i % 4 * flip}", f"{i % 4 + flip}") for i, text in texts.items()
        ]
        docs = make_df(
            spark, "doc_id long, text string, lang string, source string", rows
        )
        docs.write.parquet(f"{data_dir}/documents.parquet")
        labels = [(i, (i % 4 > 0) ^ flip * (i in held_out)) for i in range(80)]
        make_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores.append(
            {
                r.doc_id: r.score
                for r in queries.quality_scores(spark, data_dir).collect()
            }
        )
    model = queries.quality_classifier(spark, data_dir).machine
    expected = {doc_id: reference_score(model, text) for doc_id, text in texts.items()}
    assert scores[0] == scores[1] == approx(expected, abs=1e-5)


def test_learns_interaction_between_words_and_metadata(spark):
    # The label is the XOR of the word and the section, which no linear model can represent.
    rows = [
        (i, f"{'ab'[i % 2]} " * 5 + corpus.generate_prose(i, 5), "xy"[i // 2 % 2])
        for i in range(400)
    ]
    docs = make_df(spark, "doc_id long, text string, section string", rows)
    labels = make_df(spark, LABELS_SCHEMA, [(i, (i + i // 2) % 2) for i in range(300)])
    scored = QualityClassifier.fit(docs, labels, ["section"]).score(
        docs.filter("doc_id >= 300")
    )
    assert all(
        row.predicted == (row.doc_id + row.doc_id // 2) % 2 for row in scored.collect()
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    examples = [
        (i, generate_corrupted_text(i) if i % 4 == 0 else corpus.generate_prose(i, 60))
        for i in range(100, 200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(100, 200)]
    labels += [(None, 1), (0, None), (1, 7), (4, 0), (4, 1), (101, 1), (999, 0)]
    corrupted_tail_text = (
        corpus.generate_prose(7, 60)
        + " "
        + " ".join(generate_corrupted_text(seed) for seed in range(40))
    )
    rows = [
        *corpus.make_edge_case_rows(),
        *examples,
        examples[0],
        (300, generate_corrupted_text(1)),
        (301, corrupted_tail_text),
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    labels = make_df(spark, LABELS_SCHEMA, labels)
    metadata = [when(length("text") > 3, "long")]

    model = QualityClassifier.fit(docs, labels, metadata, max_examples=80)
    repartitioned_model = QualityClassifier.fit(
        docs.repartition(7), labels, metadata, max_examples=80
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    scored = model.score(docs.withColumn("score", lit("old"))).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    score_by_text = {row.text: row.score for row in scored}
    assert all(row.score == score_by_text[row.text or ""] for row in scored)
    assert (
        max(
            score_by_text[generate_corrupted_text(1)],
            score_by_text[corrupted_tail_text],
        )
        < 0.3
        < score_by_text[corpus.generate_prose(1, 80)]
    )
    corpus.assert_conflicting_columns_preserved(scored)


def test_score_is_one_half_without_training_examples(spark, no_documents):
    model = QualityClassifier.fit(no_documents, make_df(spark, LABELS_SCHEMA, []))
    assert model.score(no_documents).collect() == []
    assert model.score(corpus.documents(spark, [(1, "some text")])).first().score == 0.5

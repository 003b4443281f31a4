"""Document quality classifier: a factorisation machine over word, structure and metadata features.

The model is trained on a bounded sample of labelled documents and has a fixed size of about 2.5 MB.
Scoring takes a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, col, lit, xxhash64

from alphaloom.llm.arrays import (
    BATCH_BYTES,
    bounded_slices,
    sizes_to_offsets,
    build_list_array,
    get_offsets,
)
from alphaloom.llm.factorization_machine import FactorizationMachine, SparseRows
from alphaloom.llm.rows import text_bytes
from alphaloom.llm.text_features import N_FEATURES, featurize

MAX_EXAMPLES = 10_000
FACTORIZATION_RANK = 8
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the categorical columns it uses as features in addition to `text`."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_examples: int = MAX_EXAMPLES,
        rank: int = FACTORIZATION_RANK,
    ) -> "QualityClassifier":
        """Train on `labels.quality` for up to `max_examples` documents, sampled by `doc_id` hash.

        Labels other than 0 and 1 are ignored, and multiple labels for one document are averaged.
        Null ids never match, and duplicate document rows count once. With no training examples,
        every score is 0.5.
        """
        sample_order = (xxhash64("doc_id"), "doc_id")
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sample_order)
            .limit(max_examples)
        )
        inputs = docs.select(
            "doc_id", text_bytes().alias("text"), _hash_metadata(metadata).alias("tags")
        )
        featurize_udf = arrow_udf(
            _build_sparse_features, "features array<int>, values array<float>"
        )
        examples = (
            inputs.join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", featurize_udf("text", "tags").alias("row"))
            .groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .select("doc_id", "label", "row.*")
            .toArrow()
            .sort_by("doc_id")
        )
        features, values = (
            examples[name].combine_chunks() for name in ("features", "values")
        )
        rows = SparseRows(
            np.asarray(features.flatten()),
            np.asarray(values.flatten()),
            sizes_to_offsets(np.asarray(features.value_lengths())),
        )
        model = FactorizationMachine.fit(
            rows, np.asarray(examples["label"]), N_FEATURES, rank
        )
        return cls(model, metadata)

    def score(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

        Texts are never truncated. Null and empty texts are scored as having no words, and null
        metadata is treated as its own category. Identical inputs get identical scores.
        """
        model = self.machine

        def predict_proba(texts: pa.Array, tags: pa.Array) -> pa.Array:
            scores = [
                model.probabilities(rows) for rows in _iter_feature_batches(texts, tags)
            ]
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on the result.
        score_udf = arrow_udf(predict_proba, "double").asNondeterministic()
        scored = docs.withColumn(
            "score", score_udf(text_bytes(), _hash_metadata(self.metadata))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<long>")


def _iter_feature_batches(texts: pa.Array, tags: pa.Array) -> Iterator[SparseRows]:
    hashes = np.asarray(tags.flatten()).reshape(len(texts), -1)
    for batch_slice in bounded_slices(np.diff(get_offsets(texts)), BATCH_BYTES // 4):
        yield featurize(texts[batch_slice], hashes[batch_slice])


def _build_sparse_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
    chunks = [
        pa.StructArray.from_arrays(
            [
                build_list_array(rows.features, rows.bounds),
                build_list_array(rows.values, rows.bounds),
            ],
            ["features", "values"],
        )
        for rows in _iter_feature_batches(texts, tags)
    ]
    return pa.concat_arrays(chunks)

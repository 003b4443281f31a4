from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from alphaloom.llm.queries import quality_classifier
from alphaloom.llm.scratch import store
from tests.llm import corpus, test_simhash
from tests.llm.corpus import generate_prose
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_quality import (
    LABELS_SCHEMA,
    generate_corrupted_text,
    reference_score,
)
from tests.llm.test_queries import reference_pieces
from tests.llm.test_repeated_passages import brute_force_spans
from tests.support import make_df

PASSAGE = generate_prose(50, 70)
SEEDED_DOCS = {
    1: generate_corrupted_text(1),
    2: generate_prose(2, 200),
    3: generate_prose(2, 200),
    4: generate_prose(4, 2_000),
    5: generate_prose(4, 2_000) + " more",
    6: f"{generate_prose(6, 60)} <{PASSAGE}> {generate_prose(60, 30)}",
    7: f"{generate_prose(7, 60)} [{PASSAGE}] {generate_prose(70, 30)}",
    8: generate_prose(8, 30_000),
    9: None,
    10: "",
    None: generate_prose(11, 60),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    examples = [
        (
            i,
            (
                generate_corrupted_text(i)
                if i % 4 == 0
                else generate_prose(i, 20 * (i - 99))
            ),
        )
        for i in range(100, 160)
    ]
    docs = corpus.documents(spark, [*SEEDED_DOCS.items(), *examples, examples[1]])
    output_columns = {
        name: lit(None).cast("int") for name in ("score", "predicted", "kept", "spans")
    }
    docs = corpus.with_clashing_columns(
        docs.withColumns({"n_chars": length("text"), **output_columns})
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i in range(100, 160)] + [(8, 1), (9, 1), (10, 1)]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_the_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    snapshots = [dict(docs.select("doc_id", "text").collect())]
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name)
        assert docs.dtypes == schema
        snapshots.append(dict(docs.select("doc_id", "text").collect()))

    dropped_ids = [
        set(before) - set(after) for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [{1, *range(100, 160, 4)}, {2, 9}, {5}, set()]
    assert snapshots[-1] == {
        doc_id: text.replace(PASSAGE, "") for doc_id, text in snapshots[-2].items()
    }
    rows = docs.collect()
    assert len(rows) == len(snapshots[-1])
    assert all(row.n_chars == len(row.text) and row.score is None for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {row.doc_id for row in pieces} == set(snapshots[-1])
    assert (
        len(validate_and_group_sequences(pieces, 4_096))
        <= sum(row.length for row in pieces) // 4_096 + 2
    )


def test_pipeline_matches_chained_reference_implementations(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id")
    model = quality_classifier(spark, folder).machine
    high_quality_rows = [
        row for row in docs.collect() if reference_score(model, row.text) >= 0.3
    ]
    texts = {
        doc_id: text
        for text, doc_id in {
            row.text or "": row.doc_id for row in high_quality_rows
        }.items()
    }
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in test_simhash.brute_force(list(texts.items()))
    }
    encoded = [texts[doc_id].encode() for doc_id in canonical_ids]
    deduped_texts = []
    for text, spans in zip(encoded, brute_force_spans(encoded, 200)):
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        kept_segments = (
            text[start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
        deduped_texts.append(
            "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )

    rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row[:5] for row in rows) == reference_pieces(
        zip(canonical_ids, deduped_texts)
    )
    assert (
        len(validate_and_group_sequences(rows, 4_096))
        <= sum(row.length for row in rows) // 4_096 + 2
    )


def test_pipeline_handles_empty_corpus(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
is the folder containing the `documents` and `labels` tables. All stages but the last preserve their
input columns, regardless of column names, and empty input produces empty output. Texts may be of
any length, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from alphaloom.llm.exact_dedup import mark_duplicates
from alphaloom.llm.queries import packing_plan, quality_classifier, read_table
from alphaloom.llm.repeated_passages import remove_repeated_passages
from alphaloom.llm.rows import stash_extra_columns, restore_extra_columns
from alphaloom.llm.scratch import store
from alphaloom.llm.simhash import drop_near_duplicates
from alphaloom.plans.workspace import save, scratch_path, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3. Identical texts score the same; without labels, keep all."""
    scored_df = quality_classifier(spark, sf_dir).score(stash_extra_columns(docs))
    return restore_extra_columns(scored_df.filter(col("predicted") == 1), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id` (nulls last)."""
    return restore_extra_columns(
        mark_duplicates(stash_extra_columns(docs)).filter("kept"), docs.columns
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest `doc_id` (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings from the texts and update `n_chars`.

    Every row is kept, even if its text becomes empty, and rows without repeats are unchanged. No
    occurrence is retained, so no tie-breaking is needed; a duplicate row counts as another
    occurrence.
    """
    cleaned_df = remove_repeated_passages(stash_extra_columns(docs)).withColumn(
        "text", col("kept_text")
    )
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("text")).otherwise(
            col("aside.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "aside", col("aside").withField("n_chars", n_chars)
        )
    return restore_extra_columns(cleaned_df, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Empty text counts as one token. Chunks of equal length are ranked in input order, and duplicate
    rows are each chunked separately.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@temporary_tables()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet. Only the last one is kept."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return save(last_stage(spark, docs, sf_dir), scratch_path(spark, last_name))

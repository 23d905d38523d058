"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Its output is written as
Parquet to the cluster's shared folder and read back as the next stage's `docs`. All stages except the last
preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.llm.jaccard_join import drop_near_duplicates
from playlake.llm.lines import remove_boilerplate_lines
from playlake.llm.mixing import apply_mix, mix_sources
from playlake.llm.packing import pack_documents
from playlake.llm.queries import (
    END_ID,
    rotating_weights,
    build_toxicity_model,
    with_n_chars,
)
from playlake.llm.tasks import store
from playlake.llm.tokens import Vocabulary
from playlake.llm.toxicity import drop_toxic
from playlake.tables import read_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def without_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines repeated within a source, without dropping any documents."""
    return with_n_chars(remove_boilerplate_lines(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3. Upsampled documents keep their ids."""
    return apply_mix(docs, mix_sources(docs, rotating_weights))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1,024 tokens."""
    return pack_documents(docs, Vocabulary.load(end_id=END_ID))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate_lines),
    ("jaccard_join", without_near_duplicates),
    ("source_mixing", mixed_by_source),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, releasing each stage's input once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs

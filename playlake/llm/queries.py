"""Queries that run each operator on its full table with production settings, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from playlake.llm.embedding_dedup import near_duplicate_vectors
from playlake.llm.jaccard_join import jaccard_join
from playlake.llm.language_model import score_documents
from playlake.llm.lines import remove_boilerplate_lines
from playlake.llm.main_text import extract_main_text
from playlake.llm.mixing import Source, mix_sources
from playlake.llm.neighbours import find_nearest_neighbours
from playlake.llm.packing import pack_documents
from playlake.llm.token_matrices import write_token_matrices
from playlake.llm.tokens import Vocabulary
from playlake.llm.toxicity import ToxicityModel, train_toxicity_model
from playlake.scratch import create_scratch_folder
from playlake.tables import read_table

END_ID = 2


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in `fold`, assigned by the CRC-32 of the id string modulo `num_folds`."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def rotating_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def with_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels of four of five folds of `docs`, holding out fold 0 for evaluation."""
    return train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, using those with an id divisible by 20 as queries."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0)
    ).rows


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("digest")


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as rows of 2,048 token ids with segment boundaries and positions, then read them back."""
    path = f"{create_scratch_folder(spark, 'tokens')}/matrices"
    return write_token_matrices(
        read_table(spark, data_dir, "documents"), path, Vocabulary.load(end_id=END_ID)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's sequence and offset."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(end_id=END_ID)
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 5% of the documents from the same source."""
    return with_n_chars(
        remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), rotating_weights)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = build_toxicity_model(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(2, 7)
    ).documents


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and match count at a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))

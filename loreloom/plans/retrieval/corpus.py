"""Retrieval directly over raw text, without a stored collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.chunking import stripped_windows
from loreloom.functions.text import TERM
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER, DOCUMENT, QUESTION, embed
from loreloom.operators.evaluation import repartition_small_scan
from loreloom.operators.joins import broadcast_if_small, lookup
from loreloom.operators.neighbours import SearchConfig
from loreloom.plans.retrieval.search import HYBRID_HITS, MIN_SCORE
from loreloom.plugins import Plugin
from loreloom.sources.tables import read_table


@job
def text_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
    role: str = DOCUMENT,
) -> DataFrame:
    """Embed each document as a unit vector. The vector is null for documents with no words."""
    text = F.col("text")
    return repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.regexp_count(F.lower(text), F.lit(TERM)), F.lit(0))
        .cast("long")
        .alias("words"),
        embed(F.when(text.rlike(TERM), text), provider, role).alias("vector"),
    )


def retrieve_top_passages(
    questions: DataFrame,
    documents: DataFrame,
    config: SearchConfig,
    k: int,
    provider: Plugin,
) -> DataFrame:
    """Chunk and embed ``documents``, embed ``questions``, and return the top ``k`` chunks for each question.

    The search uses only IDs and vectors. The text of each hit is then re-extracted from its source document.
    """

    # Compute cosine similarity on the raw vectors, since normalizing them first would lose precision.
    def embed_rows(df: DataFrame, role: str) -> DataFrame:
        vector = embed("text", provider, role, normalize=False)
        return (
            df.where(F.col("text").rlike(TERM))
            .withColumn("vector", vector)
            .dropna(subset="vector")
            .drop("text")
        )

    chunks = repartition_small_scan(documents).select(
        "doc_id", F.posexplode(stripped_windows("text")).alias("chunk", "text")
    )
    hits = config.over_corpus(
        embed_rows(questions, QUESTION), embed_rows(chunks, DOCUMENT), k
    )
    top_hits = broadcast_if_small(
        hits.select("item_id", "rank", "doc_id", "chunk", "score")
    )
    passage = stripped_windows("text")[F.col("chunk")]
    return lookup(documents, top_hits, ["doc_id"]).select(
        *top_hits.columns, passage.alias("text")
    )


@job
def corpus_question_answering(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = HYBRID_HITS,
    min_score: float = MIN_SCORE,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Run retrieval end to end: chunk and embed a corpus, embed the questions, and return the top passages for each."""
    documents = read_table(spark, data_dir, "documents")
    config = SearchConfig(
        ["item_id"], ["doc_id", "chunk"], min_score=min_score, max_k=k
    )
    return retrieve_top_passages(
        read_table(spark, data_dir, "benchmark"), documents, config, k, provider
    )

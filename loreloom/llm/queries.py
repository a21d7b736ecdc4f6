"""Jobs that run each corpus operator on the raw tables in a data directory, using production settings.

Models are evaluated on a held-out fold, assigned by the CRC32 checksum of ``doc_id``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.llm.byte_pairs import BytePairEncoder, count_tokens
from loreloom.llm.capture_index import build_capture_index
from loreloom.llm.collision_search import nearest_neighbours
from loreloom.llm.jaccard import jaccard_join
from loreloom.llm.key_sums import score_texts
from loreloom.llm.line_crf import fit_line_crf
from loreloom.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from loreloom.llm.ppm import fit_ppm
from loreloom.llm.quality_rules import apply_quality_rules
from loreloom.llm.sentence_pieces import PieceCodec
from loreloom.llm.toxicity import fit_toxicity
from loreloom.llm.unigram import fit_unigram
from loreloom.llm.warc import read_archives, resolve_revisits, write_archives
from loreloom.session import new_shared_folder

CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.7
TOXIC_FROM = 0.5

# (held-out fold, number of folds) for each model.
_QUALITY_FOLD = (2, 4)
_TOXICITY_FOLD = (0, 5)
_LIKELIHOOD_FOLD = (1, 5)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _word_encoder(tokenizer_dir: str | None) -> BytePairEncoder:
    return BytePairEncoder(_tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to ``fold``. Rows with a null ``doc_id`` belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", *alias_columns(held_out=held_out, score=score))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality model on the training folds and return an expression that scores the ``text`` column."""
    labels = _read_labels(spark, data_dir, "quality").where(~_in_fold(*_QUALITY_FOLD))
    return fit_line_crf(read_corpus_table(spark, data_dir, "documents"), labels).judge(
        "text"
    )["score"]


def toxicity_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit a toxicity model on the training folds and return an expression that scores the ``text`` column."""
    labels = _read_labels(spark, data_dir, "toxic").where(~_in_fold(*_TOXICITY_FOLD))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels).score(
        "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level CRF."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        docs, _in_fold(*_QUALITY_FOLD), quality_score(spark, data_dir), MIN_QUALITY
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after normalizing obfuscated words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        docs, _in_fold(*_TOXICITY_FOLD), toxicity_score(spark, data_dir), TOXIC_FROM
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(*_LIKELIHOOD_FOLD)
    scores = score_texts(docs, [fit_unigram(docs, ~held_out), fit_ppm(docs, ~held_out)])
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules with cutoffs calibrated per language."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        _read_labels(spark, data_dir, "quality"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_split(docs, _word_encoder(tokenizer_dir), CONTEXT_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and assemble each sequence's token ids and document boundaries."""
    chunks = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"),
        _word_encoder(tokenizer_dir),
        CONTEXT_TOKENS,
    )
    return assemble_sequences(pack_sequences(chunks, CONTEXT_TOKENS))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), _word_encoder(tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    codec = PieceCodec(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode_checked("text").alias("coded")
    )
    return encoded.select(
        "doc_id", "coded.*", F.size("coded.ids").cast("long").alias("n_tokens")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index the captures by URL key and time."""
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_shared_folder(spark),
    )
    captures = resolve_revisits(
        build_capture_index(read_archives(manifest, with_payloads=False))
    )
    index_cols = ["url_key", "position", "capture_no", "n_captures"]
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *index_cols,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


# Jobs exposed by the CLI.
JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        document_rule_verdicts,
        document_quality,
        document_toxicity,
        document_likelihoods,
        near_duplicate_components,
        embedding_neighbours,
        document_token_counts,
        document_pieces,
        packed_documents,
        training_sequences,
    )
}

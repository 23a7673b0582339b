"""Predefined reports that run each operator with default settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from pointrail.llm.byte_bpe import encode_and_decode
from pointrail.llm.chat import conversation_digests, format_conversations
from pointrail.llm.corpus import read_documents
from pointrail.llm.exact_dedup import find_exact_duplicates
from pointrail.llm.license_scan import format_labels, scan_licenses
from pointrail.llm.line_frequency import evaluate_document_quality
from pointrail.llm.lm_scoring import score_documents, train_language_model
from pointrail.llm.near_dedup import find_near_duplicates
from pointrail.llm.packing import pack_documents
from pointrail.llm.suffix_dedup import find_repeated_passages
from pointrail.llm.token_store import read_token_store, write_token_store
from pointrail.llm.tokenizing import LibraryEncoder, vocabulary_path
from pointrail.llm.transducer import read_ranks
from pointrail.plans.workspace import new_checkpoint_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# End-of-document token ids for token stores and packed sequences.
STORE_END_ID = 2
PACKING_END_ID = 0

# A document is held out of training if the CRC-32 of its id modulo FOLDS equals HELD_OUT_FOLD.
FOLDS, HELD_OUT_FOLD = 7, 2


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its boilerplate lines, and whether it is kept."""
    return evaluate_document_quality(read_documents(spark, data_dir))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations and report digests of the content parsed back from the result."""
    return conversation_digests(format_conversations(turns))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of the seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_store_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and report each one's offset, length and checksum."""
    path = output or new_checkpoint_path(spark, "token-store")
    encoder = LibraryEncoder(vocabulary_path(TOKENIZER_FILE, vocabularies))
    write_token_store(read_documents(spark, data_dir), path, encoder, STORE_END_ID)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without passages of 50 or more words seen earlier in the corpus."""
    return find_repeated_passages(read_documents(spark, data_dir))


def packed_pieces(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece with its ids and checksum."""
    encoder = LibraryEncoder(vocabulary_path(TOKENIZER_FILE, vocabularies))
    return pack_documents(docs, encoder, PACKING_END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed sequences."""
    return packed_pieces(read_documents(spark, data_dir), vocabularies).drop("ids")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and the positions of its first and last pinned phrases."""
    pinned = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(pinned).cast("long").alias("n_base"),
        array_min(pinned["start"]).alias("first_word"),
        array_max(pinned["start"]).alias("last_word"),
        format_labels(pinned).alias("base_labels"),
        "labels",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    ranks = read_ranks(vocabulary_path(RANK_FILE, vocabularies))
    return encode_and_decode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which document in it is kept."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir))

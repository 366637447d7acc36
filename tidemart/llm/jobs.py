"""Runnable corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.byte_repeats import remove_repeated_bytes
from tidemart.llm.embedding_dedup import embedding_groups
from tidemart.llm.languages import identify_languages
from tidemart.llm.line_dedup import remove_repeated_lines
from tidemart.llm.packing import pack_documents
from tidemart.llm.piece_encoding import decode_pieces, encode_pieces
from tidemart.llm.pseudonyms import pseudonymize
from tidemart.llm.quality_rules import check_quality
from tidemart.llm.secrets import find_secrets
from tidemart.llm.simhash import simhash_groups
from tidemart.llm.token_alignment import align_tokens
from tidemart.llm.word_repeats import remove_repeated_words


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words left per document once 13-word sequences of earlier documents are removed."""
    found = remove_repeated_words(documents(spark, folder), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and a hash of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(documents(spark, folder), model), model)
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return check_quality(documents(spark, folder)).drop("text")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier place in the corpus holds."""
    return remove_repeated_lines(documents(spark, folder))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), similarity=0.9)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left per document once strings of 400 bytes that start twice are removed."""
    found = remove_repeated_bytes(documents(spark, folder), threshold=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


PSEUDONYM_KEY = "spark.tidemart.pseudonym.key"


def personal_data_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format.

    The secret key is ``key`` or the session's ``spark.tidemart.pseudonym.key``.  There is no
    default: whoever knows the key can undo the pseudonyms.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"set {PSEUDONYM_KEY} to a secret key")
    return pseudonymize(documents(spark, folder), key)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    found = find_secrets(documents(spark, folder))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"),
                        "spans", "n_random")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three-word shingles, and groups within three bits."""
    return simhash_groups(documents(spark, folder), shingle=3, distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's languages, learned from two thirds of the documents; the others are
    held out, to measure accuracy on them."""
    docs = documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and a SentencePiece model cut every document."""
    alignment, _ = align_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                tokenizer_file("piece_bpe_32k.model"))
    return alignment

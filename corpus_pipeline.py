"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the documents that the one before it kept, as stored Parquet, and returns
documents with the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.jobs import tokenizer_file
from tidemart.llm.line_dedup import remove_repeated_lines
from tidemart.llm.packing import pack_documents
from tidemart.llm.quality_rules import check_quality
from tidemart.llm.secrets import find_secrets
from tidemart.llm.simhash import simhash_groups
from tidemart.session import fresh_dir


def as_rows(docs: DataFrame) -> DataFrame:
    """Documents as ``text``, their other columns in one struct, and their id."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("row"), "text", F.col("doc_id").alias("place"))


def as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return as_documents(check_quality(as_rows(docs), id_column="row").where("kept"), docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove later copies of line runs, and documents of which nothing is left."""
    found = remove_repeated_lines(as_rows(docs), id_column="row", order_column="place")
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return as_documents(found.where((F.col("n_removed") == 0) | left), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Ids may be null, which counts as the last, or repeated: of such rows one stays too.
    """
    # Stored, so that every step finds the same row under a number.
    target = f"{fresh_dir(spark, 'numbered')}/rows"
    docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("place")).write.parquet(target)
    rows = spark.read.parquet(target)
    groups = simhash_groups(rows.select("place", "row.text"), shingle=3, distance=3, id_column="place")
    members = groups.join(rows.select("place", "row.doc_id"), "place")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    first = (members.groupBy("component_id").agg(F.min(order)["place"].alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    later = members.join(first, "component_id").where("place <> first").select("place")
    return rows.join(later, "place", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return as_documents(find_secrets(as_rows(docs), id_column="row"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=2048)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_copied_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each result is stored in a new folder
    below the cluster's shared one and read again, so a lost executor costs one stage."""
    docs, target = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

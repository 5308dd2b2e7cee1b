"""From raw documents to packed training sequences, in stages that each write a table.

    run(spark, folder)

reads `documents` and `labels` from the folder.  Every stage takes (spark, docs, folder),
works on all documents the stage before it kept, and returns documents with the same
columns; the last one returns the packed sequences.  A verdict belongs to an id and a text, so
documents without id, or with a repeated one, are judged each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs
from strata.llm.credentials import find_credentials, redact
from strata.llm.mixing import mix_documents
from strata.llm.near_duplicates import find_near_duplicates, text_key
from strata.llm.packing import pack_documents
from strata.llm.quality import judge_quality
from strata.llm.tokenizing import tokenizer_file
from strata.sources.paths import new_folder, read_source


def of_same_text(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Join documents with the verdicts on their own id and text, also where the id is missing."""
    found = verdicts.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")), how)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    verdicts = judge_quality(docs, read_source(spark, folder, "labels"))
    # Equal texts may differ in language, and so in their cutoffs; one that fails fails for all.
    good = verdicts.groupBy("doc_id", "text_hash").agg(F.min("kept").alias("kept")).where("kept")
    return of_same_text(docs, good, "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    kept = find_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"),
                                                            F.col("text_key").alias("kept_key"))
    return (docs.withColumn("text_key", text_key("text"))
            .join(kept, F.expr("text_key = kept_key and doc_id <=> kept_id"), "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select(docs.columns))


def hide_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and count the characters anew."""
    return redact(docs, find_credentials(docs)).withColumn(
        "n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that the domains reach their target shares."""
    rates = mix_documents(docs, jobs.labelled_domains(spark, folder), jobs.MIXTURE, tokenizer_file("word_bpe_49k.json"))
    copies = rates.where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    return (of_same_text(docs, copies, "inner")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("secret scans", hide_credentials),
    ("source mixing", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each reading the table the one before it wrote."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

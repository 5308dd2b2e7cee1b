"""Corpus jobs over the shared tables, each a function of a session and the folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import find_overlaps
from strata.llm.credentials import find_credentials
from strata.llm.mixing import Mixture, mix_documents
from strata.llm.near_duplicates import find_near_duplicates
from strata.llm.nearest import top_k
from strata.llm.packing import pack_documents
from strata.llm.passages import find_passages
from strata.llm.personal_data import find_personal_data
from strata.llm.phrases import find_phrases
from strata.llm.quality import judge_quality
from strata.llm.token_counts import count_tokens
from strata.llm.tokenizing import tokenizer_file
from strata.llm.whitening import whiten
from strata.sources.paths import read_source

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
NEIGHBOURS = 20
# Every twentieth vector is a query against all others.
QUERY_STEP = 20
# Domains of the labelled documents and their shares of the tokens to train on.  Good documents
# are never left out.
MIXTURE = Mixture({"good": 0.97, "poor": 0.02, "toxic": 0.01}, always=("good",))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over 512 tokens."""
    return count_tokens(read_source(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_source(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                          SEQUENCE_TOKENS)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return find_credentials(read_source(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return judge_quality(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_source(spark, folder, "documents"))


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of every labelled document: toxic, else poor or good by its quality."""
    return read_source(spark, folder, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
        .when(F.col("quality") == 1, "good").alias("domain"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that good, poor and toxic text reach their target shares."""
    return mix_documents(read_source(spark, folder, "documents"), labelled_domains(spark, folder), MIXTURE,
                         tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return find_near_duplicates(read_source(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return find_passages(read_source(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to each query vector."""
    vectors = read_source(spark, folder, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, with a digest of the items they come from."""
    found = find_overlaps(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "hits")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four directions of largest variance.

    `deviation` is null where it exceeds 64 bits, which takes about ten million distinct vectors.
    """
    return whiten(read_source(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    return find_phrases(read_source(spark, folder, "documents"))

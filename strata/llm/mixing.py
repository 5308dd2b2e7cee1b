"""Mixing documents so that the domains of a corpus reach target shares of its tokens.

A document belongs to every domain to some degree: a classifier trained on a labelled
table gives the degrees.  Each document then gets a rate, the number of times to use it,
such that the expected tokens per domain come as close as possible to their targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tokenizing import encoded_texts
from strata.sources.paths import materialize


@dataclass(frozen=True)
class Mixture:
    """What to aim for.

    `shares` maps every domain to its target share of the tokens; `epochs` is the size of the
    mixture relative to the corpus; no document is used more than `most` times on average,
    and documents most likely of a domain in `always` are used at least once.
    """

    shares: Mapping[str, float]
    epochs: float = 1.0
    most: float = 4.0
    always: Sequence[str] = ()


# The classifier is trained on at most this many labelled documents.
TRAINING_ROWS = 20_000
# Token ids beyond this share places in the feature vector.
FEATURES = 1 << 14
# Memberships are kept in hundredths, so that documents alike in them share one rate.  The
# tokens expected per domain are summed unrounded: many small memberships add up.
MEMBERSHIP_DIGITS = 2
MAX_STEPS = 60
TOLERANCE = 1e-3


def text_terms(ids: bytes) -> np.ndarray:
    """Places in the feature vector of the distinct tokens of a text."""
    found = np.zeros(FEATURES, dtype=bool)
    found[np.frombuffer(ids, dtype="<u4") % FEATURES] = True
    return np.flatnonzero(found)


def sparse_vectors(terms: Sequence[np.ndarray]) -> pa.StructArray:
    """Feature vectors of length 1, as Spark stores sparse vectors: each text's terms weigh the same."""
    weights = [np.full(len(own), max(len(own), 1) ** -0.5) for own in terms]
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(terms), dtype=np.int8)), pa.array(np.full(len(terms), FEATURES, dtype=np.int32)),
         pa.array(terms, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float64()))],
        names=["type", "size", "indices", "values"])


def fit_classifier(docs: DataFrame, labelled: DataFrame, domains: Sequence[str], tokenizer: str, id_column: str,
                   text_column: str) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features by domains) and offsets of a model of the domain given a text's tokens.

    `labelled` has the id column and `domain`.  A multinomial logistic model over the presence
    of tokens is fitted on the labelled documents with the smallest id hashes.  Without any,
    every domain is equally likely; a domain without examples before the last one has few,
    one after it has none.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [text_terms(ids) for ids in encoded_texts(tokenizer, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), sparse_vectors(terms)], names=["label", "features"])

    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = (labelled.select(F.col(id_column).alias("id"), number.cast("double").alias("label"))
              .where("label >= 0").dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(TRAINING_ROWS))
    # Broadcast: the sample is limited to TRAINING_ROWS ids.
    training = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
        .select("label", "text").mapInArrow(features, StructType().add("label", "double").add("features", VectorUDT())))
    weights, offsets = np.zeros((FEATURES, len(domains))), np.zeros(len(domains))
    if not training.isEmpty():
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50).fit(training)
        offsets[:] = -np.inf
        offsets[:model.numClasses] = model.interceptVector.toArray()
        weights[:, :model.numClasses] = model.coefficientMatrix.toArray().T
    return weights, offsets


def membership_of(terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each domain.  An infinite offset marks the only domain with examples."""
    scores = np.minimum(weights[terms].sum(axis=0) / max(len(terms), 1) ** 0.5 + offsets, 1e3)
    likely = np.exp(scores - scores.max())
    return likely / likely.sum()


def add_memberships(docs: DataFrame, weights: np.ndarray, offsets: np.ndarray, tokenizer: str) -> DataFrame:
    """Tokens and domain membership of every text: (`id`, `text_hash`, `text`) in, the text replaced by both.

    `expected` has the tokens times the unrounded membership.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, members, expected = [], [], []
            for ids in encoded_texts(tokenizer, batch.column(2).to_pylist()):
                tokens.append(len(ids) // 4)
                membership = membership_of(text_terms(ids), weights, offsets)
                members.append(np.round(membership, MEMBERSHIP_DIGITS))
                expected.append(membership * tokens[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(tokens, pa.int64()), pa.array(members, pa.list_(pa.float64())),
                 pa.array(expected, pa.list_(pa.float64()))],
                names=["id", "text_hash", "n_tokens", "membership", "expected"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {id_type}, text_hash bigint, n_tokens bigint, membership array<double>, "
                                  "expected array<double>")


def rates_of(membership: np.ndarray, least: np.ndarray, most: float, steps: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """The documents' rates after the given steps, each a direction per domain and a momentum.

    Rates follow from the steps alone, so the iterations keep no state per document.
    """
    ahead = rate = np.clip(np.ones(len(membership)), least, most)
    for direction, momentum in steps:
        moved = np.clip(ahead - membership @ direction, least, most)
        ahead = moved + momentum * (moved - rate)
        rate = moved
    return ahead


def fit_steps(members: DataFrame, domains: Sequence[str], mixture: Mixture) -> list[tuple[np.ndarray, float]]:
    """Projected gradient descent, accelerated, on the squared distance of domain tokens from their targets.

    Documents of equal membership get equal rates, so their tokens are summed first; every
    iteration is one pass over these sums that returns one number per domain.  The gradient is
    taken per token, so long and short documents of the same kind get the same rate.
    """
    size = len(domains)
    expected = F.array(*[F.sum(F.get("expected", F.lit(i))) for i in range(size)])
    alike = materialize(members.groupBy("membership", "least")
                        .agg(F.sum("n_tokens").alias("n_tokens"), expected.alias("expected"))
                        .coalesce(members.sparkSession.sparkContext.defaultParallelism))

    def totals(steps):
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + size * size)
            for batch in batches:
                if not batch.num_rows:
                    continue
                membership = np.array(batch.column(0).flatten()).reshape(-1, size)
                tokens, least = np.array(batch.column(1), dtype=float), np.array(batch.column(2), dtype=float)
                rate = rates_of(membership, least, mixture.most, steps)
                total[:size] += rate @ np.array(batch.column(3).flatten()).reshape(-1, size)
                total[size:] += ((membership * tokens[:, None]).T @ membership).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([float(v)]) for v in total],
                                             names=[f"t{i}" for i in range(len(total))])

        columns = [f"t{i}" for i in range(size + size * size)]
        row = (alike.select("membership", "n_tokens", "least", "expected")
               .mapInArrow(partial, ", ".join(f"{c} double" for c in columns))
               .agg(*[F.sum(c) for c in columns]).first())
        return np.array([v or 0.0 for v in row])

    steps: list[tuple[np.ndarray, float]] = []
    speed = 1.0
    corpus = alike.agg(F.sum("n_tokens")).first()[0] or 0
    shares = np.array([mixture.shares[d] for d in domains])
    target = shares / shares.sum() * corpus * mixture.epochs
    before = None
    while corpus and len(steps) < MAX_STEPS:
        now = totals(steps)
        gap = now[:size] - target
        still = before is not None and np.abs(now[:size] - before).max() < TOLERANCE * TOLERANCE * corpus
        if np.abs(gap).max() < TOLERANCE * corpus / size or still:
            break
        before = now[:size]
        steepest = np.linalg.eigvalsh(now[size:].reshape(size, size))[-1]
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        steps.append((gap / steepest, (speed - 1) / faster))
        speed = faster
    return steps


def mix_documents(docs: DataFrame, labelled: DataFrame, mixture: Mixture, tokenizer: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """How often to use each document so that the domains reach their target token shares.

    Tokens are those of `tokenizer`, which must lower-case words and drop white space; best the one
    that the sequences to train on are made with.
    Returns one row per document: the id column, `n_tokens`, `membership` (probability per
    domain in hundredths, a map), `rate`, `copies` (the rate rounded up or down by a hash of the document,
    so that the expected number is the rate) and `text_hash`, telling versions of a text apart.

    Null texts count as empty ones: no tokens, no influence on the totals.  Repeated rows get
    equal rates; null labels and labels of unknown documents or domains are ignored; an empty
    table gives an empty result; other columns are ignored.
    """
    domains = sorted(mixture.shares)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    weights, offsets = fit_classifier(texts, labelled.select(F.col(id_column).alias("id"), "domain"), domains, tokenizer, "id", "text")
    likeliest = F.array_position("membership", F.array_max("membership")) - 1
    sure = [domains.index(d) for d in mixture.always]
    members = materialize(add_memberships(texts, weights, offsets, tokenizer).withColumn(
        "least", F.when(likeliest.isin(sure), 1.0).otherwise(0.0)))
    steps = fit_steps(members, domains, mixture)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            membership = np.array(batch.column("membership").flatten()).reshape(-1, len(domains))
            least = np.array(batch.column("least"), dtype=float)
            # The last point is the one whose totals were measured; it may lie just outside the bounds.
            rates = np.clip(rates_of(membership, least, mixture.most, steps), least, mixture.most)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates, pa.float64())],
                                             names=[*batch.schema.names, "rate"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema) + ", rate double"
    chance = F.pmod(F.xxhash64("id", "text_hash", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return members.mapInArrow(rate, schema).select(
        F.col("id").alias(id_column), "n_tokens",
        F.map_from_arrays(F.array(*map(F.lit, domains)), "membership").alias("membership"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"), "text_hash")

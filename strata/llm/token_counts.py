"""Token counts of whole texts, without ever returning the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokenizing import piece_encoder, split_safely, text_groups


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than `limit` tokens.

    Texts are encoded in batches of similar size inside Arrow functions; long texts are cut
    at boundaries that no token crosses, and only lengths leave the task.  Counts equal
    those of encoding the whole text without added special tokens, truncation or padding.

    Returns one row per input row: the id column, `n_bytes`, `n_tokens`, `over_limit`.
    A null text counts as empty (0 bytes, 0 tokens); a null id stays null; repeated rows
    are counted each; an empty table gives an empty result; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, len)
        for batch in batches:
            lengths = []
            for texts in text_groups(batch.column(1).to_pylist()):
                pieces = [split_safely(text) for text in texts]
                known = encoder.learn(pieces)
                lengths += [sum(map(known.__getitem__, p)) for p in pieces]
            sizes = pc.cast(pc.binary_length(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(lengths, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

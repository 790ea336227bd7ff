"""SentencePiece encoding with seeded BPE dropout, and decoding. Neither requires a shuffle."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

from meterflow.llm.arrays import slices_by_size
from meterflow.llm.pieces import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 1 << 18
_OUTPUT_SCHEMA = "token_ids array<int>, lossless boolean"


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model's vocabulary, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The vocabulary (a few megabytes) is serialized with the tasks, so executors do not need the model file.
    """
    return Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``lossless``, the result of a round-trip decoding check.

    Each merge is skipped with probability ``dropout``, based on a hash of ``seed``, the ``key_cols``, the position and
    the piece. Output is therefore deterministic across reruns and task retries, while a different seed or key gives a
    different segmentation. Without dropout the ids match SentencePiece, except that a literal U+2581 is encoded as
    bytes so that it does not decode to a space.

    Null text gives null ids and empty text gives an empty array. Null keys are valid, and rows with the same key and
    text get the same ids. All rows and other columns are preserved, except that existing ``token_ids`` and
    ``lossless`` columns are replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    passthrough_schema = docs.drop(text_col, *output_schema.names).schema
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`").alias(f"column_{i}")
        for i, name in enumerate(passthrough_schema.names)
    ]
    inputs = docs.select(
        *passthrough_cols,
        xxhash64(lit(seed), *key_cols).alias("key"),
        make_valid_utf8(text_col).alias("text"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(),
                _SLICE_BYTES,
            ):
                chunk = batch[row_slice]
                ids = vocabulary.encode(
                    chunk["text"], chunk["key"].to_numpy().view(np.uint64), dropout
                )
                lossless = pc.fill_null(
                    pc.equal(vocabulary.decode(ids), chunk["text"].cast(pa.binary())),
                    True,
                )
                passthrough_batch = chunk.drop_columns(["key", "text"])
                yield passthrough_batch.append_column("token_ids", ids).append_column(
                    "lossless", lossless
                )

    schema = StructType([*inputs.drop("key", "text").schema, *output_schema])
    return inputs.mapInArrow(encode, schema).toDF(
        *passthrough_schema.names, *output_schema.names
    )


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode the token ids into ``output_col``, replacing any existing column of that name.

    Null ids give null text. Control tokens are dropped; unknown ids and invalid UTF-8 become replacement characters.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn(output_col, make_valid_utf8(decode(ids_col).cast("string")))

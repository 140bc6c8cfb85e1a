"""Token counting in Arrow batches. Text is sent to Python once, and only counts are returned."""

import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.batch_tokenizer import BATCH_BYTES, batch_tokenizer
from erario.llm.workers import Vocabulary, make_arrow_udf
from erario.operators.reuse import with_column_computed_once


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_tokens`: the token count of the full `text`, excluding BOS, EOS and padding tokens.

    The tokenizer is a `tokenizers` file (.json) or a SentencePiece model (.model), and applies its
    default handling to special tokens in the text. It receives about `batch_bytes` of text at a
    time regardless of row size: long texts are split across batches at safe token boundaries.

    Requires no shuffle. Null or empty text has no tokens, duplicate rows are each counted, and
    empty input gives empty output. An existing `n_tokens` column is replaced; all others pass
    through.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.broadcast(spark, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return batch_tokenizer(vocabulary).lengths(texts, batch_bytes)

    return with_column_computed_once(
        docs, "n_tokens", make_arrow_udf(spark, count_tokens, "long")("text")
    )

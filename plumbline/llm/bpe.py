"""Shuffle-free BPE encoding and decoding of whole corpora.

Merges are applied by `merge_tree`. Token ids are packed into one binary value per text as
little-endian uint32. Training loaders memory-map this format, and it is far cheaper than an array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.llm import batches
from plumbline.llm.columns import carried
from plumbline.llm.vocabulary import ID_TYPE, Vocabulary

# Larger slices have a higher share of duplicate words, which do not need to be merged again.
_SLICE_BYTES = 32 << 20


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids`` and token count, ``n_tokens``.

    The ids match the ``tokenizers`` library with no added special tokens, truncation or padding.
    Ties between equal pairs merge leftmost first. Null text is treated as empty and produces no
    ids. Texts and words may be of any length. Rows are encoded independently: ``doc_id`` is not
    read, and duplicate rows are preserved. Empty input produces empty output.
    """

    def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Iterable[pa.Array]:
        ids = vocabulary.encode(texts)
        return ids, _token_counts(ids)

    return _map_with_tokenizer(
        documents, "text", tokenizer_file, encode_texts, "ids binary, n_tokens long"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens.

    Null or empty ids decode to an empty string. Unknown ids are skipped, and a truncated character
    decodes to U+FFFD. The end-of-word suffix decodes to a space. Empty input produces empty output.
    """

    def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> Iterable[pa.Array]:
        return [vocabulary.decode(ids)]

    return _map_with_tokenizer(
        encoded, "ids", tokenizer_file, decode_ids, "text string"
    )


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Like `encode`, but also add the ``decoded`` text in the same pass, to audit a vocabulary."""

    def encode_and_decode(
        vocabulary: Vocabulary, texts: pa.Array
    ) -> Iterable[pa.Array]:
        ids = vocabulary.encode(texts)
        return ids, _token_counts(ids), vocabulary.decode(ids)

    result_ddl = "ids binary, n_tokens long, decoded string"
    return _map_with_tokenizer(
        documents, "text", tokenizer_file, encode_and_decode, result_ddl
    )


def _token_counts(ids: pa.Array) -> pa.Array:
    return pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_TYPE.itemsize)


def _map_with_tokenizer(
    df: DataFrame,
    input_col: str,
    tokenizer_file: str,
    func: Callable[[Vocabulary, pa.Array], Iterable[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Replace ``input_col`` with the output of ``func``. The tokenizer is parsed on the driver."""
    vocabulary = Vocabulary(tokenizer_file)
    result_cols = StructType.fromDDL(result_ddl).names
    packed = df.select(
        carried(df, input_col, *result_cols), F.col(input_col).alias("text")
    )

    def process_batch(batch: pa.RecordBatch) -> batches.Batches:
        results = func(vocabulary, batch["text"])
        yield pa.record_batch([batch["carried"], *results], ["carried", *result_cols])

    schema = batches.schema_with_carried_column(packed, result_ddl)
    return batches.map_texts(packed, process_batch, schema, _SLICE_BYTES).select(
        "carried.*", *result_cols
    )

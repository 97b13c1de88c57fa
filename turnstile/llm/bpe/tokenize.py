"""Add token id or decoded text columns to a DataFrame, without a shuffle."""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import files
from turnstile.llm.batches import arrow_struct_column
from turnstile.llm.bpe.codec import TextDecoder, TextEncoder, check_supported
from turnstile.llm.columns import with_struct_fields
from turnstile.llm.tables import read_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Size limit for the broadcast file. The largest published vocabularies are about a third of this.
MAX_TOKENIZER_CHARS = 100_000_000


@dataclass
class _Vocabulary:
    """Tokenizer file contents. Each worker builds the lookup tables once and reuses them across tasks."""

    content: str

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(json.loads(self.content))

    @cached_property
    def decoder(self) -> TextDecoder:
        return TextDecoder(json.loads(self.content))


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer whose output matches the ``tokenizers`` package for the same file.

    Special tokens are neither added nor skipped; one that appears in a text is encoded as its id.
    There is no truncation or padding, regardless of text length. Null texts and lists are treated
    as empty. Every row gets a result, including duplicates, and an empty DataFrame stays empty.
    Input columns are preserved, unless an output column of the same name replaces them.
    """

    vocabulary: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "BytePairTokenizer":
        """Load a ``tokenizer.json`` file. Defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        content = files.read_text(spark, path or _default_tokenizer_path())
        if len(content) > MAX_TOKENIZER_CHARS:
            raise ValueError(
                f"a tokenizer file may have {MAX_TOKENIZER_CHARS} characters at most"
            )
        check_supported(json.loads(content))
        return cls(spark.sparkContext.broadcast(_Vocabulary(content)))

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column by encoding ``text_col``."""

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [self.vocabulary.value.encoder.encode(texts)]

        encoded = arrow_struct_column(
            df.sparkSession, F.col(text_col), encode_batch, "token_ids array<int>"
        )
        return with_struct_fields(df, encoded)

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` text column by decoding ``ids_col``.

        If the tokenizer file defines no decoder, the token strings are joined with spaces.
        """

        def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
            return [self.vocabulary.value.decoder.decode(id_lists)]

        return with_struct_fields(
            df,
            arrow_struct_column(
                df.sparkSession, F.col(ids_col), decode_batch, "decoded string"
            ),
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and then decode in one UDF, to avoid sending the ids to a second Python worker."""

        def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
            ids = self.vocabulary.value.encoder.encode(texts)
            return [ids, self.vocabulary.value.decoder.decode(ids)]

        schema_ddl = "token_ids array<int>, decoded string"
        return with_struct_fields(
            df,
            arrow_struct_column(
                df.sparkSession, F.col(text_col), round_trip_batch, schema_ddl
            ),
        )


def _default_tokenizer_path() -> str:
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    folder_uri = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return f"{folder_uri}/{DEFAULT_TOKENIZER}"


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document's token count and SHA-256 checksums of its ids and decoded text."""
    tokenized_df = BytePairTokenizer.load(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

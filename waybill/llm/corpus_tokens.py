"""Token digests of the document table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.byte_pairs import encode_and_decode


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded bytes of every document.

    ``tokenizer_dir`` is the folder of rank files; the environment variable
    TOKENIZER_DIR names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = encode_and_decode(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_multi_50k.tiktoken")
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")

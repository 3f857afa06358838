"""Helpers for a corpus folder with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from timebraid.sources.folder import Folder

# Vocabulary files used by the built-in jobs, located in TOKENIZER_DIR.
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{table_name}.parquet").path)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training by id hash. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)

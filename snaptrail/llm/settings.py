"""Vocabularies and the surrogate key used by the built-in queries and the pipeline."""

import logging

from pyspark.sql import SparkSession

from snaptrail.llm.bpe import BytePairTokenizer, load_tokenizer
from snaptrail.llm.vocabularies import read_pieces, tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.snaptrail.surrogateSecret"
DEMO_KEY = "for trials only"

log = logging.getLogger(__name__)


def load_default_tokenizer(spark: SparkSession) -> BytePairTokenizer:
    return load_tokenizer(spark, tokenizer_path(TOKENIZER_FILE))


def load_language_pieces(spark: SparkSession) -> list[bytes]:
    return read_pieces(spark, tokenizer_path(MULTILINGUAL_PIECES_FILE))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key. Anyone with the key can verify guesses of the original values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so stand-ins are made with a public key",
            SURROGATE_KEY_SETTING,
        )
    return (key or DEMO_KEY).encode()

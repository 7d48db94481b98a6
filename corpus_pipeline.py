"""From raw documents to token ids: identify languages, deduplicate, decontaminate, replace personal data, encode.

Each stage takes the session, what the stage before it kept, and the folder of tables. All but the
last return their input's columns, whatever those are. An empty table stays empty throughout.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snaptrail.llm import bpe, decontamination, jaccard, language, pii, settings
from snaptrail.llm.columns import text_or_empty
from snaptrail.session import build_session
from snaptrail.sources import scratch
from snaptrail.sources.frames import repartition_small_scan, read_table


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that clearly match no known language.

    Null, empty and letterless texts are dropped. A missing or incorrect label alone does not drop a row.
    """
    model = language.fit_languages(docs, settings.load_language_pieces(spark))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per cluster.

    Null ids sort last, and a text without words forms its own cluster.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Null and empty benchmark items match nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data and secrets stand-ins, and keep ``n_chars`` in step. No row goes, and null stays null."""
    if "n_chars" not in docs.columns:
        return pii.replace_personal_data(
            docs, settings.get_surrogate_key(spark), spans=None
        )
    length = F.length(text_or_empty("text"))
    with_length_offset = docs.withColumn("n_chars", col("n_chars") - length)
    pseudonymized = pii.replace_personal_data(
        with_length_offset, settings.get_surrogate_key(spark), spans=None
    )
    return pseudonymized.withColumn("n_chars", col("n_chars") + length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (decoding restores the text). Null text has no tokens."""
    encoded = bpe.encode(docs, settings.load_default_tokenizer(spark), round_trip=True)
    return encoded.withColumn(
        "round_trips", col("decoded_text") == text_or_empty("text")
    ).drop("decoded_text")


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("pii", pseudonymize_pii),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return repartition_small_scan(
                read_table(spark, sf_dir, "documents"), "doc_id"
            )
        *upstream_stages, (_, stage) = stages
        # A stage's input is deleted as soon as its output is written.
        return scratch.save_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        ).frame

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)

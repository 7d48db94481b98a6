"""Queries that run each corpus operator on its full input table, given a session and a folder of tables.

Results are meant for comparing and auditing runs, so texts and token IDs are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from snaptrail.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    pii,
    quality,
    settings,
    substring_dedup,
    suffix_dedup,
    warc,
)
from snaptrail.llm.columns import split_on_whitespace
from snaptrail.llm.license_templates import FAMILY_NAMES
from snaptrail.sources import filesystem, scratch
from snaptrail.sources.frames import repartition_small_scan, read_table


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")


def _sha256(column: str | Column) -> Column:
    return sha2(column, 256)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, folder)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.apply_cascade(
        docs, quality.plan_cascade(docs), report=metric_cols
    )
    # These two rules only compare counts, so they can be evaluated directly on the metric columns.
    base_failed = quality.TOO_SHORT.rejects(
        quality_df
    ) | quality.REPEATED_PHRASES.rejects(quality_df)
    return quality_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata.

    The files remain in the shared scratch folder until the application ends.
    """
    pages_df = repartition_small_scan(read_table(spark, folder, "pages"), "page_id")
    archive_path = filesystem.TemporaryFolder(
        spark, scratch.new_scratch_path(spark, "archives")
    ).path
    warc.write_warc(pages_df, archive_path)
    records_df = warc.with_page_id(
        warc.read_warc(spark, archive_path), dict(pages_df.dtypes)["page_id"]
    )
    metadata_df = records_df.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        _sha256("payload").alias("payload_digest"),
    )
    resolved_df = warc.with_originals(
        scratch.save(metadata_df).frame, ["page_id", "payload_bytes", "payload_digest"]
    )
    return resolved_df.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_languages(
        docs.where(~held_out), settings.load_language_pieces(spark)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    contamination_df = decontamination.mark_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each text with stand-ins for its personal data and secrets, and where they stand."""
    pseudonymized_df = pii.replace_personal_data(
        _read_documents(spark, folder), settings.get_surrogate_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 400-byte substrings."""
    return suffix_dedup.remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard.near_duplicate_components(_read_documents(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all repeated windows of 35 words are cut."""
    normalized_text = array_join(split_on_whitespace(col("kept_text")), " ")
    deduplicated_df = substring_dedup.remove_repeated_windows(
        _read_documents(spark, folder)
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with a 50,000-token byte-level BPE, returning token counts and digests."""
    return bpe.encode(
        _read_documents(spark, folder),
        settings.load_default_tokenizer(spark),
        round_trip=True,
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded_text").alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions one of the four main license families, and all detected licenses."""
    family_labels = [template.label for template in FAMILY_NAMES]
    scanned_df = licenses.scan_licenses(_read_documents(spark, folder))
    family_matches = F.filter(
        "license_matches", lambda match: match["label"].isin(family_labels)
    )
    return scanned_df.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "CAST(array_min(base.start) AS bigint) AS first_word",
        "CAST(array_max(base.start) AS bigint) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(license_labels, ',') AS labels",
        "license_score AS score",
    )

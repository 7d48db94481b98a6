"""Detect license names and notices by diagonal voting, using only DataFrame functions.

Each k-gram shared by a document and a template votes for a *diagonal*: its position in the document
minus its position in the template. An exact copy puts all its votes on one diagonal. Each inserted or
deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into a *band*.
Each band is then verified by counting the words that match in template order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snaptrail.llm.columns import (
    normalized_words,
    count_normalized_words,
    array_or_empty,
    text_or_empty,
    join_on_digest,
)
from snaptrail.llm.corpus import broadcast_if_small, explode_words, split_word_segments
from snaptrail.llm.license_templates import TEMPLATES, Template
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram: int = 3,
    text: str = "text",
) -> DataFrame:
    """Find all spans in each document that match a license template.

    Matching ignores ASCII case and punctuation. A span's score is the number of words it shares with
    the template, in order and in runs of at least ``gram``, divided by the length of the longer of the
    two. A template with a ``min_score`` of 1 therefore requires an exact, complete match.

    Adds ``license_matches`` (``start``, ``end``, ``label`` and ``score``, in that order, with zero-based
    word offsets), the distinct ``license_labels``, the highest ``license_score`` and ``n_words``. Texts
    with no match, including null and empty texts, get empty arrays and a score of 0.
    """
    if gram < 1 or not all(0 < template.min_score <= 1 for template in templates):
        raise ValueError(
            "A gram needs at least one word, and a template a min_score above 0 and up to 1"
        )
    template_grams = scratch.save(
        _template_grams(docs.sparkSession, templates, gram), widths=collect_set("width")
    )
    votes = (
        _document_grams(docs, text, sorted(template_grams.measured["widths"]) or [gram])
        .join(broadcast_if_small(template_grams), "hash")
        .where("slice(segment, at + 1, width) = gram")
        .selectExpr("digest", "template", "offset + at AS word", "place")
        .selectExpr(
            "digest",
            "template",
            "word - place AS diagonal",
            "struct(word, place) AS vote",
        )
    )
    # Duplicate texts produce identical votes, which collect_set deduplicates before the shuffle.
    diagonals = votes.groupBy("digest", "template", "diagonal").agg(
        collect_set("vote").alias("votes")
    )
    grouped = _verify_bands(_merge_diagonals_into_bands(diagonals)).groupBy("digest")
    matches = grouped.agg(
        expr(
            "sort_array(collect_list(struct(start, end, label, score))) AS license_matches"
        )
    )
    return (
        join_on_digest(
            docs,
            text,
            scratch.save(matches).frame,
            n_words=count_normalized_words(text_or_empty(text)),
        )
        .withColumn("license_matches", array_or_empty("license_matches"))
        .withColumn(
            "license_labels", sort_array(array_distinct("license_matches.label"))
        )
        .withColumn(
            "license_score", coalesce(array_max("license_matches.score"), lit(0.0))
        )
    )


def _gram_hash(words_column: str, start_column: str, width: int) -> Column:
    """Hash ``width`` words from the given start index, or return null if too few words remain."""
    hashed = xxhash64(
        *(get(words_column, col(start_column) + offset) for offset in range(width))
    )
    return when(col(start_column) + width <= size(words_column), hashed)


def _template_grams(
    spark: SparkSession, templates: Sequence[Template], gram: int
) -> DataFrame:
    """Return each template's k-grams with their ``hash`` and position (``place``).

    A template with fewer than ``gram`` words yields a single, shorter gram.
    """
    schema = {
        "number": "int",
        "label": "string",
        "text": "string",
        "min_score": "double",
    }
    rows = [
        {"number": index, **template._asdict()}
        for index, template in enumerate(dict.fromkeys(templates))
    ]
    return (
        create_literal_df(spark, schema, rows)
        .coalesce(1)
        .withColumn("words", normalized_words(text_or_empty("text")))
        .where("size(words) > 0")
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {gram}) AS width"
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS place")
        .select(
            coalesce(
                *(_gram_hash("words", "place", width) for width in range(gram, 0, -1))
            ).alias("hash"),
            expr("slice(words, place + 1, width) AS gram"),
            struct("number", "label", "length", "width", "min_score").alias("template"),
            "place",
            "width",
        )
    )


def _document_grams(docs: DataFrame, text: str, widths: Sequence[int]) -> DataFrame:
    """Return the ``hash`` of every k-gram of the given widths, with its ``segment`` and start index (``at``)."""
    hashes = array(*(_gram_hash("segment", "at", width) for width in widths))
    return explode_words(split_word_segments(docs, text, max(widths) - 1)).select(
        "*", explode(hashes).alias("hash")
    )


def _merge_diagonals_into_bands(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of consecutive diagonals whose gap is within the template's insertion/deletion tolerance."""
    window = Window.partitionBy("digest", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    exceeds_tolerance = gap > expr("template.length * (1 - template.min_score)")
    return (
        # A single vote for a long template is just a common phrase, and would only merge unrelated bands.
        diagonals.where("size(votes) > 1 OR template.length < 4 * template.width")
        .repartition("digest")
        .withColumn("opens", coalesce(exceeds_tolerance, lit(True)))
        .withColumn("band", count_if("opens").over(window))
        .groupBy("digest", "template", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Greedily chain votes that advance in both document and template, and keep bands that reach ``min_score``."""
    width = col("template.width")

    def make_state(
        doc_pos: Column, template_pos: Column, matched_words: Column
    ) -> Column:
        return struct(
            doc_pos.alias("word"),
            template_pos.alias("place"),
            matched_words.alias("shared"),
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        new_words = least(
            width, vote["word"] - acc["word"], vote["place"] - acc["place"]
        )
        return when(
            new_words > 0,
            make_state(vote["word"], vote["place"], acc["shared"] + new_words),
        ).otherwise(acc)

    first = col("votes")[0]
    return (
        bands.withColumn(
            "last",
            aggregate(
                "votes", make_state(first["word"], first["place"], width), extend_chain
            ),
        )
        .withColumns(
            {
                "start": first["word"],
                "end": col("last.word") + width,
                "label": col("template.label"),
            }
        )
        .withColumn(
            "score", expr("last.shared / greatest(template.length, end - start)")
        )
        .where("score >= template.min_score")
    )

"""Cluster spelling variants of names that have no reference catalog, and propose a canonical name per cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from snaptrail.functions.cleaning import normalize_text
from snaptrail.functions.hashing import fingerprint
from snaptrail.operators.components import find_component_roots
from snaptrail.operators.skew import with_totals
from snaptrail.sources import scratch


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return one row per normalized name, with the most frequent name reachable through single-character edits."""
    names = scratch.save(
        df.groupBy(column)
        .count()
        .groupBy(normalize_text(col(column)).alias("folded_name"))
        .agg(expr("sum(count) AS row_count"))
        .withColumn("node", fingerprint(["folded_name"]))
    ).frame.where("folded_name != ''")
    clustered = names.join(
        find_component_roots(_build_single_edit_edges(names)), "node", "left"
    ).selectExpr("folded_name", "row_count", "coalesce(root, node) AS root")
    most_frequent = expr("min(struct(-row_count, folded_name))")
    return with_totals(
        scratch.save(clustered), ["root"], commonest=most_frequent, spellings=count("*")
    ).selectExpr(
        "folded_name",
        "row_count",
        "commonest.folded_name AS proposed_name",
        "spellings",
    )


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without pairwise comparisons.

    Each name is split at every position, dropping zero or one character, and the prefix and suffix
    form a blocking key. Names that share a key are one edit apart, so each is linked to the smallest
    node id in the block. A block has at most one name per character of the alphabet.
    """
    blocking_keys = (
        names.selectExpr(
            "node",
            "folded_name",
            "explode(sequence(0, 2 * length(folded_name))) AS cut",
        )
        .selectExpr(
            "node",
            "left(folded_name, int(cut DIV 2)) AS head",
            "substring(folded_name, int((cut + 1) DIV 2) + 1) AS tail",
        )
        .select("node", fingerprint(["head", "tail"]).alias("pattern"))
    )
    return blocking_keys.select(
        "node", F.min("node").over(Window.partitionBy("pattern"))
    )

"""Find movements whose description contains a phrase that implies the opposite direction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit, lower, struct

from snaptrail.functions.evaluation import prevent_inlining
from snaptrail.operators.skew import skew_safe_join
from snaptrail.sources import scratch

# Up to this many rules, testing each against every description is cheaper than building an index.
MAX_INLINE_RULES = 500

# Length of the phrase prefix that the index uses to find candidate matches.
ANCHOR_LENGTH = 8

MOVEMENT_COLUMNS = ["record_id", "version", "direction", "description"]


def find_conflicts(
    current: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return the movements that violate a rule.

    Each row has the first violated rule, the violation count and whether another rule supports its direction.
    A rule applies if its trimmed phrase is a case-insensitive substring of the description.
    """
    valid_rules = rules.selectExpr(
        "rule_id", "lower(trim(phrase)) AS phrase", "expected_direction"
    ).where("phrase != '' AND expected_direction IS NOT NULL")
    text = prevent_inlining(lower("description")).alias("text")
    movements = current.where(
        "direction IS NOT NULL AND description IS NOT NULL"
    ).select(*MOVEMENT_COLUMNS, text)
    match_rules = (
        _match_rules_inline
        if valid_rules.count() <= max_inline_rules
        else _match_rules_by_join
    )
    return match_rules(movements, valid_rules).select(
        *MOVEMENT_COLUMNS, "first_rule_id", "rules_broken", "also_supported"
    )


def _match_rules_inline(movements: DataFrame, rules: DataFrame) -> DataFrame:
    """Match a small rule set by passing it to every task as an array, without shuffling the movements."""
    return (
        movements.withColumn(
            "rules", rules.agg(collect_list(struct(*rules.columns))).scalar()
        )
        .withColumn(
            "applying",
            prevent_inlining(
                expr("filter(rules, rule -> contains(text, rule.phrase))")
            ),
        )
        .selectExpr(
            "*",
            "filter(applying, rule -> rule.expected_direction != direction).rule_id AS broken",
        )
        .where("size(broken) > 0")
        .selectExpr(
            *MOVEMENT_COLUMNS,
            "array_min(broken) AS first_rule_id",
            "bigint(size(broken)) AS rules_broken",
            "size(applying) > size(broken) AS also_supported",
        )
    )


def _match_rules_by_join(movements: DataFrame, rules: DataFrame) -> DataFrame:
    """Join the character n-grams of each distinct text to phrase prefixes, then verify the full phrase."""
    prefix_index = scratch.save(
        rules.selectExpr("*", f"left(phrase, {ANCHOR_LENGTH}) AS anchor"),
        lengths=expr("collect_set(length(anchor))"),
    )
    ngrams = (
        movements.select("text", "direction")
        .distinct()
        .withColumn("width", explode(lit(list(prefix_index.measured["lengths"]))))
        .selectExpr(
            "text",
            "direction",
            "explode(array_distinct(transform(sequence(1, greatest(length(text) - width + 1, 1)),"
            " start -> substring(text, start, width)))) AS anchor",
        )
    )
    violated_rule_id = "IF(expected_direction != direction, rule_id, NULL)"
    violations = (
        ngrams.join(prefix_index.frame, "anchor")
        .where("contains(text, phrase)")
        .groupBy("text", "direction")
        .agg(
            expr(f"min({violated_rule_id}) AS first_rule_id"),
            expr(f"count(DISTINCT {violated_rule_id}) AS rules_broken"),
            expr("any(expected_direction = direction) AS also_supported"),
        )
        .where("rules_broken > 0")
    )
    return skew_safe_join(movements, violations, ["text", "direction"], "inner")

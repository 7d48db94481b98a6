"""Plain SQL equivalents of the queries in :mod:`snaptrail.queries.reports`."""

from snaptrail.queries.common_sql import CURRENT, FLOW_TOTALS, WITH_CLEANED

QUALITY_FLAGS = (
    "invalid_date",
    "unknown_direction",
    "unknown_fund",
    "null_amount",
    "negative_amount",
    "zero_amount",
    "null_description",
    "null_entity",
)

QUALITY_BY_SNAPSHOT = f"""{WITH_CLEANED}
SELECT snapshot_id, count(*) AS row_count, {", ".join(f"count_if(flag_{name})::BIGINT AS {name}" for name in QUALITY_FLAGS)}
FROM flagged GROUP BY ALL"""

FLAGGED_ROWS = f"""{WITH_CLEANED}
SELECT received.*, list_where({list(QUALITY_FLAGS)}, [{", ".join(f"flag_{name}" for name in QUALITY_FLAGS)}]) AS problems
FROM received JOIN flagged USING (snapshot_id, row_no) WHERE problems != []"""

SIGN_BY_DIRECTION = f"""
SELECT direction, count(if(sign(amount) = -1, 1, NULL)) AS negatives, count(if(sign(amount) = 1, 1, NULL)) AS positives,
       count(amount) - negatives - positives AS zeros, row_number() OVER (ORDER BY direction NULLS LAST) AS position
FROM {CURRENT} GROUP BY direction"""


def _build_volume_query(column: str) -> str:
    return f"""
    SELECT * REPLACE (round(inflow_total)::BIGINT AS inflow_total, round(outflow_total)::BIGINT AS outflow_total),
           row_number() OVER (ORDER BY movements DESC, {column} NULLS LAST) AS position
    FROM (
        SELECT {column}, count(*) AS movements, {FLOW_TOTALS}, count(*) - count(amount) AS without_amount
        FROM {CURRENT} GROUP BY ALL
    )"""


VOLUME_BY_PRODUCT = _build_volume_query("product")

VOLUME_BY_FUND = (
    f"SELECT * EXCLUDE (without_amount) FROM ({_build_volume_query('fund')})"
)

ENTITY_SHARE = f"""
SELECT row_number() OVER (ORDER BY movements DESC, name NULLS LAST) AS position,
       coalesce(name, 'Sin entidad') AS entity, movements,
       (10000 * movements // (SELECT count(*) FROM {CURRENT}) + 5) // 10 / 10 AS percent
FROM (SELECT entity AS name, count(*) AS movements FROM {CURRENT} GROUP BY ALL)"""

LATEST_DATES = f"""
SELECT movement_date, count(*) AS movements, row_number() OVER (ORDER BY movement_date DESC NULLS LAST) AS position
FROM {CURRENT} GROUP BY movement_date QUALIFY position <= 10"""

MOST_REVISED_CLIENTS = """
SELECT *, row_number() OVER (ORDER BY corrections + deletions DESC, client_id) AS position
FROM (
    SELECT client_id, count(*) FILTER (WHERE close_reason = 'CORRECTED') AS corrections,
           count(*) FILTER (WHERE close_reason IN ('DELETED', 'DELETED_AMBIGUOUS')) AS deletions,
           count(DISTINCT record_id) AS records, count(*) FILTER (WHERE is_current) AS current_movements
    FROM movement_history WHERE client_id IS NOT NULL GROUP BY ALL
)
WHERE corrections + deletions > 0 QUALIFY position <= 100"""

DESCRIPTION_CONFLICTS = f"""
SELECT record_id, version, direction, description,
       min(rule_id) FILTER (WHERE expected_direction != direction) AS first_rule_id,
       count(*) FILTER (WHERE expected_direction != direction) AS rules_broken,
       bool_or(expected_direction = direction) AS also_supported
FROM {CURRENT} JOIN description_rules ON contains(lower(description), lower(nullif(trim(phrase, ' '), '')))
GROUP BY ALL HAVING rules_broken > 0"""

"""Reference SQL implementations of :mod:`snaptrail.queries.audits`."""

from snaptrail.queries.common_sql import CURRENT, VALUES, WITH_CLEANED

RECONCILE_CURRENT_STATE = f"""{WITH_CLEANED},
sent AS (SELECT snapshot_id, struct_pack({VALUES}) AS content, count(*) AS copies FROM cleaned GROUP BY ALL),
held AS (SELECT struct_pack({VALUES}) AS content, count(*) AS copies FROM {CURRENT} GROUP BY ALL),
sizes AS (
    SELECT snapshot_id, sum(sent.copies)::BIGINT AS snapshot_rows, (SELECT count(*) FROM {CURRENT}) AS current_rows,
           sum(least(sent.copies, coalesce(held.copies, 0)))::BIGINT AS shared
    FROM sent LEFT JOIN held USING (content) GROUP BY snapshot_id
)
SELECT snapshot_id, snapshot_rows, current_rows, snapshot_rows - shared AS missing, current_rows - shared AS surplus,
       missing + surplus = 0 AS reconciled
FROM sizes"""

RECONCILE_HISTORY_REPLICA = """
WITH compared AS (
    SELECT coalesce(own.record_id, copy.record_id) AS record_id, coalesce(own.version, copy.version) AS version,
           count(own.whole) > 0 AS stored, count(copy.whole) AS copies,
           count(*) FILTER (WHERE own.whole IS NOT DISTINCT FROM copy.whole) AS equal
    FROM (SELECT record_id, version, movement_history AS whole FROM movement_history) own
    FULL JOIN (SELECT record_id, version, history_replica AS whole FROM history_replica) copy
        ON own.record_id = copy.record_id AND own.version = copy.version
    GROUP BY 1, 2
)
SELECT record_id, version, (stored AND equal = 0)::BIGINT AS missing, copies - least(equal, 1) AS surplus,
       CASE WHEN NOT stored THEN 'STRAY' WHEN copies = 0 THEN 'LOST' WHEN equal < copies THEN 'ALTERED'
            ELSE 'REPEATED'
       END AS problem
FROM compared WHERE missing + surplus > 0"""

CHECK_PRIMARY_KEYS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'history_replica' AS table_name, record_id AS key_1, version AS key_2 FROM history_replica
    UNION ALL SELECT 'tagged_movements', snapshot_id, txn_id FROM tagged_movements
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, row_count - count({name}) AS null_rows,
           null_rows = 0 AS passed
    FROM history_replica"""
    for name in (
        "record_id",
        "version",
        "valid_from",
        "source_row",
        "open_reason",
        "is_current",
    )
)

CHECK_VERSION_CHAINS = """
WITH known AS (FROM history_replica WHERE record_id IS NOT NULL AND version IS NOT NULL AND valid_from IS NOT NULL),
linked AS (
    SELECT own.*, later.valid_from AS next_from
    FROM known own LEFT JOIN known later ON later.record_id = own.record_id AND later.version = own.version::BIGINT + 1
)
SELECT record_id, 'MANY_CURRENT' AS problem FROM known WHERE is_current GROUP BY record_id HAVING count(*) > 1
UNION SELECT record_id, 'BAD_NUMBERING' FROM known
      QUALIFY version != row_number() OVER (PARTITION BY record_id ORDER BY version)
UNION SELECT record_id, 'EMPTY_RANGE' FROM known WHERE valid_to <= valid_from
UNION SELECT record_id, 'WRONG_FLAG' FROM known
      WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL)
UNION SELECT record_id, 'BROKEN_LINK' FROM linked WHERE next_from IS NOT NULL AND valid_to IS DISTINCT FROM next_from
UNION SELECT record_id, 'NO_SUCCESSOR' FROM linked WHERE next_from IS NULL AND close_reason = 'CORRECTED'"""

CHECK_OUTCOME_BALANCE = """
WITH known AS (FROM history_replica WHERE valid_from IS NOT NULL),
snapshots AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id
    FROM (SELECT DISTINCT unnest([valid_from, valid_to]) AS snapshot_id FROM known) WHERE snapshot_id IS NOT NULL
),
states AS (
    SELECT *, valid_from <= snapshot_id AND (valid_to <= snapshot_id) IS NOT TRUE AS is_valid,
              valid_from <= previous_id AND (valid_to <= previous_id) IS NOT TRUE AS was_valid
    FROM snapshots JOIN known ON least(valid_from, valid_to) <= snapshot_id
)
SELECT snapshot_id, count(*) FILTER (WHERE is_valid) AS row_count, count(*) FILTER (WHERE was_valid) AS previous_rows,
       count(*) FILTER (WHERE is_valid AND was_valid) AS unchanged,
       count(*) FILTER (WHERE valid_from = snapshot_id AND open_reason = 'CORRECTED') AS corrected,
       count(*) FILTER (WHERE valid_from = snapshot_id AND open_reason IN ('NEW', 'NEW_AMBIGUOUS')) AS added,
       count(*) FILTER (WHERE valid_to = snapshot_id AND close_reason IN ('DELETED', 'DELETED_AMBIGUOUS')) AS removed,
       row_count - unchanged - corrected - added AS incoming_gap,
       previous_rows - unchanged - corrected - removed AS outgoing_gap,
       incoming_gap = 0 AND outgoing_gap = 0 AS balanced
FROM states GROUP BY snapshot_id"""

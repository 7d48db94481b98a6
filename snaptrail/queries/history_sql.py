"""Plain SQL equivalents of the queries in :mod:`snaptrail.queries.history`."""

from snaptrail.queries.common_sql import CURRENT, FLOW_TOTALS, VALUES

LOOKBACK_SNAPSHOT_ID = "(SELECT min(valid_from) FROM (SELECT DISTINCT valid_from FROM movement_history ORDER BY 1 DESC LIMIT 8))"
VALID_AT_LOOKBACK = f"valid_from <= {LOOKBACK_SNAPSHOT_ID} AND (valid_to <= {LOOKBACK_SNAPSHOT_ID}) IS NOT TRUE"

SNAPSHOTS = """(
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id
    FROM (SELECT DISTINCT unnest([valid_from, valid_to]) AS snapshot_id FROM movement_history)
    WHERE snapshot_id IS NOT NULL
)"""
HISTORY_WITH_CONTENT = (
    f"SELECT *, struct_pack({VALUES}) AS content FROM movement_history"
)
DELETIONS = (
    f"({HISTORY_WITH_CONTENT} WHERE close_reason IN ('DELETED', 'DELETED_AMBIGUOUS'))"
)
INSERTIONS = f"({HISTORY_WITH_CONTENT} WHERE open_reason IN ('NEW', 'NEW_AMBIGUOUS'))"

CURRENT_MOVEMENTS = f"SELECT record_id, version, {VALUES} FROM {CURRENT}"

EXPORT_SNAPSHOT_FILE = f"""
SELECT row_number() OVER (ORDER BY record_id, version) - 1 AS row_no, client_id AS id_cliente,
       movement_date::VARCHAR AS date, product, direction AS type, fund, amount::VARCHAR::DOUBLE AS amount,
       description, entity AS commercial_name
FROM {CURRENT}"""

HISTORY_AS_OF = f"SELECT {LOOKBACK_SNAPSHOT_ID} AS as_of, record_id, version, {VALUES} FROM movement_history WHERE {VALID_AT_LOOKBACK}"

ROLLBACK_HISTORY = f"""
WITH kept AS (FROM movement_history WHERE valid_from <= {LOOKBACK_SNAPSHOT_ID})
SELECT * FROM kept WHERE (valid_to > {LOOKBACK_SNAPSHOT_ID}) IS NOT TRUE
UNION ALL
SELECT * REPLACE (NULL AS valid_to, NULL AS close_reason, true AS is_current)
FROM kept WHERE valid_to > {LOOKBACK_SNAPSHOT_ID}"""

NET_CHANGES_SINCE = f"""
WITH was AS ({HISTORY_WITH_CONTENT} WHERE {VALID_AT_LOOKBACK} QUALIFY version = max(version) OVER (PARTITION BY record_id)),
now AS ({HISTORY_WITH_CONTENT} WHERE is_current QUALIFY version = max(version) OVER (PARTITION BY record_id))
SELECT record_id,
       CASE WHEN was.version IS NULL THEN 'ADDED' WHEN now.version IS NULL THEN 'REMOVED'
            WHEN was.content IS DISTINCT FROM now.content THEN 'CHANGED' ELSE 'REVERTED'
       END AS change,
       was.version AS old_version, now.version AS new_version, was.amount AS old_amount, now.amount AS new_amount
FROM was FULL JOIN now USING (record_id) WHERE was.version IS DISTINCT FROM now.version"""

RECORD_VERSION_TRAILS = """
SELECT record_id, count(*) AS versions, list(valid_from ORDER BY version) AS opened_at,
       list(amount ORDER BY version) AS amounts, list(description ORDER BY version) AS descriptions,
       last(valid_to ORDER BY version) AS last_valid_to, last(close_reason ORDER BY version) AS last_close_reason,
       last(is_current ORDER BY version) AS is_current
FROM movement_history GROUP BY record_id"""

STATEMENTS_AS_OF = f"""
WITH selected AS (
    SELECT request_id, movement_history.* FROM statement_requests JOIN movement_history USING (client_id)
    WHERE if(snapshot_id IS NULL, is_current, valid_from <= snapshot_id AND (valid_to <= snapshot_id) IS NOT TRUE)
      AND (date_from IS NULL OR movement_date >= date_from) AND (date_to IS NULL OR movement_date <= date_to)
)
SELECT request_id, count(record_id) AS movements, count(*) FILTER (WHERE NOT is_current) AS since_revised, {FLOW_TOTALS}
FROM statement_requests LEFT JOIN selected USING (request_id) GROUP BY ALL"""

RESTATED_DAILY_TOTALS = f"""
WITH totals AS (
    SELECT snapshot_id, struct_pack(movement_date) AS day, count(*) AS movements, {FLOW_TOTALS}
    FROM {SNAPSHOTS} JOIN movement_history ON valid_from <= snapshot_id AND (valid_to <= snapshot_id) IS NOT TRUE
    GROUP BY ALL
),
was AS (
    SELECT later.snapshot_id, totals.* EXCLUDE (snapshot_id)
    FROM totals JOIN {SNAPSHOTS} later ON previous_id = totals.snapshot_id
)
SELECT snapshot_id, day['movement_date'] AS movement_date, coalesce(now.movements, 0) AS movements,
       now.inflow_total, now.outflow_total,
       was.movements IS NOT NULL AND (was.movements, was.inflow_total, was.outflow_total)
           IS DISTINCT FROM (now.movements, now.inflow_total, now.outflow_total) AS restated
FROM totals now FULL JOIN was USING (snapshot_id, day)"""

AMOUNT_ROLL_FORWARD = f"""
WITH moves AS (
    SELECT snapshot_id, direction,
           sum(if(valid_from = snapshot_id AND open_reason != 'CORRECTED', money, 0)) AS added,
           sum(if(valid_from = snapshot_id AND open_reason = 'CORRECTED', money, 0)) AS corrected_in,
           sum(if(valid_to = snapshot_id AND close_reason = 'CORRECTED', money, 0)) AS corrected_out,
           sum(if(valid_to = snapshot_id, money, 0)) - corrected_out AS removed,
           sum(if(valid_from <= snapshot_id, money, 0)) - sum(if(valid_to <= snapshot_id, money, 0)) AS closing
    FROM (
        SELECT *, coalesce(amount, 0) AS money, unnest((SELECT list(snapshot_id) FROM {SNAPSHOTS})) AS snapshot_id
        FROM movement_history
    )
    GROUP BY snapshot_id, direction
)
SELECT snapshot_id, direction, lag(closing, 1, 0) OVER (PARTITION BY direction ORDER BY snapshot_id) AS opening,
       added, corrected_in, corrected_out, removed, closing
FROM moves"""

_CORRECTABLE_KEY_COLUMNS = ["movement_date", "product", "direction", "fund", "entity"]
_DIFFERENCES = ", ".join(
    f"gone.{name} IS DISTINCT FROM came.{name}" for name in _CORRECTABLE_KEY_COLUMNS
)

SUSPECTED_KEY_CORRECTIONS = f"""
SELECT came.valid_from AS snapshot_id, gone.record_id AS old_record_id, gone.version AS old_version,
       came.record_id AS new_record_id, came.version AS new_version,
       list_where({_CORRECTABLE_KEY_COLUMNS}, [{_DIFFERENCES}])[1] AS changed_column
FROM {DELETIONS} gone JOIN {INSERTIONS} came
    ON gone.valid_to = came.valid_from AND gone.client_id = came.client_id AND gone.amount = came.amount
    AND gone.description IS NOT DISTINCT FROM came.description
WHERE gone.amount != 0 AND len(list_where({_CORRECTABLE_KEY_COLUMNS}, [{_DIFFERENCES}])) = 1
QUALIFY count(*) OVER (PARTITION BY gone.record_id, gone.version) = 1
    AND count(*) OVER (PARTITION BY came.record_id, came.version) = 1"""

REAPPEARING_MOVEMENTS = f"""
SELECT came.record_id, came.version, came.valid_from AS returned_at,
       gone.record_id AS earlier_record_id, gone.valid_to AS deleted_at
FROM {INSERTIONS} came JOIN {DELETIONS} gone
    ON gone.content IS NOT DISTINCT FROM came.content AND gone.valid_to < came.valid_from
QUALIFY row_number() OVER (PARTITION BY came.record_id, came.version ORDER BY gone.valid_to DESC, gone.record_id) = 1"""

LINK_MOVEMENT_IDENTITIES = f"""
WITH RECURSIVE pairs AS (
    SELECT old_record_id AS one, new_record_id AS other FROM ({SUSPECTED_KEY_CORRECTIONS})
    UNION SELECT record_id, earlier_record_id FROM ({REAPPEARING_MOVEMENTS})
),
links AS (SELECT one, other FROM pairs UNION SELECT other, one FROM pairs),
reach AS (
    SELECT record_id, record_id AS reached FROM movement_history
    UNION SELECT record_id, other FROM reach JOIN links ON one = reached
)
SELECT record_id, min(reached) AS identity_id, count(*) AS records FROM reach GROUP BY ALL"""

REVISIONS_BY_AGE = f"""
SELECT age, count(*) AS records,
       count(*) FILTER (WHERE valid_to = snapshot_id AND close_reason = 'CORRECTED') AS corrected,
       count(*) FILTER (WHERE valid_to = snapshot_id) - corrected AS deleted,
       (10000 * (corrected + deleted) // records + 5) // 10 / 10 AS percent_revised
FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, version ORDER BY snapshot_id) AS age
    FROM {INSERTIONS} JOIN {SNAPSHOTS} ON snapshot_id > valid_from AND (snapshot_id > valid_to) IS NOT TRUE
)
GROUP BY age"""

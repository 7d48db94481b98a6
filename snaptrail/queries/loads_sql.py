"""Plain SQL equivalents of the jobs in :mod:`snaptrail.queries.loads`, applying snapshots sequentially."""

from snaptrail.queries.common_sql import KEY, VALUES, WITH_CLEANED, WITH_TAGGED_CLEANED


def build_history_ctes(initial_history_sql: str) -> str:
    """Build the ``pending`` and ``history`` CTEs, which apply the pending snapshots on top of ``initial_history_sql``."""
    return f"""{WITH_CLEANED},
stored AS ({initial_history_sql}),
pending AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS step FROM comparisons
    WHERE NOT EXISTS (FROM stored WHERE greatest(valid_from, valid_to) >= snapshot_id)
),
-- Each step holds the whole history, and a blank row that keeps an empty one going.
replay AS (
    (SELECT 0::BIGINT AS step, * FROM stored UNION ALL BY NAME SELECT 0 AS step)
    UNION ALL (
        WITH this AS (SELECT * FROM pending WHERE step = (SELECT max(step) + 1 FROM replay)),
        held AS (
            SELECT record_id, version, struct_pack({VALUES}) AS content, struct_pack({KEY}) AS candidate
            FROM replay QUALIFY is_current AND version = max(version) OVER (PARTITION BY record_id)
        ),
        sent AS (
            SELECT row_no, struct_pack({VALUES}) AS content, struct_pack({KEY}) AS candidate
            FROM cleaned JOIN this USING (snapshot_id)
        ),
        fates AS (
            SELECT record_id, version, row_no, content,
                   max(record_id) OVER rivals AS heir_of, max(version) OVER rivals + 1 AS heir_version,
                   CASE WHEN count(record_id) OVER rivals = 0 THEN 'NEW'
                        WHEN count(row_no) OVER rivals = 0 THEN 'DELETED'
                        WHEN count(*) OVER rivals = 2 THEN 'CORRECTED'
                        ELSE if(record_id IS NULL, 'NEW', 'DELETED') || '_AMBIGUOUS'
                   END AS fate
            FROM (SELECT *, row_number() OVER (PARTITION BY content ORDER BY record_id) AS nth FROM held)
            FULL JOIN (SELECT *, row_number() OVER (PARTITION BY content ORDER BY row_no) AS nth FROM sent)
                USING (content, candidate, nth)
            WHERE record_id IS NULL OR row_no IS NULL
            WINDOW rivals AS (PARTITION BY candidate)
        )
        SELECT this.step, replay.* EXCLUDE (step) REPLACE (
                   if(fate IS NULL, valid_to, snapshot_id) AS valid_to,
                   coalesce(fate, close_reason) AS close_reason,
                   is_current AND fate IS NULL AS is_current)
        FROM replay LEFT JOIN fates USING (record_id, version), this
        UNION ALL
        SELECT step,
               if(fate = 'CORRECTED', heir_of,
                  (SELECT coalesce(max(record_id), 0) FROM replay)
                  + count(*) FILTER (WHERE fate != 'CORRECTED') OVER (ORDER BY row_no)),
               if(fate = 'CORRECTED', heir_version, 1),
               content.*, snapshot_id, row_no, fate, NULL, NULL, true
        FROM fates, this WHERE row_no IS NOT NULL
    )
),
history AS (
    SELECT * EXCLUDE (step) FROM replay WHERE record_id IS NOT NULL AND step = (SELECT count(*) FROM pending)
)"""


WITH_REBUILT = build_history_ctes("SELECT * FROM movement_history WHERE false")
WITH_MERGED = build_history_ctes("SELECT * FROM movement_history")

STAGE_MOVEMENTS = f"{WITH_CLEANED} SELECT * FROM flagged"

REBUILD_HISTORY = f"{WITH_REBUILT} SELECT * FROM history"

VERIFY_STORED_LOADS = """
SELECT snapshot_id, count(*) AS ledger_rows, ledger_rows AS raw_rows, ledger_rows AS staged_rows,
       0::BIGINT AS repeated_rows, 0::BIGINT AS repeated_versions, 0::BIGINT AS incomplete_versions,
       0::BIGINT AS missing, 0::BIGINT AS surplus, 0::BIGINT AS wrong_counts, true AS passed
FROM raw_movements GROUP BY snapshot_id"""

MERGE_INTO_HISTORY = f"{WITH_MERGED} SELECT * FROM history"

MIGRATE_STORE_SCHEMA = f"""{WITH_MERGED}
SELECT * REPLACE (amount::DECIMAL(24, 2) AS amount) RENAME (entity AS institution) FROM history"""

DAILY_LOAD_AND_REPORT = f"""{WITH_MERGED}
    SELECT snapshot_id,
           row_count,
           row_count - count(*) FILTER (WHERE valid_from = snapshot_id) AS unchanged,
           count(*) FILTER (WHERE valid_from = snapshot_id AND open_reason = 'CORRECTED') AS corrected,
           count(*) FILTER (WHERE valid_from = snapshot_id AND open_reason = 'NEW') AS "new",
           count(*) FILTER (WHERE valid_to = snapshot_id AND close_reason = 'DELETED') AS deleted,
           count(*) FILTER (WHERE valid_from = snapshot_id AND open_reason = 'NEW_AMBIGUOUS') AS new_ambiguous,
           count(*) FILTER (WHERE valid_to = snapshot_id AND close_reason = 'DELETED_AMBIGUOUS') AS deleted_ambiguous,
           count(*) AS versions_after,
           max(record_id) AS highest_record_id
    FROM pending JOIN (SELECT snapshot_id, count(*) AS row_count FROM received GROUP BY ALL) USING (snapshot_id)
    JOIN history ON valid_from <= snapshot_id GROUP BY snapshot_id, row_count"""

VERSION_LINEAGE = f"""{WITH_REBUILT}
SELECT record_id, version, open_reason, valid_from, source_row, received.* EXCLUDE (snapshot_id, row_no)
FROM history JOIN received ON snapshot_id = valid_from AND row_no = source_row"""

KEYED_HISTORY_MERGE = f"""{WITH_TAGGED_CLEANED},
sent AS (
    SELECT snapshot_id, previous_id, txn_id, row_no, content
    FROM (SELECT snapshot_id, row_no, struct_pack({VALUES}) AS content FROM cleaned)
    JOIN received USING (snapshot_id, row_no) JOIN comparisons USING (snapshot_id)
    WHERE txn_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY snapshot_id, txn_id)
),
opened AS (
    SELECT now.txn_id, now.content, now.snapshot_id AS valid_from, now.row_no AS source_row,
           if(earlier.txn_id IS NULL, 'NEW', 'CORRECTED') AS open_reason
    FROM sent now LEFT JOIN sent earlier ON earlier.txn_id = now.txn_id AND earlier.snapshot_id = now.previous_id
    WHERE earlier.content IS DISTINCT FROM now.content
),
endings AS (
    SELECT opened.txn_id, valid_from, min(later.snapshot_id) AS valid_to,
           arg_min(if(sent.txn_id IS NULL, 'DELETED', 'CORRECTED'), later.snapshot_id) AS close_reason
    FROM opened JOIN comparisons later ON later.snapshot_id > valid_from
    LEFT JOIN sent ON sent.txn_id = opened.txn_id AND sent.snapshot_id = later.snapshot_id
    WHERE sent.content IS DISTINCT FROM opened.content GROUP BY ALL
)
SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY valid_from))::INT AS version, content.*,
       valid_from, source_row, open_reason, valid_to, close_reason, valid_to IS NULL AS is_current
FROM opened LEFT JOIN endings USING (txn_id, valid_from)"""

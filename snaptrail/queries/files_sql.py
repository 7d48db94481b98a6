"""Plain SQL equivalents of the queries in :mod:`snaptrail.queries.files` that do not need to open files."""

WITH_SNAPSHOT_FILES = r"""
WITH numbered AS (
    SELECT *, sha256(content) AS file_hash,
           if(regexp_full_match(file_name, 'movimientos_dia_T\d*\.parquet'),
              try_cast('0' || regexp_replace(file_name, '\D', '', 'g') AS BIGINT), NULL) AS snapshot_id
    FROM landing_files WHERE file_name LIKE '%.parquet' AND file_name NOT LIKE '%/%'
),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY snapshot_id, file_name) AS load_order
    FROM numbered WHERE snapshot_id IS NOT NULL
)"""

DISCOVER_SNAPSHOT_FILES = f"""{WITH_SNAPSHOT_FILES}
SELECT file_id, folder, file_name, 'SNAPSHOT' AS status, snapshot_id, load_order FROM snapshots
UNION ALL
SELECT file_id, folder, file_name, 'IGNORED', NULL, NULL FROM numbered WHERE snapshot_id IS NULL"""

FINGERPRINT_FILES = """
SELECT file_id, folder, file_name, octet_length(content) AS size_bytes, sha256(content) AS file_hash,
       count(*) OVER (PARTITION BY folder, content) AS copies
FROM landing_files"""

ADMIT_SNAPSHOT_FILES = f"""{WITH_SNAPSHOT_FILES},
judged AS (
    SELECT file.*,
           coalesce(loaded.file_hash, lag(file.file_hash) OVER (PARTITION BY folder, snapshot_id ORDER BY load_order))
               AS known_hash,
           CASE WHEN known_hash = file.file_hash THEN 'SKIP'
                WHEN known_hash != file.file_hash THEN 'REJECT_CHANGED'
                WHEN snapshot_id < highest THEN 'REJECT_LATE'
                ELSE 'LOAD'
           END AS verdict
    FROM snapshots file
    LEFT JOIN load_ledger loaded USING (folder, snapshot_id)
    LEFT JOIN (SELECT folder, max(snapshot_id) AS highest FROM load_ledger GROUP BY ALL) USING (folder)
)
SELECT file_id, folder, snapshot_id, if(bool_or(verdict LIKE 'REJECT%') OVER earlier, 'NOT_REACHED', verdict) AS action
FROM judged
WINDOW earlier AS (PARTITION BY folder ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SNAPSHOTS_LOADED = """
SELECT folder, snapshot_id, file_name, row_count, row_number() OVER loads AS position,
       snapshot_id - lag(snapshot_id) OVER loads - 1 AS ids_skipped
FROM load_ledger WINDOW loads AS (PARTITION BY folder ORDER BY snapshot_id)"""

LOAD_VOLUME_ALERTS = """
SELECT folder, snapshot_id, row_count,
       if(count(*) OVER recent >= 3, median(row_count) OVER recent, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'NO_BASELINE'
            WHEN row_count < 0.75 * baseline THEN 'DROP'
            WHEN row_count > 1.25 * baseline THEN 'SURGE'
            ELSE 'NONE'
       END AS alert
FROM load_ledger
WINDOW recent AS (PARTITION BY folder ORDER BY snapshot_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

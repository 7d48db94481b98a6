"""Reference SQL implementations of :mod:`snaptrail.queries.changes`."""

from snaptrail.queries.common_sql import (
    HAS_PREVIOUS,
    KEY,
    OUTCOME_COUNTS,
    VALUES,
    WITH_CLEANED,
    WITH_DIFF,
    WITH_TAGGED_DIFF,
    classify_outcomes_sql,
)

SNAPSHOT_DIFF = (
    f"{WITH_DIFF} SELECT snapshot_id, old_row_no, new_row_no, outcome FROM diff"
)

CHANGE_SUMMARY = f"""{WITH_DIFF}
SELECT snapshot_id, count(new_row_no) AS row_count, {OUTCOME_COUNTS} FROM diff GROUP BY ALL"""

CHANGES_BY_DATE = f"""{WITH_DIFF}
SELECT movement_date, snapshot_id, count(new_row_no) AS row_count, {OUTCOME_COUNTS}
FROM diff WHERE {HAS_PREVIOUS} GROUP BY ALL"""

INFERRED_CORRECTIONS = f"""{WITH_DIFF}
SELECT diff.snapshot_id, new_row_no, old_row_no, diff.client_id, diff.movement_date,
       was.amount AS old_amount, diff.amount AS new_amount, diff.amount::DECIMAL(19, 2) - was.amount AS amount_change,
       was.description AS old_description, diff.description AS new_description,
       CASE WHEN was.amount IS NOT DISTINCT FROM diff.amount THEN 'DESCRIPTION'
            WHEN was.description IS NOT DISTINCT FROM diff.description THEN 'AMOUNT'
            ELSE 'BOTH'
       END AS changed
FROM diff JOIN comparisons USING (snapshot_id)
JOIN cleaned was ON was.snapshot_id = previous_id AND was.row_no = old_row_no
WHERE outcome = 'CORRECTED'"""

AMBIGUOUS_KEYS = f"""{WITH_DIFF}
SELECT snapshot_id, {KEY}, count(old_row_no) AS old_rows, count(new_row_no) AS new_rows,
       sum(amount) FILTER (WHERE new_row_no IS NULL) AS old_total,
       sum(amount) FILTER (WHERE old_row_no IS NULL) AS new_total,
       (old_total = new_total) IS TRUE AS totals_agree
FROM diff WHERE outcome LIKE '%AMBIGUOUS' GROUP BY snapshot_id, {KEY}"""

COMPARE_CANDIDATE_KEYS = WITH_DIFF + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_name, snapshot_id, {OUTCOME_COUNTS}
    FROM ({classify_outcomes_sql(key)}) WHERE {HAS_PREVIOUS} GROUP BY snapshot_id"""
    for name, key in {
        "standard": KEY,
        "without_entity": "client_id, movement_date, product, direction, fund",
        "without_date": "client_id, product, direction, fund, entity",
        "client_amount": "client_id, amount",
    }.items()
)

INFERENCE_ACCURACY = f"""{WITH_TAGGED_DIFF},
verdicts AS (
    SELECT diff.snapshot_id, outcome,
           CASE WHEN outcome IN ('UNCHANGED', 'CORRECTED') THEN was.txn_id = now.txn_id
                WHEN coalesce(was.txn_id, now.txn_id) IS NOT NULL THEN other.txn_id IS NULL
           END AS is_right
    FROM diff JOIN comparisons USING (snapshot_id)
    LEFT JOIN received was ON was.snapshot_id = previous_id AND was.row_no = old_row_no
    LEFT JOIN received now ON now.snapshot_id = diff.snapshot_id AND now.row_no = new_row_no
    LEFT JOIN (SELECT DISTINCT snapshot_id, txn_id FROM received) other
        ON other.snapshot_id = if(old_row_no IS NULL, previous_id, diff.snapshot_id)
        AND other.txn_id = coalesce(was.txn_id, now.txn_id)
    WHERE previous_id IS NOT NULL
)
SELECT snapshot_id, outcome, count(*) AS results, count(*) FILTER (WHERE is_right) AS right_results,
       count(*) FILTER (WHERE NOT is_right) AS wrong_results, count(*) - count(is_right) AS unknown_results
FROM verdicts GROUP BY ALL"""

NUMBER_IDENTICAL_ROWS = f"""{WITH_CLEANED}
SELECT snapshot_id, row_no, count(*) OVER (PARTITION BY snapshot_id, {KEY}) AS key_rows,
       count(*) OVER same AS copies, row_number() OVER (same ORDER BY row_no) AS occurrence,
       min(row_no) OVER same AS first_row_no
FROM cleaned WINDOW same AS (PARTITION BY snapshot_id, {VALUES}) QUALIFY key_rows > 1"""

LATE_ARRIVALS = f"""{WITH_DIFF},
covered AS (SELECT snapshot_id AS previous_id, max(movement_date) AS previous_latest_date FROM cleaned GROUP BY ALL),
aged AS (
    SELECT *, outcome LIKE 'NEW%' AS arrived, (previous_latest_date - movement_date)::INT AS days
    FROM diff JOIN comparisons USING (snapshot_id) JOIN covered USING (previous_id)
)
SELECT snapshot_id, previous_latest_date, count(*) FILTER (WHERE arrived) AS new_rows,
       count(*) FILTER (WHERE arrived AND movement_date IS NULL) AS undated_rows,
       count(*) FILTER (WHERE arrived AND days >= 0) AS late_rows,
       max(days) FILTER (WHERE arrived AND days >= 0) AS max_days_late
FROM aged GROUP BY ALL"""

PARTIAL_SNAPSHOT_ALERTS = f"""{WITH_CLEANED},
sizes AS (
    SELECT *, count(*) AS size FROM (
        SELECT snapshot_id, unnest(['product', 'fund', 'entity']) AS column_name,
               unnest([product, fund, entity]) AS segment
        FROM cleaned
    ) GROUP BY ALL
)
SELECT comparisons.snapshot_id, was.column_name, was.segment, was.size AS previous_rows,
       coalesce(now.size, 0) AS row_count
FROM comparisons JOIN sizes was ON was.snapshot_id = previous_id
LEFT JOIN sizes now ON now.snapshot_id = comparisons.snapshot_id AND now.column_name = was.column_name
    AND now.segment IS NOT DISTINCT FROM was.segment
WHERE previous_rows >= 10 AND 2 * row_count < previous_rows"""

VERIFY_CHANGE_NOTICES = f"""{WITH_DIFF},
changed AS (
    SELECT snapshot_id, movement_date, count(new_row_no) AS added, count(old_row_no) AS removed
    FROM diff WHERE outcome != 'UNCHANGED' GROUP BY ALL
)
SELECT snapshot_id, movement_date, coalesce(added, 0) AS rows_added, coalesce(removed, 0) AS rows_removed,
       CASE WHEN added IS NULL THEN 'NEEDLESS' WHEN announced THEN 'CONFIRMED' ELSE 'MISSED' END AS status
FROM changed FULL JOIN (SELECT DISTINCT *, true AS announced FROM change_notices) USING (snapshot_id, movement_date)
WHERE movement_date IS NOT NULL AND {HAS_PREVIOUS} AND snapshot_id IN (SELECT snapshot_id FROM comparisons)"""

DIFF_ANNOUNCED_DATES = f"""{WITH_DIFF}
SELECT snapshot_id, old_row_no, new_row_no, outcome, movement_date FROM diff
WHERE outcome != 'UNCHANGED' AND {HAS_PREVIOUS} AND (movement_date IS NULL OR EXISTS (
    FROM change_notices notice WHERE notice.snapshot_id = diff.snapshot_id AND notice.movement_date = diff.movement_date
))"""

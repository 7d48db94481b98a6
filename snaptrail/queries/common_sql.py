"""SQL building blocks (DuckDB dialect) for cleaning and comparing snapshots.

They favour readability over scalability and share no code with the Spark operators that they test.
"""

SOURCE_COLUMNS = (
    "id_cliente, date, product, type, fund, amount, description, commercial_name"
)
KEY = "client_id, movement_date, product, direction, fund, entity"
VALUES = (
    "client_id, movement_date, product, direction, fund, amount, description, entity"
)

CURRENT = "(SELECT * FROM movement_history WHERE is_current)"

FLOW_TOTALS = """
    sum(amount) FILTER (WHERE direction = 'ENTRADA') AS inflow_total,
    sum(amount) FILTER (WHERE direction = 'SALIDA') AS outflow_total"""

OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE outcome = '{name.upper()}') AS \"{name}\""
    for name in (
        "unchanged",
        "corrected",
        "new",
        "deleted",
        "new_ambiguous",
        "deleted_ambiguous",
    )
)

# Reads ``received`` and defines the ``cleaned``, ``flagged`` and ``comparisons`` CTEs.
CLEANING = r"""
direction_words(word, direction) AS (
    VALUES ('entrada', 'ENTRADA'), ('in', 'ENTRADA'), ('salida', 'SALIDA'), ('out', 'SALIDA')
),
fund_names(name) AS (
    VALUES ('Balanceado'), ('Conservador'), ('Crecimiento'), ('Internacional'),
           ('Mercado Monetario'), ('Renta Fija'), ('Renta Variable')
),
year_first AS (
    SELECT *, regexp_replace(trim(date, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4})$', '\3-\2-\1') AS date_text
    FROM received
),
cleaned AS (
    SELECT snapshot_id, row_no,
           trim(id_cliente, ' ') AS client_id,
           if(regexp_full_match(date_text, '\d{4}-\d{1,2}-\d{1,2}') AND date_text >= '0001',
              try_cast(date_text AS DATE), NULL) AS movement_date,
           trim(product, ' ') AS product,
           direction,
           name AS fund,
           if(isfinite(amount), try_cast(amount::VARCHAR AS DECIMAL(18, 2)), NULL) AS amount,
           trim(description, ' ') AS description,
           trim(commercial_name, ' ') AS entity
    FROM year_first
    LEFT JOIN direction_words ON word = lower(trim(type, ' '))
    LEFT JOIN fund_names ON lower(name) = lower(trim(regexp_replace(fund, '[[:space:]]+', ' ', 'g'), ' '))
),
flagged AS (
    SELECT *,
           movement_date IS NULL AS flag_invalid_date,
           direction IS NULL AS flag_unknown_direction,
           fund IS NULL AS flag_unknown_fund,
           amount IS NULL AS flag_null_amount,
           (amount < 0) IS TRUE AS flag_negative_amount,
           (amount = 0) IS TRUE AS flag_zero_amount,
           description IS NULL AS flag_null_description,
           entity IS NULL AS flag_null_entity
    FROM cleaned
),
comparisons AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id
    FROM received GROUP BY snapshot_id
)"""

# Must follow ``CLEANING``. Defines the ``paired`` CTE, which joins identical rows across consecutive snapshots.
PAIRING = f"""
copies AS (
    SELECT snapshot_id, row_no, struct_pack({VALUES}) AS content,
           row_number() OVER (PARTITION BY snapshot_id, {VALUES} ORDER BY row_no) AS nth
    FROM cleaned
),
paired AS (
    SELECT snapshot_id, old_row_no, new_row_no, unnest(content)
    FROM (SELECT snapshot_id, content, nth, row_no AS new_row_no FROM copies)
    FULL JOIN (
        SELECT comparisons.snapshot_id, content, nth, row_no AS old_row_no
        FROM copies JOIN comparisons ON previous_id = copies.snapshot_id
    ) USING (snapshot_id, content, nth)
)"""


def classify_outcomes_sql(key: str) -> str:
    """A query over ``paired`` that adds each outcome under a candidate key."""
    return f"""
    SELECT snapshot_id, if(outcome = 'CORRECTED', lone_old, old_row_no) AS old_row_no, new_row_no, outcome, {VALUES}
    FROM (
        SELECT *, min(old_row_no) OVER leftovers AS lone_old,
               CASE WHEN old_row_no + new_row_no IS NOT NULL THEN 'UNCHANGED'
                    WHEN count(old_row_no) OVER leftovers = 0 THEN 'NEW'
                    WHEN count(new_row_no) OVER leftovers = 0 THEN 'DELETED'
                    WHEN count(*) OVER leftovers = 2 THEN 'CORRECTED'
                    ELSE if(old_row_no IS NULL, 'NEW', 'DELETED') || '_AMBIGUOUS'
               END AS outcome
        FROM paired
        WINDOW leftovers AS (PARTITION BY snapshot_id, {key}, old_row_no + new_row_no IS NULL)
    )
    WHERE outcome != 'CORRECTED' OR new_row_no IS NOT NULL"""


WITH_CLEANED = f"WITH RECURSIVE received AS (SELECT * FROM raw_movements), {CLEANING}"
WITH_DIFF = f"{WITH_CLEANED}, {PAIRING}, diff AS ({classify_outcomes_sql(KEY)})"
WITH_TAGGED_CLEANED = f"WITH received AS (SELECT * FROM tagged_movements), {CLEANING}"
WITH_TAGGED_DIFF = (
    f"{WITH_TAGGED_CLEANED}, {PAIRING}, diff AS ({classify_outcomes_sql(KEY)})"
)

HAS_PREVIOUS = "snapshot_id > (SELECT min(snapshot_id) FROM received)"

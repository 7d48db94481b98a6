"""Plain SQL equivalents of the queries in :mod:`snaptrail.queries.profiles`."""

from snaptrail.queries.common_sql import SOURCE_COLUMNS, VALUES, WITH_CLEANED

RAW_WITH_FINITE_AMOUNT = (
    "(SELECT *, if(isfinite(amount), amount, NULL) AS finite FROM raw_movements)"
)

PROFILE_SNAPSHOTS = f"""
WITH clients AS (
    SELECT snapshot_id, id_cliente, count(*) AS size, count(DISTINCT ({SOURCE_COLUMNS})) AS contents
    FROM raw_movements GROUP BY ALL
)
SELECT snapshot_id, sum(size)::BIGINT AS row_count, count(id_cliente) AS distinct_clients,
       row_count = distinct_clients AS client_is_unique, sum(size - contents)::BIGINT AS duplicate_rows,
       min(size) AS min_per_client, (100 * row_count // count(*) + 5) // 10 / 10 AS mean_per_client,
       max(size) AS max_per_client
FROM clients GROUP BY snapshot_id"""

PREVIEW_SNAPSHOTS = "FROM raw_movements QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY row_no) <= 5"

PROFILE_NULL_COUNTS = """
SELECT snapshot_id, count(*) AS row_count, count_if(COLUMNS(* EXCLUDE (snapshot_id, row_no)) IS NULL)::BIGINT
FROM raw_movements GROUP BY snapshot_id"""

PROFILE_VALUE_COUNTS = """
SELECT snapshot_id, column_name, quoted_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY snapshot_id, column_name ORDER BY count(*) DESC, quoted_value NULLS LAST)
           AS position
FROM (
    SELECT snapshot_id, unnest(['type', 'fund', 'product']) AS column_name,
           '"' || unnest([type, fund, product]) || '"' AS quoted_value
    FROM raw_movements
)
GROUP BY snapshot_id, column_name, quoted_value"""

PROFILE_DATE_FORMATS = r"""
SELECT snapshot_id,
       CASE regexp_replace(date, '\d', '9', 'g')
           WHEN '9999-99-99' THEN 'yyyy-mm-dd' WHEN '99/99/9999' THEN 'dd/mm/yyyy' ELSE 'otro'
       END AS date_format,
       count(*) AS row_count, min(date) AS example
FROM raw_movements GROUP BY ALL"""

PROFILE_AMOUNTS = f"""
SELECT snapshot_id, min(finite) AS min_amount, max(finite) AS max_amount, round(favg(finite), 2) AS mean_amount,
       count(*) FILTER (WHERE finite < 0) AS negatives, count(*) FILTER (WHERE finite = 0) AS zeros,
       count(amount) - count(finite) AS non_finite
FROM {RAW_WITH_FINITE_AMOUNT} GROUP BY ALL"""

PROFILE_SIGN_BY_TYPE = f"""
SELECT snapshot_id, type, count(*) FILTER (WHERE finite > 0) AS positives,
       count(*) FILTER (WHERE finite < 0) AS negatives, count(finite) - positives - negatives AS zeros,
       count(*) - count(amount) AS nulls, count(amount) - count(finite) AS non_finite,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY type NULLS LAST) AS position
FROM {RAW_WITH_FINITE_AMOUNT} GROUP BY snapshot_id, type"""

CLIENT_DRILL_DOWN = """
SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY date NULLS LAST, row_no) AS position
FROM (
    FROM raw_movements QUALIFY id_cliente = first_value(id_cliente) OVER (PARTITION BY snapshot_id ORDER BY row_no)
)"""

SPELLING_VARIANTS = f"""{WITH_CLEANED}
SELECT column_name, raw_value, standard_value, count(*) AS row_count, min(snapshot_id) AS first_snapshot_id,
       count(*) OVER (PARTITION BY column_name, standard_value) AS spellings
FROM (
    SELECT snapshot_id, unnest(['type', 'fund']) AS column_name, unnest([type, received.fund]) AS raw_value,
           unnest([direction, cleaned.fund]) AS standard_value
    FROM received JOIN cleaned USING (snapshot_id, row_no)
)
GROUP BY column_name, raw_value, standard_value"""

DATE_ORDER_EVIDENCE = r"""
WITH parts AS (
    SELECT snapshot_id,
           if(regexp_full_match(date, ' *\d\d?/\d\d?/\d{4} *'), string_split(trim(date, ' '), '/'), NULL)::INT[] AS part
    FROM raw_movements
),
readings AS (
    SELECT *, part[3] > 0 AND try(make_date(part[3], part[2], part[1])) IS NOT NULL AS day_first,
              part[3] > 0 AND try(make_date(part[3], part[1], part[2])) IS NOT NULL AS month_first
    FROM parts
)
SELECT snapshot_id, count(part) AS slash_dates,
       count(part) FILTER (WHERE day_first AND NOT month_first) AS day_first_only,
       count(part) FILTER (WHERE month_first AND NOT day_first) AS month_first_only,
       count(part) FILTER (WHERE day_first AND month_first AND part[1] = part[2]) AS same_either_way,
       count(part) FILTER (WHERE day_first AND month_first AND part[1] != part[2]) AS order_matters,
       count(part) FILTER (WHERE NOT day_first AND NOT month_first) AS impossible
FROM readings GROUP BY ALL"""

AMOUNT_SCALE_CHECK = rf"""
SELECT snapshot_id, count(finite) AS finite_amounts,
       count(*) FILTER (WHERE regexp_matches(finite::VARCHAR, '\.\d\d\d+$|e-')) AS too_precise,
       count(*) FILTER (WHERE finite != 0 AND abs(finite) < 0.005) AS rounded_to_zero,
       count(*) FILTER (WHERE abs(finite) >= 1e16) AS too_large,
       too_precise + too_large = 0 AS passed
FROM {RAW_WITH_FINITE_AMOUNT} GROUP BY snapshot_id"""

CLUSTER_ENTITY_SPELLINGS = """
WITH RECURSIVE names AS (
    SELECT lower(trim(regexp_replace(commercial_name, '[[:space:]]+', ' ', 'g'), ' ')) AS name, count(*) AS row_count
    FROM raw_movements GROUP BY name HAVING name != ''
),
shortened AS (
    SELECT name, place, name[:place - 1] || name[place + 1:] AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
),
links AS (
    SELECT a.name, b.name AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT a.name, b.name FROM shortened a JOIN names b ON b.name = a.rest
    UNION SELECT b.name, a.name FROM shortened a JOIN names b ON b.name = a.rest
),
reach AS (
    SELECT name, name AS other FROM names
    UNION SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other
)
SELECT own.name AS folded_name, own.row_count,
       first(mate.name ORDER BY mate.row_count DESC, mate.name) AS proposed_name, count(*) AS spellings
FROM reach JOIN names own USING (name) JOIN names mate ON mate.name = other GROUP BY ALL"""

DISCOVER_CANDIDATE_KEYS = f"""{WITH_CLEANED},
combinations AS (SELECT grouping({VALUES}) AS left_out FROM cleaned GROUP BY snapshot_id, CUBE ({VALUES})),
sizes AS (
    SELECT range AS left_out, count(combinations.left_out) AS distinct_values,
           max(count(combinations.left_out)) OVER () AS distinct_contents
    FROM range(255) LEFT JOIN combinations ON combinations.left_out = range GROUP BY range
),
qualifying AS (
    SELECT *, list_filter(string_split('{VALUES}', ', '), lambda name, place: (left_out >> (8 - place)) & 1 = 0) AS kept
    FROM sizes WHERE 100 * distinct_values >= 97 * distinct_contents
)
SELECT array_to_string(kept, ',') AS key_columns, len(kept)::INT AS column_count, distinct_values, distinct_contents
FROM qualifying own
WHERE NOT EXISTS (FROM qualifying other WHERE len(other.kept) < len(own.kept) AND list_has_all(own.kept, other.kept))"""

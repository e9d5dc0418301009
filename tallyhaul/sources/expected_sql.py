"""Reference DuckDB SQL that tests use to verify the results of the source queries."""


def trim_to_null_sql(expression: str) -> str:
    """Return SQL that trims whitespace from a string expression, yielding null if it is blank."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"nullif(regexp_replace({expression}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def _json_field_sql(name: str) -> str:
    return rf"""
        CASE WHEN json_type(element, '$.{name}') = 'DOUBLE' THEN regexp_replace(
                 (element ->> '$.{name}')::DECIMAL(38, 15)::VARCHAR, '\.?0*$', '')
             WHEN json_type(element, '$.{name}') NOT IN ('OBJECT', 'ARRAY')
                 THEN element ->> '$.{name}'
        END AS {name}"""


def _csv_field_sql(name: str) -> str:
    return (
        trim_to_null_sql(f"record.cells[list_position(header.cells, '{name}')]")
        + f" AS {name}"
    )


def response_elements_sql(responses: str) -> str:
    """Return SQL that unnests successful responses' ``data`` with positions and five string fields."""
    return f"""
        SELECT page_no, requested_at, position, element, {_json_field_sql("shipment_id")},
               {_json_field_sql("customer_id")}, {_json_field_sql("shipping_cost")}, {_json_field_sql("shipment_date")},
               {_json_field_sql("status")}
        FROM (SELECT page_no, requested_at, unnest(elements) AS element,
                     generate_subscripts(elements, 1) AS position
              FROM (SELECT *, json_extract(envelope, '$.data[*]') AS elements FROM ({responses})))
    """


CLASSIFIED_RESPONSES = """
    SELECT *, CASE WHEN http_status IS NULL THEN 'transport'
                   WHEN http_status BETWEEN 400 AND 599 THEN 'http'
                   WHEN envelope IS NULL THEN 'bad_json'
                   WHEN json_type(envelope, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
              END AS failure
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS envelope FROM feed_responses)
"""

_ATTEMPTS_MADE = f"""
    SELECT * FROM ({CLASSIFIED_RESPONSES})
    WINDOW earlier AS (PARTITION BY page_no ORDER BY attempt
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier < 3 AND count(*) OVER earlier = count(failure) OVER earlier
"""

ACCEPTED_ELEMENTS = response_elements_sql(
    f"SELECT * FROM ({_ATTEMPTS_MADE}) WHERE failure IS NULL"
)

FETCH_WITH_RETRIES = f"""
    SELECT page_no, bool_or(failure IS NULL) AS fetched,
           max(attempt) FILTER (failure IS NULL) AS accepted_attempt,
           count(failure) AS retry_count,
           arg_max(failure, attempt) FILTER (failure IS NOT NULL) AS last_failure,
           max(json_array_length(envelope, '$.data')::BIGINT)
               FILTER (failure IS NULL) AS record_count,
           max(try_cast(envelope ->> '$.count' AS BIGINT))
               FILTER (failure IS NULL AND json_type(envelope, '$.count') IN ('BIGINT', 'UBIGINT'))
               AS declared_count
    FROM ({_ATTEMPTS_MADE}) GROUP BY page_no
"""

SUSPECT_PAGES = f"""
    SELECT page_no, 'miscounted' AS problem, retry_count,
           concat('declares ', declared_count, ' records but holds ', record_count) AS detail
    FROM ({FETCH_WITH_RETRIES}) WHERE declared_count <> record_count
    UNION ALL
    SELECT page_no, 'exhausted', count(*), arg_max(
               CASE failure WHEN 'transport' THEN ifnull(error_text, 'no answer')
                            WHEN 'http' THEN 'HTTP status ' || http_status
                            WHEN 'bad_json' THEN 'the body is not valid JSON'
                            ELSE 'the body has no data array' END, attempt)
    FROM ({_ATTEMPTS_MADE}) GROUP BY page_no HAVING count(failure) = count(*)
"""

PARSE_FEED_PAGES = f"""
    SELECT row_number() OVER (ORDER BY page_no, position) AS load_order, page_no,
           shipment_id, customer_id, shipping_cost, shipment_date, status
    FROM ({ACCEPTED_ELEMENTS})
"""

PARSE_TIER_FILES = rf"""
    WITH documents AS (
        SELECT file_id, regexp_extract_all(
            replace(content, chr(13) || chr(10), chr(10)), '(?:"[^"]*"|[^"\n])+') AS records
        FROM tier_files
    ), records AS (
        SELECT file_id, unnest(records) AS text, generate_subscripts(records, 1) AS number
        FROM documents
    ), split AS (
        SELECT file_id, number, [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
        FROM records
    )
    SELECT file_id, record.number AS source_row_number, {_csv_field_sql("customer_id")},
           {_csv_field_sql("customer_name")}, {_csv_field_sql("tier")}, {_csv_field_sql("tier_updated_date")}
    FROM split record JOIN split header USING (file_id)
    WHERE header.number = 1 AND record.number > 1
"""

FEED_DATE_RANGE = """
    SELECT * EXCLUDE (loaded_at) FROM shipment_feed
    WHERE shipment_date BETWEEN '2024-02-01' AND '2024-04-30'
"""

FEED_FIRST_LOOKUP = """
    SELECT shipment_id, load_order, customer_id, shipping_cost, shipment_date, status
    FROM shipment_feed
    WHERE load_order IN (SELECT min(load_order) FROM shipment_feed GROUP BY shipment_id)
      AND shipment_id IN (SELECT shipment_id FROM staged_shipments)
"""

"""DuckDB common table expressions (CTEs) for the source feeds, shared by the queries' reference SQL."""

from __future__ import annotations

_NOT_BLANK = "trim(line, ' ' || chr(9)) <> ''"


def _json_number(expr: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ({json_types}) THEN try_cast({expr} AS {sql_type}) END"


_WHOLE = "'BIGINT', 'UBIGINT'"
_ANY_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

# Requires `delivered`. `placed` adds derived order columns, and `lines` has one row per item.
_ORDER_CTES = r"""
placed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        ) THEN try_cast(timestamp AS TIMESTAMPTZ) END AS order_timestamp,
        order_id IS NOT NULL AND customer.customer_id IS NOT NULL AS is_valid,
        len(items)::INT AS n_items,
        list_sum([item.quantity FOR item IN items])::BIGINT AS total_quantity
    FROM delivered
),
lines AS (
    SELECT order_id, order_timestamp, order_timestamp::DATE AS order_date,
        customer.customer_id, customer.name AS customer_name, customer.email AS customer_email,
        customer.address.city, customer.address.postal_code, customer.address.country,
        item.item_id, item.product_name, item.quantity, item.price,
        item.quantity * item.price AS line_total,
        payment.method AS payment_method, payment.transaction_id,
        [entry.value FOR entry IN metadata IF entry.key = 'campaign'][-1] AS campaign,
        [entry.value FOR entry IN metadata IF entry.key = 'channel'][-1] AS channel,
        TIMESTAMPTZ '2025-03-17 00:00:00+00' AS processed_at,
        DATE '2025-03-17' AS processing_date, file_name,
        {'valid': is_valid, 'sequence': [arrival, place], 'day': landed_at::DATE} AS origin
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM placed)
)"""

SHOP_ORDERS_CTES = f"""
delivered AS (
    SELECT *, row_number() OVER (ORDER BY landed_at, record_id) AS arrival FROM shop_orders
),{_ORDER_CTES}"""

WEB_ORDERS_CTES = f"""
json_records AS (
    SELECT file_path AS file_name, landed_at, line_no, line,
        row_number() OVER (ORDER BY landed_at, file_path, line_no) AS arrival,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END::JSON AS doc
    FROM (
        SELECT * REPLACE (max(landed_at) OVER (PARTITION BY file_path) AS landed_at)
        FROM order_json_lines
    )
    WHERE {_NOT_BLANK}
),
delivered AS (
    SELECT *, doc ->> 'order_id' AS order_id, doc ->> 'timestamp' AS timestamp,
        struct_pack(
            customer_id := {_json_number("doc -> '$.customer.customer_id'", _WHOLE, "BIGINT")},
            name := doc ->> '$.customer.name',
            email := doc ->> '$.customer.email',
            address := struct_pack(
                city := doc ->> '$.customer.address.city',
                postal_code := doc ->> '$.customer.address.postal_code',
                country := doc ->> '$.customer.address.country'
            )
        ) AS customer,
        CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN [
            struct_pack(
                item_id := json_extract_string(item, 'item_id'),
                product_name := json_extract_string(item, 'product_name'),
                quantity := {_json_number("json_extract(item, 'quantity')", _WHOLE, "INT")},
                price := {_json_number("json_extract(item, 'price')", _ANY_NUMBER, "DOUBLE")}
            ) FOR item IN json_extract(doc, '$.items[*]')
        ] END AS items,
        struct_pack(
            method := doc ->> '$.payment.method',
            transaction_id := doc ->> '$.payment.transaction_id'
        ) AS payment,
        [
            struct_pack(
                key := json_extract_string(entry, 'key'),
                value := json_extract_string(entry, 'value')
            ) FOR entry IN json_extract(doc, '$.metadata[*]')
        ] AS metadata
    FROM json_records
),{_ORDER_CTES}"""

# Requires `lines`. Returns the stored order lines after upserting the latest valid line per key.
MERGED_LINES_CTES = """
winners AS (
    SELECT * EXCLUDE (origin) FROM lines WHERE origin.valid AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY origin.sequence DESC) = 1
),
merged AS (
    SELECT * REPLACE (nullif(country, '') AS country) FROM (
        SELECT * FROM order_facts ANTI JOIN winners USING (order_id, item_id)
        UNION ALL
        SELECT winners.* FROM winners LEFT JOIN order_facts USING (order_id, item_id)
    )
)"""

# Builds the change feed for all versions from the `stored` lines and each version's new row `images`.
CHANGES_CTES = """
steps AS (
    SELECT version, order_id, item_id, later.image AS new, coalesce(earlier, stored.image) AS old
    FROM (
        SELECT *, lag(image) OVER (PARTITION BY order_id, item_id ORDER BY version) AS earlier
        FROM images
    ) later LEFT JOIN stored USING (order_id, item_id)
),
changes AS (
    SELECT version, if(old IS NULL, 'insert', 'update_after') AS change_type, order_id, item_id,
        unnest(new)
    FROM steps
    UNION ALL
    SELECT version, 'update_before', order_id, item_id, unnest(old) FROM steps WHERE old IS NOT NULL
)"""

_TYPE_PATTERNS = {
    "INT": r"-?\d+",
    "BIGINT": r"-?\d+",
    "DOUBLE": r"-?\d+(\.\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "BOOLEAN": "true|false",
}
_MEMBER_TYPES = {
    "id": "BIGINT",
    "age": "INT",
    "created_date": "DATE",
    "balance": "DOUBLE",
}


def strict_cast_sql(expr: str, sql_type: str) -> str:
    """Return SQL that casts ``expr`` to ``sql_type``, yielding null unless its format matches exactly."""
    pattern = _TYPE_PATTERNS[sql_type]
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def build_member_upload_ctes(extension: str = "csv", separator: str = ",") -> str:
    """Build the CTEs that parse uploads: ``headers``, ``records``, non-null ``cells`` and typed ``members``."""
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|){separator}'
    casts = {
        name: strict_cast_sql(f"cell['{name}']", sql_type)
        for name, sql_type in _MEMBER_TYPES.items()
    }
    type_mismatch_sql = " OR ".join(
        f"(name = '{name}' AND {strict_cast_sql('text', sql_type)} IS NULL)"
        for name, sql_type in _MEMBER_TYPES.items()
    )
    return f"""
uploads AS (
    SELECT file_path AS file_name, row_number() OVER (ORDER BY max(landed_at), file_path) AS file_no
    FROM member_csv_lines WHERE ends_with(file_path, '.{extension}') GROUP BY file_path
),
split AS (
    SELECT file_name, file_no, line_no, line,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || '{separator}', '({field_pattern})+') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || '{separator}', '{field_pattern}', 1)
        ] END AS fields
    FROM member_csv_lines JOIN uploads ON file_name = file_path WHERE {_NOT_BLANK}
),
headers AS (SELECT file_name, file_no, fields AS names FROM split WHERE is_header),
records AS (
    SELECT split.*, names, coalesce(len(fields) <> len(names), true) AS is_malformed
    FROM split JOIN headers USING (file_name) WHERE NOT is_header
),
cells AS (
    SELECT *, {type_mismatch_sql} AS is_misfit,
        name NOT IN ('id', 'name', 'age', 'created_date', 'balance') AS is_unknown
    FROM (
        SELECT file_name, file_no, line_no, name, fields[list_position(names, name)] AS text
        FROM (SELECT *, unnest(list_distinct(names)) AS name FROM records WHERE NOT is_malformed)
    )
    WHERE text <> ''
),
members AS (
    SELECT {casts["id"]} AS id, cell['name'] AS name, {casts["age"]} AS age,
        {casts["created_date"]} AS created_date, {casts["balance"]} AS balance,
        file_name, file_no, line_no, line, cell, rescued, is_malformed,
        is_malformed OR coalesce(has_misfit, false) AS is_corrupt
    FROM records LEFT JOIN (
        SELECT file_name, line_no, bool_or(is_misfit) AS has_misfit,
            map_from_entries(list((name, text) ORDER BY name)) AS cell,
            to_json(map_from_entries(
                list((name, text) ORDER BY name) FILTER (is_misfit OR is_unknown)
            ))::VARCHAR AS rescued
        FROM cells GROUP BY file_name, line_no
    ) USING (file_name, line_no)
)"""

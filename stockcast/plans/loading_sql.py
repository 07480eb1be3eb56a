"""DuckDB SQL equivalents of ``plans.loading``, plus the cleaned export queries reused by other SQL modules."""

from stockcast.plans.classification_sql import ABC_XYZ
from stockcast.schemas import DATABASE_TABLES, INVENTORY, SALES, WEEKLY_PREDICTION_DATA


def _trim_sql(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def _strip_non_numeric_sql(column: str) -> str:
    return f"nullif(regexp_replace({column}, '[^0-9.]', '', 'g'), '')"


def _parse_number_sql(text: str, sql_type: str = "DOUBLE") -> str:
    is_valid = rf"regexp_full_match({text}, '-?(\d+\.?\d*|\.\d+)') AND abs(TRY_CAST({text} AS DOUBLE)) < 1e12"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS {sql_type}) END"


def _parse_integer_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?\d{{1,9}}') THEN TRY_CAST({text} AS INTEGER) END"


def _parse_short_date_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d?-\w\w\w-\d\d') THEN try_strptime({text}, '%d-%b-%y')::DATE END"


def _parse_iso_date_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


# Maps each non-string column to its (cleaned text, parsed value) SQL expressions.
ParsingRules = dict[str, tuple[str, str]]

SALES_RULES: ParsingRules = {
    "order_date": (
        _trim_sql("order_date"),
        _parse_short_date_sql(_trim_sql("order_date")),
    ),
    "order_quantity": (
        _trim_sql("order_quantity"),
        _parse_number_sql(_trim_sql("order_quantity")),
    ),
    "unit_sale_price": (
        _trim_sql("unit_sale_price"),
        _parse_number_sql(_trim_sql("unit_sale_price")),
    ),
    "revenue": (
        _trim_sql("revenue"),
        _parse_number_sql(_trim_sql("revenue"), "DECIMAL(18, 2)"),
    ),
}
ARCHIVE_RULES: ParsingRules = {
    **SALES_RULES,
    "order_date": (
        _trim_sql("order_date"),
        f"coalesce({_parse_short_date_sql(_trim_sql('order_date'))}, {_parse_iso_date_sql(_trim_sql('order_date'))})",
    ),
}
_AMOUNT_COLUMNS = ("cost_per_sku", "total_value", "unit_price")
STOCK_RULES: ParsingRules = {
    **{
        column: (
            _strip_non_numeric_sql(column),
            _parse_number_sql(_strip_non_numeric_sql(column)),
        )
        for column in _AMOUNT_COLUMNS
    },
    **{
        column: (_trim_sql(column), _parse_number_sql(_trim_sql(column)))
        for column in (
            "current_inventory_quantity",
            "average_lead_time",
            "maximum_lead_time",
        )
    },
}
PLANNING_RULES: ParsingRules = {
    **{
        column: (_trim_sql(column), _parse_integer_sql(_trim_sql(column)))
        for column in WEEKLY_PREDICTION_DATA.names[2:5]
    },
    **{
        column: (_trim_sql(column), _parse_number_sql(_trim_sql(column)))
        for column in WEEKLY_PREDICTION_DATA.names[5:]
    },
}


def typed_columns_sql(columns: list[str], rules: ParsingRules) -> str:
    """Build a SELECT list that applies the parsing rules and converts empty strings to NULL."""
    empty_string = "''"
    return ", ".join(
        f"{rules[name][1] if name in rules else f'nullif({name}, {empty_string})'} AS {name}"
        for name in columns
    )


def valid_row_predicate_sql(rules: ParsingRules) -> str:
    """Build a predicate that matches raw rows with no parse failures."""
    return " AND ".join(
        f"({text} IS NULL OR {parsed} IS NOT NULL)" for text, parsed in rules.values()
    )


DROP_BLANK_ROWS = (
    f"SELECT * FROM inventory_export WHERE concat({', '.join(INVENTORY.names)}) <> ''"
)

CLEAN_SALES = f"""
SELECT row_id, file_name, exported_at, {typed_columns_sql(SALES.names, SALES_RULES)}
FROM (SELECT * FROM order_export WHERE {valid_row_predicate_sql(SALES_RULES)})
"""

CLEAN_STOCK = f"""
WITH typed AS (
    SELECT row_id, file_name, exported_at, {typed_columns_sql(INVENTORY.names, STOCK_RULES)}
    FROM (SELECT * FROM ({DROP_BLANK_ROWS}) WHERE {valid_row_predicate_sql(STOCK_RULES)})
), rescaled AS (
    SELECT * REPLACE (
        round_even(current_inventory_quantity / if(current_inventory_quantity >= 100, 10, 1), 0)
            AS current_inventory_quantity
    ) FROM typed
)
SELECT * REPLACE (round_even(coalesce(current_inventory_quantity * cost_per_sku, 0), 0) AS total_value) FROM rescaled
"""

CLEAN_PLANS = f"""
SELECT row_id, file_name, {typed_columns_sql(WEEKLY_PREDICTION_DATA.names, PLANNING_RULES)}
FROM (SELECT * FROM prediction_export QUALIFY bool_and({valid_row_predicate_sql(PLANNING_RULES)}) OVER (PARTITION BY file_name))
"""

PARSE_AMOUNTS = f"SELECT row_id, {typed_columns_sql(list(_AMOUNT_COLUMNS), STOCK_RULES)} FROM inventory_export"

_RAW_DATES = "SELECT row_id, order_date AS raw_value FROM order_export"

PARSE_SHORT_DATE = f"SELECT *, {_parse_short_date_sql(_trim_sql('raw_value'))} AS order_date FROM ({_RAW_DATES})"

RESCALE_STOCK = f"SELECT row_id, sku_id, warehouse_id, current_inventory_quantity FROM ({CLEAN_STOCK})"

STOCK_VALUE = f"SELECT row_id, current_inventory_quantity, cost_per_sku, total_value FROM ({CLEAN_STOCK})"

CSV_SINK = BULK_LOAD = (
    f"SELECT * EXCLUDE (row_id, file_name, exported_at) FROM ({CLEAN_STOCK})"
)

DATABASE_ROUND_TRIP = "SELECT * FROM order_lines"

EXPORT_REJECTS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, row_id, '{column}' AS column_name, file_name, {column} AS raw_value,
        '{"bad_date" if column == "order_date" else "bad_number"}' AS reason
    FROM {source} WHERE {text} IS NOT NULL AND {parsed} IS NULL
    """
    for source, rules in {
        "order_export": SALES_RULES,
        "inventory_export": STOCK_RULES,
        "prediction_export": PLANNING_RULES,
    }.items()
    for column, (text, parsed) in rules.items()
)


def _upsert_sql(
    target_table: str, source_sql: str, first_key: str, second_key: str
) -> str:
    merge_keys = f"{first_key}, {second_key}"
    return f"""
    WITH winners AS (
        SELECT * EXCLUDE (row_id, file_name, exported_at) FROM ({source_sql})
        WHERE {first_key} IS NOT NULL AND {second_key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {merge_keys} ORDER BY exported_at DESC, row_id DESC) = 1
    )
    SELECT *, 'kept' AS action FROM {target_table} ANTI JOIN winners USING ({merge_keys})
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN {target_table} USING ({merge_keys})
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN {target_table} USING ({merge_keys})
    """


SALES_UPSERT = _upsert_sql("order_lines", CLEAN_SALES, "order_number", "sku_id")

INVENTORY_UPSERT = _upsert_sql("inventory", CLEAN_STOCK, "sku_id", "warehouse_id")


def _abc_xyz_sql(sales_sql: str, inventory_sql: str) -> str:
    return f"""
    WITH new_sales AS ({sales_sql}), new_stock AS ({inventory_sql})
    SELECT * FROM (WITH order_lines AS (FROM new_sales), inventory AS (FROM new_stock) {ABC_XYZ})
    """


ABC_XYZ_REFRESH = f"""
SELECT sku_id, was.abc_category AS old_abc, was.xyz_category AS old_xyz,
    now.abc_category AS new_abc, now.xyz_category AS new_xyz,
    CASE WHEN old_abc IS NULL THEN 'inserted' WHEN new_abc IS NULL THEN 'deleted'
        WHEN old_abc = new_abc AND old_xyz = new_xyz THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT DISTINCT * FROM ({ABC_XYZ})) was
FULL JOIN (SELECT DISTINCT * FROM ({_abc_xyz_sql(SALES_UPSERT, INVENTORY_UPSERT)})) now USING (sku_id)
"""

STOCK_COUNTS = f"""
SELECT * FROM ({CLEAN_STOCK}) WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY sku_id, warehouse_id, exported_at)
"""

INVENTORY_HISTORY = f"""
WITH changes AS (
    SELECT * FROM ({STOCK_COUNTS})
    WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY exported_at)
    QUALIFY row_number() OVER pair = 1 OR cost_per_sku IS DISTINCT FROM lag(cost_per_sku) OVER pair
        OR current_inventory_quantity IS DISTINCT FROM lag(current_inventory_quantity) OVER pair
)
SELECT sku_id, warehouse_id, (row_number() OVER later)::INTEGER AS version, current_inventory_quantity, cost_per_sku,
    exported_at AS valid_from, lead(exported_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY sku_id, warehouse_id ORDER BY exported_at)
"""

WEEKLY_DEMAND_REFRESH = f"""
SELECT sku_id, warehouse_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    week(order_date)::INTEGER AS week, coalesce(sum(order_quantity), 0) AS order_quantity, count(*) AS line_count,
    CASE count(row_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'new' ELSE 'changed' END AS change
FROM (FROM order_lines UNION ALL BY NAME FROM ({CLEAN_SALES}))
WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""


def _profile_tables_sql(**table_queries: str) -> str:
    table_ctes = ", ".join(
        f"built_{table} AS MATERIALIZED ("
        + table_queries.get(
            table,
            f"SELECT {', '.join(f'NULL AS {name}' for name in schema.names)} WHERE false",
        )
        + ")"
        for table, schema in DATABASE_TABLES.items()
    )
    column_profiles = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
            '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
            count(*) - count({field.name}) AS null_count FROM built_{table}"""
        for table, schema in DATABASE_TABLES.items()
        for position, field in enumerate(schema, start=1)
    )
    return f"WITH {table_ctes} {column_profiles}"


_ALL_SALES = f"FROM order_lines UNION ALL BY NAME FROM ({CLEAN_SALES})"

CREATE_TABLES = _profile_tables_sql(
    sales="FROM order_lines", inventory="FROM inventory"
)

DATABASE_BUILD = _profile_tables_sql(
    sales=_ALL_SALES,
    inventory=INVENTORY_UPSERT,
    weekly_prediction_data=CLEAN_PLANS,
    abc_xyz_table=_abc_xyz_sql(_ALL_SALES, INVENTORY_UPSERT),
)

# Parse CSV objects into records, assuming well-formed input. Record 0 is the header.
BUCKET_RECORDS = r"""
WITH split AS (
    SELECT object_key, regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM bucket_objects WHERE object_key LIKE '%.csv'
), numbered AS (
    SELECT object_key, unnest(range(len(records))) AS record_number, unnest(records) AS record FROM split
)
SELECT object_key, record_number, [
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)
] AS fields
FROM numbered
"""

BUCKET_HEADER_AUDIT = rf"""
WITH raw AS (
    SELECT object_key, unnest(range(1, len(fields) + 1))::INTEGER AS position, unnest(fields) AS raw_name
    FROM ({BUCKET_RECORDS}) WHERE record_number = 0
), cleaned AS (
    SELECT *, raw_name = '' OR starts_with(raw_name, 'Unnamed') AS unnamed,
        trim(regexp_replace(regexp_replace(replace(trim(lower(raw_name)), ' ', '_'), '\(.*?\)', '', 'g'), '_$', ''))
            AS clean_name
    FROM raw
)
SELECT object_key, position, raw_name, clean_name,
    CASE WHEN unnamed THEN 'unnamed'
        WHEN count(*) OVER (PARTITION BY object_key, clean_name, unnamed) > 1 THEN 'collision'
        WHEN clean_name IN {(*SALES.names, *INVENTORY.names)} THEN 'known' ELSE 'unknown' END AS status
FROM cleaned
"""


def bucket_columns_sql(columns: list[str]) -> str:
    """Select ``columns`` from CSV objects that don't duplicate them, skipping rows with the wrong field count."""
    positions = ", ".join(
        f"max(position) FILTER (clean_name = '{name}') AS at_{name}" for name in columns
    )
    empty_string = "''"
    return f"""
    SELECT object_key, record_number, {", ".join(f"nullif(fields[at_{name}], {empty_string}) AS {name}" for name in columns)}
    FROM ({BUCKET_RECORDS}) JOIN (
        SELECT object_key, count(*) AS width, {positions} FROM ({BUCKET_HEADER_AUDIT}) GROUP BY object_key
        HAVING NOT bool_or(status = 'collision' AND clean_name IN {tuple(columns)})
    ) USING (object_key)
    WHERE record_number > 0 AND len(fields) = width
    """


BUCKET_INGEST_ONE = f"""
SELECT * EXCLUDE (object_key) FROM ({bucket_columns_sql(INVENTORY.names)})
WHERE object_key = 'stock/master_count.csv' AND concat({", ".join(INVENTORY.names)}) <> ''
"""

BUCKET_INGEST_ALL = """
SELECT object_key, row_number() OVER (ORDER BY object_key) AS file_number, base_name, strlen(body) AS size_bytes,
    sha256(body) AS sha256, base_name <> '' AND object_key = max(object_key) OVER (PARTITION BY base_name) AS landed
FROM (SELECT *, string_split(object_key, '/')[-1] AS base_name FROM bucket_objects)
"""

DATABASE_LOAD_AND_CLASSIFY = f"""
SELECT sku_id, count(sold) AS sales_rows, count(held) AS inventory_rows, count(abc_category) AS class_rows,
    coalesce(sum(order_quantity), 0) AS order_quantity, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(total_value), 0) AS total_value, max(abc_category) AS abc_category, max(xyz_category) AS xyz_category
FROM (
    SELECT sku_id, true AS sold, order_quantity, revenue FROM ({CLEAN_SALES})
    UNION ALL BY NAME SELECT sku_id, true AS held, total_value FROM ({CLEAN_STOCK})
    UNION ALL BY NAME SELECT DISTINCT * FROM ({_abc_xyz_sql(CLEAN_SALES, CLEAN_STOCK)})
)
GROUP BY sku_id
"""

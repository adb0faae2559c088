"""DuckDB reference SQL for the ``staging`` queries."""

from loadbay.schemas import (
    CUSTOMER_FEED,
    CUSTOMER_FEED_LENGTHS,
    SALES_FEED,
    SALES_FEED_LENGTHS,
)

_SALES_FIELDS = """
SELECT archivo, linea, texto, string_split(replace(texto, chr(13), ''), ',') AS f
FROM lineas_csv WHERE fuente = 'ventas' AND linea <> 1
"""

# Each recursive step consumes a line's next field; an unparseable line yields an empty field list.
_CUSTOMER_FIELDS = """
WITH RECURSIVE cut(archivo, linea, texto, rest, f) AS (
    SELECT archivo, linea, texto, replace(texto, chr(13), '') || ';', []::VARCHAR[]
    FROM lineas_csv WHERE fuente = 'clientes' AND linea <> 1
    UNION ALL
    SELECT archivo, linea, texto, if(head = '', '', rest[length(head) + 1:]),
        CASE WHEN head = '' THEN []
             WHEN head[1] = '"' THEN list_append(f, replace(head[2:-3], '""', '"'))
             ELSE list_append(f, left(head, length(head) - 1)) END
    FROM (SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^";][^;]*|);') AS head
          FROM cut WHERE rest <> '')
)
SELECT archivo, linea, texto, f FROM cut WHERE rest = ''
"""


def _parsed_lines_sql(
    fields_sql: str, columns: dict[str, str], max_lengths: dict[str, int]
) -> str:
    """Build SQL that returns each line's typed fields and its rejection reason, if any."""
    fields = {name: f"f[{index}]" for index, name in enumerate(columns, start=1)}
    invalid_date = " OR ".join(
        f"NOT regexp_full_match({fields[name]}, '\\d{{4}}-\\d\\d-\\d\\d')"
        f" OR coalesce(try_cast({fields[name]} AS DATE) < DATE '0001-01-01', true)"
        for name, dtype in columns.items()
        if dtype == "date"
    )
    invalid_integer = " OR ".join(
        f"({fields[name]} <> '' AND (NOT regexp_full_match({fields[name]}, '[+-]?\\d+')"
        f" OR try_cast({fields[name]} AS {dtype}) IS NULL))"
        for name, dtype in columns.items()
        if dtype.endswith("int")
    )
    too_long = " OR ".join(
        f"length({fields[name]}) > {limit}" for name, limit in max_lengths.items()
    )
    casts = ", ".join(
        f"try_cast({fields[n]} AS {dtype}) AS {n}" for n, dtype in columns.items()
    )
    return f"""
    SELECT archivo, linea, texto, {casts},
        CASE WHEN len(f) <> {len(columns)} THEN 'fields' WHEN {invalid_date} THEN 'date'
             WHEN {invalid_integer} THEN 'integer' WHEN {too_long} THEN 'length' END AS reason
    FROM ({fields_sql})
    """


SALES_LINES = _parsed_lines_sql(_SALES_FIELDS, SALES_FEED, SALES_FEED_LENGTHS)
CUSTOMER_LINES = _parsed_lines_sql(
    _CUSTOMER_FIELDS, CUSTOMER_FEED, CUSTOMER_FEED_LENGTHS
)

STAGE_SALES_CSV = f"""
SELECT * EXCLUDE (archivo, linea, texto, reason) FROM ({SALES_LINES}) WHERE reason IS NULL
"""

STAGE_CUSTOMERS_CSV = f"""
SELECT * EXCLUDE (archivo, linea, texto, reason) FROM ({CUSTOMER_LINES}) WHERE reason IS NULL
"""

CSV_REJECTS = f"""
SELECT archivo, linea, reason, texto FROM ({SALES_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT archivo, linea, reason, texto FROM ({CUSTOMER_LINES}) WHERE reason IS NOT NULL
"""

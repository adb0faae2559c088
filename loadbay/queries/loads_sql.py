"""DuckDB SQL equivalents of the queries in ``loads``."""

from loadbay.queries.customers_sql import REGISTER_NEW_LOCALITIES, merged_customers_sql
from loadbay.queries.quality_sql import FAILED_SCREENS
from loadbay.queries.staging_sql import CUSTOMER_LINES, STAGE_SALES_CSV
from loadbay.schemas import SALES_FEED

SALE_COLUMNS = """idventa, fecha, fecha_entrega, idcanal, idcliente, idsucursal,
    employee AS idempleado, idproducto, price AS precio, quantity AS cantidad"""


def repaired_sales_sql(feed: str) -> str:
    """Build SQL that adds the cleaned ``price``, ``quantity`` and ``employee`` to a feed table."""
    return f"""
    SELECT *, try_cast(idsucursal::HUGEINT * 1000000 + idempleado AS BIGINT) AS employee,
        if(read_price = 0,
           coalesce((SELECT min(precio) FROM producto p WHERE p.idproducto = f.idproducto), 0),
           read_price)::DECIMAL(15,3) AS price
    FROM (
        SELECT *, coalesce(trim(precio, ' '), '') AS price_text,
            coalesce(trim(replace(cantidad, chr(13), ''), ' '), '') AS quantity_text,
            CASE WHEN price_text = '' THEN 0
                 WHEN regexp_full_match(price_text, '[+-]?\\d+(\\.\\d+)?')
                 THEN try_cast(price_text AS DECIMAL(15,3)) END AS read_price,
            CASE WHEN quantity_text = '' THEN 1
                 WHEN regexp_full_match(quantity_text, '[+-]?\\d+')
                 THEN try_cast(quantity_text AS INT) END AS quantity
        FROM {feed}
    ) f
    """


def _is_outlier_sql(value_expr: str) -> str:
    n, total, sum_squares = (
        f"{agg} OVER product" for agg in ("count(*)", "sum(X)", "sum(X * X)")
    )
    scaled_deviation = f"({n} * X - {total})"
    condition = f"X < 0 OR {scaled_deviation} * {scaled_deviation} > 9 * ({n} * {sum_squares} - {total} * {total})"
    return f"(idproducto IS NOT NULL AND ({condition}))".replace(
        "X", f"({value_expr})::HUGEINT"
    )


def screened_sales_sql(feed: str) -> str:
    """Build SQL for a feed table's new, well-formed rows, with their outlier checks and flag."""
    return f"""
    SELECT *, if(odd_quantity OR odd_price OR EXISTS (
            SELECT 1 FROM aux_venta a WHERE a.idventa = s.idventa AND motivo IN (2, 3)
        ), 0, 1)::TINYINT AS outlier
    FROM (
        SELECT *, {_is_outlier_sql("quantity")} AS odd_quantity,
            {_is_outlier_sql("price::DECIMAL(38,3) * 1000")} AS odd_price
        FROM ({repaired_sales_sql(feed)}) ANTI JOIN venta USING (idventa)
        WHERE price IS NOT NULL AND quantity IS NOT NULL
        WINDOW product AS (PARTITION BY idproducto)
    ) s
    """


def exception_entries_sql(screened_sales: str) -> str:
    """Build SQL for the exception log entries of a table of ``screened_sales_sql`` rows."""
    return f"""
    SELECT idventa, fecha, fecha_entrega, idcliente, idsucursal, idempleado, idproducto,
        price AS precio, if(motivo = 1, 0, quantity) AS cantidad, motivo
    FROM (SELECT *, unnest([1, 2, 3]) AS motivo FROM {screened_sales})
    WHERE [quantity_text = '', odd_quantity, odd_price][motivo]
    """


def daily_batch_ctes(customer_feed: str, sales_feed: str) -> str:
    """Build a WITH clause with a CTE for each output of a daily load of the two feed tables."""
    return f"""
    WITH master AS MATERIALIZED ({merged_customers_sql("cliente", customer_feed)}),
    screened AS MATERIALIZED ({screened_sales_sql(sales_feed)}),
    logged AS ({exception_entries_sql("screened")}),
    malformed AS (
        SELECT * FROM ({repaired_sales_sql(sales_feed)}) ANTI JOIN venta USING (idventa)
        WHERE price IS NULL OR quantity IS NULL
    ),
    orphaned AS (
        SELECT * FROM screened ANTI JOIN master USING (idcliente) WHERE idcliente IS NOT NULL
    ),
    appended AS (
        SELECT {SALE_COLUMNS}, outlier FROM screened
        WHERE idcliente IS NULL OR idcliente IN (SELECT idcliente FROM master)
    )
    """


_SCREENED_SALES = f"({screened_sales_sql('venta_novedades')})"
_BATCH_CTES = daily_batch_ctes("cliente_novedades", "venta_novedades")

LOAD_SALES = f"SELECT {SALE_COLUMNS}, outlier FROM {_SCREENED_SALES}"

LOG_SALES_EXCEPTIONS = exception_entries_sql(_SCREENED_SALES)

MALFORMED_SALES = f"{_BATCH_CTES} SELECT {', '.join(SALES_FEED)} FROM malformed"


def _outlier_bounds_sql(value_expr: str) -> str:
    """Build SQL for each product's non-outlier range by testing the integers near both bounds."""
    return f"""
    SELECT idproducto, n, greatest(min(x), 0) AS low, max(x) AS high
    FROM (
        SELECT *, unnest([round((total + side * sqrt(reach)) / n)::HUGEINT FOR side IN [-1, 1]])
            + step AS x
        FROM (
            SELECT idproducto, count(*) AS n, sum(v) AS total,
                9 * (n * sum(v * v) - total * total) AS reach, unnest([-2, -1, 0, 1, 2]) AS step
            FROM (SELECT idproducto, ({value_expr})::HUGEINT AS v FROM screened)
            WHERE idproducto IS NOT NULL GROUP BY 1
        )
    )
    WHERE (n * x - total) * (n * x - total) <= reach GROUP BY 1, 2
    """


SALES_OUTLIER_LIMITS = f"""
WITH screened AS {_SCREENED_SALES}
SELECT idproducto, p.n AS n_rows, (p.low::BIGINT * 0.001)::DECIMAL(18,3) AS precio_low,
    (p.high::BIGINT * 0.001)::DECIMAL(18,3) AS precio_high,
    q.low::BIGINT AS cantidad_low, q.high::BIGINT AS cantidad_high
FROM ({_outlier_bounds_sql("price::DECIMAL(38,3) * 1000")}) p
JOIN ({_outlier_bounds_sql("quantity")}) q USING (idproducto)
"""

# Sales that would be appended after the customer load, minus those already appended before it.
RELEASE_ORPHAN_SALES = f"""
{_BATCH_CTES}
FROM appended
EXCEPT ALL
FROM ({LOAD_SALES}) WHERE idcliente IS NULL OR idcliente IN (SELECT idcliente FROM cliente)
"""

REMOVE_DOUBLED_SALES = """
SELECT * EXCLUDE (outlier), min(outlier) AS outlier, count(*) - 1 AS n_extra, 'etl' AS usuario,
    TIMESTAMP '2021-01-02' AS fechamodificacion
FROM venta WHERE idventa IS NOT NULL GROUP BY ALL HAVING n_extra > 0
"""

RESTORE_OUTLIER_FLAGS = """
SELECT * REPLACE (0::TINYINT AS outlier) FROM venta v
WHERE v.outlier <> 0 AND idventa IN (SELECT idventa FROM aux_venta WHERE motivo IN (2, 3))
"""

ALREADY_LOADED_SALES = (
    "SELECT * FROM venta_novedades WHERE idventa IN (SELECT idventa FROM venta)"
)

REVIEW_EXCEPTIONS = """
SELECT *,
    CASE WHEN NOT EXISTS (SELECT 1 FROM venta v WHERE v.idventa = a.idventa) THEN 'not_loaded'
         WHEN EXISTS (SELECT 1 FROM venta v WHERE v.idventa = a.idventa AND outlier <> 0)
         THEN 'unflagged' ELSE 'flagged' END AS status
FROM aux_venta a WHERE motivo IN (2, 3)
"""

DAILY_LOAD = f"""
{_BATCH_CTES},
report(tabla, rows_before, rows_added, rows_updated) AS (
    SELECT 'cliente', (SELECT count(*) FROM cliente), count(*) FILTER (accion = 'inserted'),
        count(*) FILTER (accion = 'updated') FROM master
    UNION ALL SELECT 'venta', (SELECT count(*) FROM venta), count(*), 0 FROM appended
    UNION ALL SELECT 'aux_venta', (SELECT count(*) FROM aux_venta), count(*), 0 FROM logged
    UNION ALL SELECT 'venta_huerfana', 0, count(*), 0 FROM orphaned
    UNION ALL SELECT 'venta_malformada', 0, count(*), 0 FROM malformed
)
SELECT *, rows_before + rows_added AS rows_after FROM report
"""

_EXTENDED_LOCALITY_LOOKUP = (
    f"(FROM aux_localidad UNION ALL BY NAME FROM ({REGISTER_NEW_LOCALITIES}))"
)

# Sales from the nightly run, excluding the audit key because its values are arbitrary.
NIGHTLY_SALES = f"""
WITH master AS ({merged_customers_sql("cliente", "cliente_novedades", _EXTENDED_LOCALITY_LOOKUP)})
SELECT {SALE_COLUMNS}, outlier, idlocalidad, fecha_archivo,
    coalesce(array_to_string(failed, ','), '') AS failed_screens,
    count(*) OVER (PARTITION BY fecha_archivo, failed) AS n_facts
FROM ({screened_sales_sql(f"({FAILED_SCREENS})")}) LEFT JOIN master USING (idcliente)
WHERE idcliente IS NULL OR accion IS NOT NULL
"""

_CUSTOMERS_FROM_FILES = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY archivo, linea) AS linea)
    FROM ({CUSTOMER_LINES}) WHERE reason IS NULL
)"""
FILE_BATCH_CTES = daily_batch_ctes(_CUSTOMERS_FROM_FILES, f"({STAGE_SALES_CSV})")

DAILY_LOAD_FROM_FILES = f"""
{FILE_BATCH_CTES}
SELECT appended.*, rango_etario, idlocalidad FROM appended LEFT JOIN master USING (idcliente)
"""

DAILY_LOAD_RESTART = f"""
{_BATCH_CTES},
sold AS (
    SELECT fecha, count(*) AS n, count(*) FILTER (outlier = 0) AS flagged, sum(cantidad) AS units,
        sum(precio::DECIMAL(38,3) * cantidad) AS revenue
    FROM (SELECT * FROM venta UNION ALL SELECT * FROM appended) GROUP BY fecha
),
noted AS (
    SELECT fecha, count(*) AS entries
    FROM (SELECT fecha FROM aux_venta UNION ALL SELECT fecha FROM logged) GROUP BY fecha
)
SELECT fecha, coalesce(n, 0) AS n_sales, coalesce(flagged, 0) AS n_outliers,
    coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0) AS revenue,
    coalesce(entries, 0) AS n_exceptions
FROM sold FULL JOIN noted USING (fecha)
"""

ASSIGN_SEQUENCE_IDS = """
SELECT idventa, row_number() OVER (ORDER BY fecha_archivo NULLS FIRST, idventa) AS sale_key,
    fecha_archivo
FROM (
    SELECT DISTINCT idventa, NULL::DATE AS fecha_archivo FROM venta
    UNION ALL
    SELECT idventa, min(fecha_archivo) FROM venta_novedades ANTI JOIN venta USING (idventa)
    GROUP BY idventa
)
WHERE idventa IS NOT NULL
"""

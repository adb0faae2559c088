"""DuckDB reference SQL for the ``reports`` queries, excluding samples and previews."""

from loadbay.queries.facts_sql import FACT_COLUMNS

COUNT_SALES_BY_DATE = "SELECT fecha, count(*) AS n_sales FROM venta GROUP BY ALL"

SALES_OF_YEAR = f"SELECT {FACT_COLUMNS} FROM venta WHERE year(fecha) = 2019"

LOOKUP_SALE = "SELECT * FROM venta WHERE idventa = 25"

TOP_CUSTOMER_IDS = """
SELECT (row_number() OVER (ORDER BY id DESC NULLS LAST, linea DESC))::INT AS place,
    linea, id, nombre_y_apellido, provincia, localidad, fecha_alta
FROM cliente_novedades QUALIFY place <= 10
"""

SORT_FEED_BY_DATE = """
SELECT row_number() OVER (ORDER BY fecha DESC, idventa DESC NULLS LAST, fecha_archivo DESC)
    AS row_no, fecha, idventa, fecha_archivo
FROM venta_novedades
"""

COMBINATION_COVERAGE = """
WITH staff AS (SELECT DISTINCT * FROM empleado WHERE idsucursal IS NOT NULL),
branches AS (
    SELECT idsucursal, count(*) * (SELECT count(*) FROM cliente) AS n_possible FROM staff GROUP BY 1
),
report AS (
    SELECT *, unnest((SELECT list(DISTINCT idproducto) FROM producto)) AS idproducto FROM branches
),
sold AS (
    SELECT idsucursal, idproducto, count(DISTINCT (idcliente, idempleado)) AS n
    FROM venta JOIN staff USING (idsucursal) JOIN cliente USING (idcliente)
    WHERE idempleado = idsucursal::HUGEINT * 1000000 + codigoempleado
    GROUP BY 1, 2
)
SELECT idsucursal, idproducto, n_possible, coalesce(n, 0) AS n_sold
FROM report LEFT JOIN sold USING (idsucursal, idproducto)
"""

"""DuckDB reference SQL for the ``trails`` queries."""

from loadbay.queries.customers_sql import CLEAN_CUSTOMERS

RUNNING_ROW_COUNT = """
SELECT row_number() OVER (ORDER BY secuencia) AS id_registro,
    (SELECT count(*) FROM venta) + row_number() OVER (ORDER BY secuencia) AS cantidadregistros,
    secuencia, usuario, fecha_hora
FROM (SELECT DISTINCT * FROM bitacora WHERE tabla = 'fact_venta' AND operacion = 'I')
"""

ROLLUP_COUNT_LOG = f"""
SELECT fecha_hora::DATE AS dia, count(*) AS n_inserts, count(DISTINCT usuario) AS n_users,
    min(cantidadregistros) AS first_count, max(cantidadregistros) AS last_count
FROM ({RUNNING_ROW_COUNT}) GROUP BY 1
"""

SNAPSHOT_TABLE_COUNTS = """
SELECT place::BIGINT AS id_registro, tabla, TIMESTAMP '2021-01-02' AS fecha_hora, cantidadregistros
FROM (
    SELECT 1, 'venta', count(*) FROM venta
    UNION ALL SELECT 2, 'gasto', count(*) FROM orders
    UNION ALL SELECT 3, 'compra', count(*) FROM lineitem
) sizes(place, tabla, cantidadregistros)
"""

_RECORDS_AND_OLD_ROWS = """
WITH records AS (
    SELECT *, lag(secuencia) OVER (PARTITION BY idventa ORDER BY secuencia) AS previous
    FROM (SELECT DISTINCT * FROM bitacora WHERE tabla = 'fact_venta' AND idventa IS NOT NULL)
),
old_rows AS (
    SELECT r.secuencia, o.fecha, o.idcliente, o.idproducto, o.precio, o.cantidad
    FROM records r JOIN records o ON o.secuencia = r.previous WHERE o.operacion <> 'D'
    UNION ALL
    SELECT r.secuencia, o.fecha, o.idcliente, o.idproducto, o.precio, o.cantidad
    FROM records r JOIN venta o USING (idventa) WHERE r.previous IS NULL
)
"""

AUDIT_BEFORE_IMAGES = f"""
{_RECORDS_AND_OLD_ROWS}
SELECT secuencia, operacion, idventa, o.fecha, o.idcliente, o.idproducto, o.precio, o.cantidad,
    usuario, fecha_hora AS fechamodificacion
FROM records r JOIN old_rows o USING (secuencia) WHERE operacion IN ('U', 'D')
"""

AUDIT_OLD_NEW = f"""
{_RECORDS_AND_OLD_ROWS}
SELECT secuencia, idventa, o.idcliente, o.idproducto,
    r.idcliente AS idcliente1, r.idproducto AS idproducto1,
    o.idcliente IS DISTINCT FROM r.idcliente OR o.idproducto IS DISTINCT FROM r.idproducto
        AS reassigned,
    usuario, fecha_hora
FROM records r JOIN old_rows o USING (secuencia) WHERE operacion = 'U'
"""

AUDIT_INSERTED_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY idcliente) AS idauditoria, idcliente, nombre_y_apellido,
    fecha_alta, 'etl' AS usuario, TIMESTAMP '2021-01-02' AS fechamodificacion
FROM ({CLEAN_CUSTOMERS}) ANTI JOIN cliente USING (idcliente)
"""

AUDIT_MESSAGE = """
SELECT row_number() OVER (ORDER BY linea) AS idauditoria, linea,
    'Nueva insersión: ' || id || f.nombre_y_apellido AS descripcion,
    TIMESTAMP '2021-01-02' AS fecha_y_hora, 'etl' AS usuario
FROM cliente_novedades f ANTI JOIN cliente ON id = idcliente
WHERE length(descripcion) <= 50
"""

"""DuckDB reference SQL for the ``streams`` queries whose batches are independent."""

from loadbay.queries.loads_sql import FILE_BATCH_CTES
from loadbay.queries.staging_sql import STAGE_SALES_CSV

STREAM_DAILY_LOAD = f"""
{FILE_BATCH_CTES}
SELECT DATE '2021-01-02' AS fecha_archivo,
    (SELECT count(*) FROM master WHERE accion = 'inserted') AS customers_inserted,
    (SELECT count(*) FROM master WHERE accion = 'updated') AS customers_updated,
    (SELECT count(*) FROM ({STAGE_SALES_CSV}) SEMI JOIN venta USING (idventa)) AS sales_skipped,
    (SELECT count(*) FROM malformed) AS sales_malformed,
    (SELECT count(*) FROM orphaned) AS sales_orphaned,
    (SELECT count(*) FROM appended) AS sales_appended,
    (SELECT count(*) FROM logged) AS exceptions_logged
"""

STREAM_SALES_AWAIT_CUSTOMERS = """
SELECT idventa, idcliente, fecha_archivo,
    CASE WHEN arrived IS NOT NULL THEN greatest(arrived, fecha_archivo) END AS released_on,
    (released_on - fecha_archivo)::INT AS days_held
FROM venta_novedades ANTI JOIN cliente USING (idcliente)
LEFT JOIN (SELECT id, min(fecha_archivo) AS arrived FROM cliente_novedades GROUP BY id)
    ON id = idcliente
WHERE idcliente IS NOT NULL
"""

STREAM_APPLY_CHANGE_LOG = """
WITH winners AS (
    SELECT * FROM bitacora WHERE tabla = 'cliente' AND idcliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idcliente ORDER BY secuencia DESC) = 1
)
SELECT idcliente, domicilio, telefono, idlocalidad, marca_baja, secuencia AS last_secuencia
FROM winners WHERE operacion <> 'D'
UNION ALL
SELECT idcliente, domicilio, telefono, idlocalidad, marca_baja, NULL
FROM cliente ANTI JOIN winners USING (idcliente)
"""

STREAM_DAILY_COUNTS = """
SELECT fecha, count(*) AS n_rows, count(DISTINCT idventa) AS n_sales,
    max(fecha_archivo) AS last_delivery
FROM venta_novedades GROUP BY fecha
"""

STREAM_AUDIT_ACTIVITY = """
WITH paused AS (
    SELECT *, fecha_hora - lag(fecha_hora) OVER (PARTITION BY usuario ORDER BY fecha_hora)
        > INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM bitacora WHERE usuario IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY usuario ORDER BY fecha_hora) AS sitting
    FROM paused
)
SELECT usuario, min(fecha_hora) AS started, max(fecha_hora) AS ended,
    count(*) FILTER (operacion = 'I') AS n_inserts, count(*) FILTER (operacion = 'U') AS n_updates,
    count(*) FILTER (operacion = 'D') AS n_deletes
FROM numbered GROUP BY usuario, sitting
"""

"""DuckDB SQL for the expected results of ``changes``."""

from loadbay.queries.loads_sql import SALE_COLUMNS, repaired_sales_sql

FACT_COLUMNS = "idventa, fecha, fecha_entrega, idcanal, idcliente, idempleado, idproducto, precio, cantidad"
AUDIT_STAMP_COLUMNS = "'etl' AS usuario, TIMESTAMP '2021-01-02' AS fechamodificacion"

# Feed rows with a null price or quantity where the source did not provide one.
_SNAPSHOT_SALES = f"""
SELECT idventa, fecha, fecha_entrega, idcanal, idcliente, idsucursal, employee AS idempleado,
    idproducto, nullif(read_price, 0) AS precio, if(quantity_text = '', NULL, quantity) AS cantidad,
    fecha_archivo, price IS NOT NULL AND quantity IS NOT NULL AS readable
FROM ({repaired_sales_sql("venta_novedades")}) WHERE idventa IS NOT NULL
"""

LATEST_LOG_RECORDS = """
SELECT * FROM bitacora
WHERE tabla = 'fact_venta' AND idventa IS NOT NULL AND fecha_hora < TIMESTAMP '2020-12-01'
QUALIFY row_number() OVER (PARTITION BY idventa ORDER BY secuencia DESC) = 1
"""


def corrected_facts_sql(fact_table: str) -> str:
    """Build SQL pairing each fact row (``was``) with its snapshot-corrected version (``becomes``)."""
    return f"""
    SELECT was, CASE
        WHEN was.idventa NOT IN (SELECT idventa FROM ({_SNAPSHOT_SALES})) AND was.idventa IS NOT NULL
        THEN NULL
        WHEN sent IS NULL THEN was
        ELSE struct_update(sent, precio := coalesce(sent.precio, was.precio),
            cantidad := coalesce(sent.cantidad, was.cantidad)) END AS becomes
    FROM (SELECT struct_pack({FACT_COLUMNS}) AS was FROM {fact_table})
    LEFT JOIN (
        SELECT struct_pack({FACT_COLUMNS}) AS sent FROM ({_SNAPSHOT_SALES}) WHERE readable
        QUALIFY row_number() OVER (PARTITION BY idventa ORDER BY fecha_archivo DESC, fecha DESC,
            fecha_entrega DESC, idcanal DESC, idcliente DESC, idempleado DESC, idproducto DESC,
            precio DESC, cantidad DESC) = 1
    ) ON was.idventa = sent.idventa
    """


EXTRACT_AFTER_WATERMARK = """
SELECT * FROM venta_novedades WHERE coalesce(fecha > (SELECT max(fecha) FROM venta), true)
"""

EXTRACT_DATE_RANGE = """
SELECT * FROM venta_novedades
WHERE coalesce(fecha >= (SELECT max(fecha) FROM venta), true) AND fecha <= DATE '2020-12-31'
"""

WATERMARK_MISSED_SALES = """
SELECT idventa, min(fecha) AS fecha, min(fecha_archivo) AS fecha_archivo,
    ((SELECT max(v.fecha) FROM venta v) - min(fecha))::INT AS days_behind, count(*) AS n_copies
FROM venta_novedades f ANTI JOIN venta USING (idventa)
WHERE idventa IS NOT NULL AND f.fecha <= (SELECT max(v.fecha) FROM venta v)
GROUP BY idventa
"""

EXTRACTION_LOOKBACK = """
WITH behind AS (
    SELECT idventa, ((SELECT max(v.fecha) FROM venta v) - f.fecha + 1)::INT AS days
    FROM venta_novedades f WHERE f.fecha <= (SELECT max(v.fecha) FROM venta v)
),
per_day AS (SELECT days, count(*) AS n FROM behind GROUP BY days),
missed AS (SELECT DISTINCT * FROM behind ANTI JOIN venta USING (idventa))
SELECT days, caught AS sales_caught,
    (SELECT count(DISTINCT idventa) FROM missed) - caught AS sales_still_missed,
    (SELECT sum(n) FROM per_day WHERE days <= d.days)::BIGINT AS rows_read_again
FROM (
    SELECT days, (SELECT count(DISTINCT idventa) FROM missed WHERE days <= p.days) AS caught
    FROM per_day p
) d
"""

SNAPSHOT_DIFF_SALES = f"""
WITH loaded AS (SELECT * EXCLUDE (outlier) FROM venta WHERE idventa IS NOT NULL),
fed AS (SELECT {SALE_COLUMNS} FROM ({repaired_sales_sql("venta_novedades")}) WHERE idventa IS NOT NULL),
gone AS (SELECT idventa, count(*) AS n FROM (FROM loaded EXCEPT FROM fed) GROUP BY 1),
come AS (SELECT idventa, count(*) AS n FROM (FROM fed EXCEPT FROM loaded) GROUP BY 1)
SELECT idventa,
    CASE WHEN idventa NOT IN (SELECT idventa FROM loaded) THEN 'inserted'
         WHEN idventa NOT IN (SELECT idventa FROM fed) THEN 'deleted'
         ELSE 'updated' END AS change_type,
    coalesce(gone.n, 0) AS versions_gone, coalesce(come.n, 0) AS versions_new
FROM gone FULL JOIN come USING (idventa)
"""

DAYS_TO_RELOAD = f"""
WITH stated AS ({_SNAPSHOT_SALES}),
missing AS (
    SELECT fecha, count(DISTINCT idventa) AS n FROM stated ANTI JOIN venta USING (idventa)
    WHERE readable GROUP BY fecha
),
stale AS (
    SELECT fecha, count(*) AS n FROM venta v
    WHERE idventa IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stated s
        WHERE s.idventa = v.idventa AND s.fecha = v.fecha AND s.fecha_entrega = v.fecha_entrega
            AND [s.idcanal, s.idcliente, s.idsucursal, s.idempleado, s.idproducto]
                = [v.idcanal, v.idcliente, v.idsucursal, v.idempleado, v.idproducto]
            AND coalesce(s.precio = v.precio, true) AND coalesce(s.cantidad = v.cantidad, true))
    GROUP BY fecha
)
SELECT fecha, coalesce(missing.n, 0) AS sales_missing, coalesce(stale.n, 0) AS rows_stale,
    if(stale.n > 0, 'reload', 'append') AS action
FROM missing FULL JOIN stale USING (fecha)
"""

APPLY_SALES_CORRECTIONS = f"""
SELECT was.idventa, was.fecha, was.idcliente, was.idproducto, was.precio, was.cantidad,
    if(becomes IS NULL, 'D', 'U') AS operacion, {AUDIT_STAMP_COLUMNS}
FROM ({corrected_facts_sql("venta")}) WHERE becomes IS DISTINCT FROM was
"""

RECONCILE_COUNTS_BY_DAY = """
WITH fed AS (SELECT fecha, idventa FROM venta_novedades),
loaded AS (SELECT fecha, idventa FROM venta),
only_fed AS (FROM fed EXCEPT FROM loaded),
only_loaded AS (FROM loaded EXCEPT FROM fed)
SELECT *,
    feed_rows = warehouse_rows AND ids_only_in_feed = 0 AND ids_only_in_warehouse = 0 AS agrees
FROM (
    SELECT fecha,
        (SELECT count(*) FROM fed WHERE fecha = d.fecha) AS feed_rows,
        (SELECT count(*) FROM loaded WHERE fecha = d.fecha) AS warehouse_rows,
        (SELECT count(idventa) FROM only_fed WHERE fecha = d.fecha) AS ids_only_in_feed,
        (SELECT count(idventa) FROM only_loaded WHERE fecha = d.fecha) AS ids_only_in_warehouse
    FROM (SELECT fecha FROM fed UNION SELECT fecha FROM loaded) d
)
"""

APPLY_CHANGE_LOG = f"""
WITH winners AS ({LATEST_LOG_RECORDS})
SELECT {FACT_COLUMNS} FROM venta ANTI JOIN winners USING (idventa)
UNION ALL
SELECT {FACT_COLUMNS} FROM winners WHERE operacion <> 'D'
"""

MAINTAIN_MONTHLY_SUMMARY = f"""
SELECT date_trunc('month', fecha)::DATE AS mes, idproducto, count(*) AS n_sales,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    coalesce(sum(precio::DECIMAL(38,3) * cantidad), 0) AS revenue
FROM ({APPLY_CHANGE_LOG}) GROUP BY 1, 2
"""

CHANGE_LOG_GAPS = """
SELECT secuencia + 1 AS first_missing, lead(secuencia) OVER w - 1 AS last_missing,
    lead(secuencia) OVER w - secuencia - 1 AS n_missing,
    fecha_hora AS time_before, lead(fecha_hora) OVER w AS time_after
FROM (SELECT DISTINCT secuencia, fecha_hora FROM bitacora)
WINDOW w AS (ORDER BY secuencia)
QUALIFY n_missing > 0
"""

CHANGE_LOG_CONFLICTS = """
WITH records AS (
    SELECT DISTINCT secuencia, tabla, if(tabla = 'cliente', idcliente, idventa) AS row_key,
        operacion
    FROM bitacora WHERE tabla IN ('fact_venta', 'cliente') AND row_key IS NOT NULL
),
base(tabla, row_key) AS (
    SELECT 'fact_venta', idventa FROM venta UNION SELECT 'cliente', idcliente FROM cliente
)
SELECT secuencia, tabla, row_key, operacion, lag(secuencia) OVER w AS previous_secuencia
FROM records LEFT JOIN base USING (tabla, row_key)
WINDOW w AS (PARTITION BY tabla, row_key ORDER BY secuencia)
QUALIFY coalesce(lag(operacion) OVER w <> 'D', base.row_key IS NOT NULL) = (operacion = 'I')
    AND operacion IN ('I', 'U', 'D')
"""

CUSTOMER_HISTORY = """
WITH events AS (
    SELECT idcliente, NULL::TIMESTAMP AS moment, NULL::BIGINT AS secuencia, true AS opens,
        domicilio, telefono, idlocalidad, marca_baja
    FROM cliente
    UNION
    SELECT idcliente, fecha_hora, secuencia, operacion <> 'D',
        domicilio, telefono, idlocalidad, marca_baja
    FROM bitacora WHERE tabla = 'cliente' AND idcliente IS NOT NULL
),
effective AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY idcliente ORDER BY moment NULLS FIRST, secuencia)
    QUALIFY NOT (opens AND lag(opens, 1, false) OVER w
        AND domicilio IS NOT DISTINCT FROM lag(domicilio) OVER w
        AND telefono IS NOT DISTINCT FROM lag(telefono) OVER w
        AND idlocalidad IS NOT DISTINCT FROM lag(idlocalidad) OVER w
        AND marca_baja IS NOT DISTINCT FROM lag(marca_baja) OVER w)
)
SELECT idcliente, (sum(opens::INT) OVER w)::INT AS version_no, domicilio, telefono, idlocalidad,
    marca_baja, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM effective
WINDOW w AS (PARTITION BY idcliente ORDER BY moment NULLS FIRST, secuencia)
QUALIFY opens
"""

CUSTOMER_PREVIOUS_VALUES = f"""
SELECT * EXCLUDE (valid_to), lag(domicilio) OVER w AS previous_domicilio,
    lag(telefono) OVER w AS previous_telefono, lag(idlocalidad) OVER w AS previous_idlocalidad,
    lag(marca_baja) OVER w AS previous_marca_baja
FROM ({CUSTOMER_HISTORY})
WINDOW w AS (PARTITION BY idcliente ORDER BY version_no)
QUALIFY valid_to IS NULL
"""

SALES_AS_OF_CUSTOMER = f"""
SELECT idventa, fecha, s.idcliente, version_no, idlocalidad, marca_baja
FROM venta_novedades s LEFT JOIN ({CUSTOMER_HISTORY}) h
    ON s.idcliente = h.idcliente
    AND coalesce(valid_from, '-infinity') <= fecha::TIMESTAMP
    AND coalesce(valid_to, 'infinity') > fecha::TIMESTAMP
"""

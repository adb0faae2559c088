"""DuckDB SQL equivalents of the queries in ``facts``."""

from loadbay.queries.changes_sql import (
    FACT_COLUMNS,
    LATEST_LOG_RECORDS,
    AUDIT_STAMP_COLUMNS,
    corrected_facts_sql,
)
from loadbay.queries.loads_sql import LOAD_SALES, LOG_SALES_EXCEPTIONS

_AUDIT_COLUMNS = "idventa, fecha, idcliente, idproducto, precio, cantidad"
_INSERT_AUDIT_COLUMNS = "NULL, fecha, idcliente, idproducto, NULL, NULL"

# Fact rows inserted by the refresh (write_no 1) and the append (write_no 2).
_INSERTED_FACTS = f"""
SELECT {FACT_COLUMNS}, 'etl' AS usuario, TIMESTAMP '2021-01-01' AS fechamodificacion, 1 AS write_no
FROM venta
UNION ALL SELECT {FACT_COLUMNS}, {AUDIT_STAMP_COLUMNS}, 2 FROM ({LOAD_SALES})
"""


def _effective_log_records_sql(fact_table: str) -> str:
    """Build SQL for each sale's latest log record, flagging whether it ``updates`` a fact row."""
    return f"""
    SELECT *, operacion <> 'D' AND (SELECT count(*) FROM {fact_table} f WHERE f.idventa = w.idventa) = 1
        AS updates
    FROM ({LATEST_LOG_RECORDS}) w
    """


REFRESH_FACT_FULL = f"SELECT {FACT_COLUMNS} FROM venta"

REFRESH_FACT_YEAR_AUDITED = f"""
SELECT fecha, fecha_entrega, idcanal, idcliente, idempleado, idproducto, {AUDIT_STAMP_COLUMNS}
FROM venta WHERE year(fecha) = 2020
"""

APPEND_FACT_AUDITED = f"""
WITH inserted AS MATERIALIZED ({_INSERTED_FACTS})
SELECT 'fact_venta' AS tabla, {FACT_COLUMNS} FROM inserted
UNION ALL BY NAME
SELECT 'fact_venta_registros' AS tabla, row_number() OVER () AS id_registro,
    id_registro + (SELECT count(*) FROM venta) AS cantidadregistros, usuario, fechamodificacion
FROM inserted WHERE write_no = 2
UNION ALL BY NAME
SELECT 'fact_venta_auditoria' AS tabla, * EXCLUDE (idventa, precio, cantidad, write_no)
FROM inserted
"""

FACT_AUDIT_TRAIL = f"""
WITH inserted AS MATERIALIZED ({_INSERTED_FACTS}),
corrections AS MATERIALIZED ({corrected_facts_sql("inserted")}),
corrected AS (SELECT becomes.* FROM corrections WHERE becomes IS NOT NULL),
records AS MATERIALIZED ({_effective_log_records_sql("corrected")}),
logged AS (
    FROM corrected ANTI JOIN records USING (idventa)
    UNION ALL SELECT {FACT_COLUMNS} FROM records WHERE operacion <> 'D'
),
outliers AS (FROM (FROM aux_venta UNION ALL {LOG_SALES_EXCEPTIONS}) WHERE motivo = 3),
listed AS (
    SELECT *, CASE WHEN idventa IN (SELECT idventa FROM outliers)
        THEN (SELECT min(p.precio) FROM producto p WHERE p.idproducto = l.idproducto) END AS listing
    FROM logged l
),
repriced AS (SELECT * REPLACE (coalesce(listing, precio) AS precio) FROM listed),
final AS (SELECT * REPLACE (if(idventa = 10, 450, precio) AS precio) FROM repriced)
SELECT 6 AS write_no, 'U' AS operacion, {_AUDIT_COLUMNS}, {AUDIT_STAMP_COLUMNS} FROM repriced WHERE idventa = 10
UNION ALL SELECT 5, 'U', {_AUDIT_COLUMNS}, {AUDIT_STAMP_COLUMNS} FROM listed WHERE listing IS NOT NULL
UNION ALL SELECT 4, 'I', {_INSERT_AUDIT_COLUMNS}, usuario, fecha_hora
    FROM records WHERE operacion <> 'D' AND NOT updates
UNION ALL SELECT 4, if(updates, 'U', 'D'), {_AUDIT_COLUMNS}, usuario, fecha_hora
    FROM corrected JOIN (SELECT idventa, updates, usuario, fecha_hora FROM records) USING (idventa)
UNION ALL SELECT 3, if(becomes IS NULL, 'D', 'U'), {_AUDIT_COLUMNS}, {AUDIT_STAMP_COLUMNS}
    FROM (SELECT was.*, becomes FROM corrections WHERE becomes IS DISTINCT FROM was)
UNION ALL SELECT write_no, 'I', {_INSERT_AUDIT_COLUMNS}, usuario, fechamodificacion FROM inserted
UNION ALL SELECT NULL, 'F', {_AUDIT_COLUMNS}, NULL, NULL FROM final
"""

RECONCILE_FACT_AUDIT = f"""
WITH records AS ({_effective_log_records_sql("venta")}),
images AS (FROM records WHERE operacion <> 'D'),
counts(fact_rows, inserts_audited, deletes_audited) AS (
    SELECT (SELECT count(*) FROM venta ANTI JOIN records USING (idventa)) + count(*),
        (SELECT count(*) FROM venta) + count(*) FILTER (NOT updates),
        (SELECT count(*) FROM venta JOIN records r USING (idventa) WHERE NOT r.updates)
    FROM images
)
SELECT *, fact_rows = inserts_audited - deletes_audited AS agrees FROM counts
"""

AUDITED_PRICE_UPDATE = f"""
SELECT 'fact_venta_cambios' AS tabla, NULL AS idventa, fecha, idcliente, idproducto, precio,
    cantidad, {AUDIT_STAMP_COLUMNS}
FROM venta WHERE venta.idventa = 10
UNION ALL
SELECT 'fact_venta', idventa, fecha, idcliente, idproducto, if(idventa = 10, 450, precio),
    cantidad, NULL, NULL
FROM venta
"""

BULK_REPRICE_AUDITED = f"""
SELECT idventa, fecha, idcliente, idproducto, precio, cantidad, precio_nuevo, {AUDIT_STAMP_COLUMNS}
FROM venta
JOIN (SELECT idproducto, min(precio) AS precio_nuevo FROM producto GROUP BY 1) USING (idproducto)
WHERE precio_nuevo IS NOT NULL AND idventa IN (SELECT idventa FROM aux_venta WHERE motivo = 3)
"""

RELOAD_DATE_RANGE = """
SELECT idventa, fecha, idsucursal, idproducto, 'venta' AS origen
FROM venta WHERE fecha NOT BETWEEN DATE '2020-06-30' AND DATE '2020-12-31'
UNION ALL
SELECT idventa, fecha, idsucursal, idproducto, 'venta_novedades'
FROM venta_novedades WHERE fecha BETWEEN DATE '2020-06-30' AND DATE '2020-12-31'
"""

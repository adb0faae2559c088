"""Schemas for the retail warehouse and its feeds, mapping column names to Spark types.

Names follow the business's Spanish terminology: *venta* sale, *cliente* customer, *novedades*
incoming feed, *sucursal* branch, *bitacora* transaction log, *motivo* reason.
"""

from __future__ import annotations

from collections.abc import Mapping

MONEY = "decimal(15,3)"
REVENUE = "decimal(38,3)"
COORDINATE = "decimal(13,10)"


def _exclude_columns(columns: Mapping[str, str], *excluded: str) -> dict[str, str]:
    return {name: dtype for name, dtype in columns.items() if name not in excluded}


SALES = {
    "idventa": "bigint",
    "fecha": "date",
    "fecha_entrega": "date",
    "idcanal": "int",
    "idcliente": "bigint",
    "idsucursal": "bigint",
    "idempleado": "bigint",
    "idproducto": "bigint",
    "precio": MONEY,
    "cantidad": "int",
    "outlier": "tinyint",
}
SALES_FEED = {
    **_exclude_columns(SALES, "outlier"),
    "precio": "string",
    "cantidad": "string",
}
SALES_FACTS = _exclude_columns(SALES, "idsucursal", "outlier")
SALES_EXCEPTIONS = {**_exclude_columns(SALES, "idcanal", "outlier"), "motivo": "int"}

_CUSTOMER_AUDIT = {
    "fecha_alta": "date",
    "usuario_alta": "string",
    "fecha_ultima_modificacion": "date",
    "usuario_ultima_modificacion": "string",
    "marca_baja": "tinyint",
}
CUSTOMERS = {
    "idcliente": "bigint",
    "nombre_y_apellido": "string",
    "domicilio": "string",
    "telefono": "string",
    "edad": "string",
    "rango_etario": "string",
    "idlocalidad": "bigint",
    "latitud": COORDINATE,
    "longitud": COORDINATE,
    **_CUSTOMER_AUDIT,
}
CUSTOMER_FEED = {
    "id": "bigint",
    "provincia": "string",
    "nombre_y_apellido": "string",
    "domicilio": "string",
    "telefono": "string",
    "edad": "string",
    "localidad": "string",
    "x": "string",
    "y": "string",
    **_CUSTOMER_AUDIT,
    "col10": "string",
}

# The customer columns captured in the transaction log.
LOGGED_CUSTOMER_VALUES = {
    "domicilio": "string",
    "telefono": "string",
    "idlocalidad": "bigint",
    "marca_baja": "tinyint",
}
TRANSACTION_LOG = {
    "secuencia": "bigint",
    "fecha_hora": "timestamp_ntz",
    "usuario": "string",
    "tabla": "string",
    "operacion": "string",
    **SALES_FACTS,
    **LOGGED_CUSTOMER_VALUES,
}

# Declared maximum lengths of the feeds' string columns, in characters.
SALES_FEED_LENGTHS = {"precio": 30, "cantidad": 30}
CUSTOMER_FEED_LENGTHS = {
    "provincia": 50,
    "nombre_y_apellido": 80,
    "domicilio": 150,
    "telefono": 30,
    "edad": 5,
    "localidad": 80,
    "x": 30,
    "y": 30,
    "usuario_alta": 20,
    "usuario_ultima_modificacion": 20,
    "col10": 1,
}

TABLES = {
    "venta_novedades": {**SALES_FEED, "fecha_archivo": "date"},
    "cliente_novedades": {"linea": "bigint", **CUSTOMER_FEED, "fecha_archivo": "date"},
    "lineas_csv": {
        "archivo": "string",
        "linea": "bigint",
        "fuente": "string",
        "texto": "string",
    },
    "bitacora": TRANSACTION_LOG,
    "venta": SALES,
    "fact_venta": SALES_FACTS,
    "cliente": CUSTOMERS,
    "aux_venta": SALES_EXCEPTIONS,
    "producto": {"idproducto": "bigint", "precio": MONEY},
    "empleado": {"idsucursal": "bigint", "codigoempleado": "bigint"},
    "aux_localidad": {
        "provincia_original": "string",
        "localidad_original": "string",
        "idlocalidad": "bigint",
    },
    "localidad": {
        "idlocalidad": "bigint",
        "latitud": COORDINATE,
        "longitud": COORDINATE,
    },
    "calendario": {"idfecha": "bigint", "fecha": "date"},
}

# Columns added to a table's schema by the first job that populates them. Null in all other rows.
OPTIONAL_COLUMNS = {"venta": {"audit_key": "bigint"}}

# The fact tables, which are partitioned by the year of their date column.
PARTITIONED_TABLES = frozenset(
    {"venta", "fact_venta", "fact_inicial", "venta_extracto"}
)
PARTITION_DATE = "fecha"

# The tables that can seed a warehouse. All others are created by its jobs.
WAREHOUSE_TABLES = (
    "venta",
    "fact_venta",
    "cliente",
    "aux_venta",
    "producto",
    "empleado",
    "aux_localidad",
    "localidad",
    "calendario",
)

"""Builders for small inline test tables. All people and places are fictional."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.operators.audit import Stamp
from loadbay.schemas import TABLES
from loadbay.sources.tables import to_ddl
from loadbay.sources.warehouse import Warehouse

DAY = date(2021, 1, 1)
STAMP = Stamp("tester", datetime(2021, 1, 2, 3, 4, 5))

_SALE = {
    "fecha": DAY,
    "fecha_entrega": DAY,
    "idcanal": 1,
    "idcliente": 1,
    "idsucursal": 7,
    "idempleado": 1674,
    "idproducto": 10,
    "precio": Decimal(100),
    "cantidad": 1,
    "outlier": 1,
}
_PERSON = {
    "nombre_y_apellido": "Ana Paz",
    "domicilio": "Calle 1",
    "telefono": "1",
    "edad": "30",
    "fecha_alta": date(2018, 5, 5),
    "usuario_alta": "first",
    "fecha_ultima_modificacion": DAY,
    "usuario_ultima_modificacion": "last",
    "marca_baja": 0,
}
# Column defaults that tests can override. After cleaning, the feed customer matches the stored one.
DEFAULT_VALUES = {
    "venta": {**_SALE, "idempleado": 7001674},
    "fact_venta": {**_SALE, "idempleado": 7001674},
    "aux_venta": _SALE,
    "venta_novedades": {
        **_SALE,
        "precio": "100",
        "cantidad": "1",
        "fecha_archivo": DAY,
    },
    "cliente": {
        **_PERSON,
        "rango_etario": "1_Hasta 30 años",
        "idlocalidad": 5,
        "latitud": Decimal("-34.6"),
        "longitud": Decimal("-58.4"),
    },
    "cliente_novedades": {
        **_PERSON,
        "provincia": "Norte",
        "localidad": "Villa Sol",
        "x": "-58,4",
        "y": "-34,6",
        "fecha_archivo": DAY,
    },
    "aux_localidad": {
        "provincia_original": "norte",
        "localidad_original": "VILLA SÓL",
        "idlocalidad": 5,
    },
    "bitacora": {
        **_SALE,
        "fecha_hora": datetime(2020, 7, 1),
        "usuario": "ana",
        "tabla": "fact_venta",
        "operacion": "U",
    },
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, using defaults for omitted columns."""
    return spark.createDataFrame(_to_arrow_table(name, rows), to_ddl(TABLES[name]))


def write_table(table_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file with the named table's schema to a directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def seed_warehouse(warehouse: Warehouse, **tables: Iterable[Mapping]) -> Warehouse:
    """Initialize warehouse tables with the given rows."""
    with warehouse.transaction() as transaction:
        for name, rows in tables.items():
            table_dir = (
                Path(warehouse.root.removeprefix("file:")) / "given" / uuid.uuid4().hex
            )
            write_table(table_dir, name, rows)
            transaction.adopt(name, str(table_dir), TABLES[name])
    return warehouse


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    defaults = DEFAULT_VALUES.get(name, {})
    records = [
        {"linea": line, **defaults, **row} for line, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )

"""Small edge-case tables with nulls, duplicates, hot keys, extreme values and malformed text.

All people, places and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.schemas import COORDINATE, CUSTOMER_FEED, MONEY, SALES_FEED, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(15, 3),
    COORDINATE: pa.decimal128(13, 10),
}
COLUMNS = {
    **TABLES,
    "orders": {"o_orderkey": "bigint"},
    "lineitem": {"l_orderkey": "bigint"},
}


def _split_with_null(values: str) -> list[str | None]:
    return [None, *values.split("|")]


MAX_BIGINT = 2**63 - 1
DELIVERY_DATES = [date(2020, 12, 27), date(2020, 12, 30), date(2021, 1, 1)]
SIGNUP_DATES = [
    date(2018, 1, 31),
    date(2018, 2, 28),
    date(2021, 1, 29),
    date(2021, 4, 27),
]
LIST_PRICES = [None, *map(Decimal, ["0", "9.5", "12", "-1"])]
EDGE_CASE_PRICES = _split_with_null(
    "| |0|0.0004|-5| 12.5 |+7|9000|1e3|.5|5.|1,5|12.0005|10\r|1000000000000|N/D"
)
EDGE_CASE_QUANTITIES = _split_with_null(
    "|\r| \r|-1| 2 \r|1\r2|500|1.5|2147483648|dos|+3|0|\t1|٣|4\n"
)
COORDINATES = _split_with_null(
    "|-34,6|-58.4|34,6|58,4|-55| -61,00000000005 |1000|s/d|-1e1|-3,4,5"
)
AGES = _split_with_null("|30|31|30.5| 40 |50|60|61|-3|n/d|4e1|45,5|1234567")
PROVINCES = _split_with_null("|Córdela|CORDELA |Añil|Anil| Añil|Sur")
TOWNS = _split_with_null(
    " |Peña Alta|pena alta|PEÑA ALTA  |Peña Altas|Peña Baja|Güira|guira|Gu|X|Río 😀"
)
NAMES = _split_with_null(
    '|  |José Paz|JOSE PAZ |Ana Peña|Ana Pena|Sin Dato|Li "Lo"; Wu|' + "N" * 81
)
STREETS = _split_with_null(
    "|Calle 1|calle 1 |Calle 2|Calle 3|Sin Dato|Av. " + "larga " * 30
)
MALFORMED_FIELDS = [
    '"open',
    '"a"b',
    'a"b',
    '""',
    " 1",
    "+1",
    "2021-02-30",
    "2021-1-1",
    "9" * 19,
    "300",
]
PHONES = [
    None,
    "",
    "s/n",
    "123456",
    "000-1111111",
    "0001111111",
    "000 2222222",
    "000-3333333",
]


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with its schema and no rows."""
    return _write_tables(data_dir, {})


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate edge-case data and write each table as multiple Parquet files."""
    return _write_tables(data_dir, _TableGenerator(seed).build())


def _write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            arrow_table = pa.Table.from_pylist(tables.get(name, [])[part::3], schema)
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part {part}.parquet"
            )
    return str(data_dir)


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        pick = self.pick
        return {
            "venta": self.with_copies([self.sale(300) for _ in range(500)]),
            "venta_novedades": self.with_copies([self.fed_sale() for _ in range(900)]),
            "aux_venta": self.with_copies(
                [{**self.sale(600), "motivo": pick([1, 2, 3, 3, 4])} for _ in range(80)]
            ),
            "cliente": [self.customer(customer_id) for customer_id in range(-2, 60)],
            "cliente_novedades": [
                self.fed_customer(line_number) for line_number in range(-5, 200)
            ],
            "bitacora": self.with_copies(self.log()),
            "lineas_csv": self.lines(),
            "producto": [
                {"idproducto": product_id, "precio": pick(LIST_PRICES)}
                for product_id in [1, 1, 1, 2, 2, 3, 4, 5, 5, MAX_BIGINT]
            ],
            "empleado": self.with_copies([self.employee() for _ in range(12)]),
            "aux_localidad": [
                {
                    "provincia_original": pick([*PROVINCES, "Sin Dato"]),
                    "localidad_original": pick([*TOWNS, "sin dato"]),
                    "idlocalidad": pick([None, 0, 1, 2, 3, 9]),
                }
                for _ in range(25)
            ],
            "localidad": [
                {
                    "idlocalidad": town_id,
                    "latitud": self.degrees(None),
                    "longitud": self.degrees(None),
                }
                for town_id in range(4)
            ],
            "calendario": [
                {
                    "idfecha": MAX_BIGINT - offset,
                    "fecha": date(2019, 11, 1) + timedelta(offset),
                }
                for offset in range(430)
                if offset % 11
            ],
            "orders": [{"o_orderkey": 1}],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def key(self, max_id: int, hot: int) -> int | None:
        """Generate a skewed key: ``hot`` a third of the time, and occasionally null or extreme."""
        random_id = self.random.randint(1, max_id)
        return self.random.choices(
            [hot, random_id, None, -1, MAX_BIGINT], [33, 58, 7, 1, 1]
        )[0]

    def branch(self) -> int | None:
        return self.pick([1, 1, 2, 3001, None, MAX_BIGINT])

    def employee(self) -> dict:
        return {"idsucursal": self.branch(), "codigoempleado": self.pick([1, 2, 3])}

    def degrees(self, *extra_values) -> Decimal | None:
        return self.pick(
            [
                *map(Decimal, ["0", "-34.6", "-58.4", "-0.00000001", "-55"]),
                *extra_values,
            ]
        )

    def sale(self, max_id: int, days: int = 260) -> dict:
        pick = self.pick
        sale_date = date(2019, 11, 1) + timedelta(
            pick([242, self.random.randrange(days)])
        )
        return {
            "idventa": pick([25, *[self.key(max_id, hot=10)] * 40]),
            "fecha": sale_date,
            "fecha_entrega": sale_date + timedelta(pick([0, 1, 2, 3, 30, 31, -1])),
            "idcanal": pick([1, 2, 2, 3, 3, 0, None]),
            "idcliente": self.key(130, hot=1),
            "idsucursal": self.branch(),
            "idempleado": pick([1000001, 1000002, 2000003, 3001000001, None]),
            "idproducto": self.key(7, hot=1),
            "precio": Decimal(
                pick(["10", "10.001", "11.5", "12"] * 8 + ["0", "-4", "900", "40"])
            ),
            "cantidad": pick([1, 2, 3] * 15 + [0, -2, 9, 40, 700]),
            "outlier": pick([0, 1, 1, 1]),
        }

    def fed_sale(self) -> dict:
        pick = self.pick
        return {
            **self.sale(600, days=430),
            "idempleado": pick([1, 2, 3, 4, None]),
            "precio": pick(["10", "10.5", pick(EDGE_CASE_PRICES)]),
            "cantidad": pick(["1\r", "2", pick(EDGE_CASE_QUANTITIES)]),
            "fecha_archivo": pick(DELIVERY_DATES[:2]),
        }

    def person(self) -> dict:
        pick = self.pick
        return {
            "nombre_y_apellido": pick(NAMES),
            "domicilio": pick(STREETS),
            "telefono": pick(PHONES),
            "edad": pick(AGES),
            "fecha_alta": pick(SIGNUP_DATES),
            "usuario_alta": pick([None, "uno", "dos"]),
            "fecha_ultima_modificacion": pick(
                [date(2020, 1, 1)] * 3 + [date(2019, 1, 1)]
            ),
            "usuario_ultima_modificacion": pick([None, "uno", "UNO "]),
            "marca_baja": pick([None, 0, 0, 1]),
        }

    def customer(self, customer_id: int) -> dict:
        return {
            **self.person(),
            "idcliente": customer_id,
            "nombre_y_apellido": self.pick(NAMES[1:]),
            "domicilio": self.pick(STREETS[1:]),
            "rango_etario": self.pick(["-", "1_Hasta 30 años"]),
            "idlocalidad": self.pick([0, 1, 2, 3, 77]),
            "latitud": self.degrees(),
            "longitud": self.degrees(),
        }

    def fed_customer(self, line_number: int) -> dict:
        pick = self.pick
        return {
            **self.person(),
            "linea": line_number,
            "id": self.key(110, hot=1),
            "provincia": pick(PROVINCES),
            "localidad": pick(TOWNS),
            "x": pick(COORDINATES),
            "y": pick(COORDINATES),
            "col10": pick([None, "", "😀", "", "ab"]),
            "fecha_archivo": pick(DELIVERY_DATES[1:]),
        }

    def log(self) -> list[dict]:
        pick = self.pick
        records, sequence_number = [], -70_000
        for _ in range(700):
            sequence_number += pick([1] * 20 + [2, 5, 40_000])
            base_time = pick(
                [datetime(2020, 3, 8), datetime(2020, 6, 30), datetime(2020, 12, 1)]
            )
            minutes = 30 * self.random.randint(-60, 60)
            record = {
                "secuencia": sequence_number,
                "fecha_hora": base_time
                + timedelta(minutes=minutes, microseconds=pick([0, 0, 1])),
                "usuario": pick([None, "lote", "lote", "Lote", "ana"]),
                "tabla": pick(
                    ["fact_venta", "fact_venta", "cliente", "cliente", "gasto"]
                ),
                "operacion": pick("IUUUD"),
                "idventa": self.key(400, hot=10),
                "idcliente": self.key(80, hot=1),
            }
            if record["operacion"] != "D":
                after_image = {
                    **self.sale(400),
                    "domicilio": pick([None, "Calle 1", "Calle 1", "calle 1"]),
                    "idlocalidad": pick([None, 1]),
                    pick(["fecha", "precio", "cantidad", "telefono", "telefono"]): None,
                }
                record = {**after_image, **record}
            records.append(record)
        return records

    def lines(self) -> list[dict]:
        source_by_file = {
            "ventas 1+1%41=.csv": "ventas",
            "ventas_2.csv": "ventas",
            "clientes_b.csv": "clientes",
            "clientes_ab.csv": "clientes",
            "otros.csv": "otros",
        }
        return [
            {
                "archivo": name,
                "linea": line_number,
                "fuente": source,
                "texto": self.line(source),
            }
            for name, source in source_by_file.items()
            for line_number in range(2 if name == "ventas_2.csv" else 1, 200)
        ]

    def line(self, source: str) -> str:
        pick = self.pick
        if source == "clientes":
            row, columns, separator = self.fed_customer(0), CUSTOMER_FEED, ";"
        else:
            row, columns, separator = self.fed_sale(), SALES_FEED, ","
        fields = [
            "" if row[name] is None else str(row[name]).replace("\n", "")
            for name in columns
        ]
        if source == "clientes":
            fields = [
                pick([text, '"' + text.replace('"', '""') + '"']) for text in fields
            ]
        if self.random.random() < 0.25:
            fields[self.random.randrange(len(fields))] = pick(
                [*MALFORMED_FIELDS, "x" * 31, separator]
            )
        csv_line = separator.join(fields)
        header = separator.join(columns)
        return pick(
            [csv_line] * 15 + [csv_line + "\r"] * 10 + ["", "\r", csv_line[:20], header]
        )

"""DuckDB SQL equivalents of the exact profiling queries in ``profiles``."""

from collections.abc import Iterable
from itertools import permutations

from loadbay.queries.profiles import IDENTIFYING_COLUMNS, PARENT_KEYS, PROPOSED_KEYS


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


_NUMERIC_COLUMNS = {
    "venta": ["precio", "cantidad", "idcanal"],
    "cliente": ["latitud", "longitud", "marca_baja"],
}
PROFILE_COLUMNS = _union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count(v) AS n_nulls, count(DISTINCT v) AS n_distinct,
        min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.99) AS p99
    FROM (SELECT {column}::DOUBLE AS v FROM {table})
    """ for table, columns in _NUMERIC_COLUMNS.items() for column in columns)

_TEXT_COLUMNS = {
    "venta_novedades": ["precio", "cantidad"],
    "cliente_novedades": ["telefono", "edad", "x", "y"],
}
PROFILE_TEXT_PATTERNS = _union_all(f"""
    SELECT '{column}' AS column_name,
        regexp_replace(regexp_replace({column}, '[0-9]+', '9', 'g'), '\\pL+', 'A', 'g') AS pattern,
        count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share, min({column}) AS example
    FROM {table} GROUP BY 2
    """ for table, columns in _TEXT_COLUMNS.items() for column in columns)

VALUE_FREQUENCIES = _union_all(f"""
    SELECT '{column}' AS column_name, value_text, n_rows, n_rows / sum(n_rows) OVER () AS share,
        CASE WHEN n_rows * count(*) OVER () > 10 * sum(n_rows) OVER () THEN 'common'
             WHEN 10 * n_rows * count(*) OVER () < sum(n_rows) OVER () THEN 'rare'
             ELSE 'normal' END AS mark
    FROM (SELECT {column}::VARCHAR AS value_text, count(*) AS n_rows FROM venta_novedades GROUP BY 1)
    """ for column in ("idcanal", "idsucursal", "idproducto", "idcliente", "cantidad"))

FEED_DRIFT = """
WITH loaded AS (SELECT *, fecha_entrega - fecha AS dias_entrega FROM venta),
fed AS (
    SELECT *, fecha_entrega - fecha AS dias_entrega
    FROM venta_novedades ANTI JOIN venta USING (idventa)
)
""" + _union_all(
    f"""
    SELECT '{column}' AS feature,
        CASE WHEN count(o.part) > 0 AND count(n.part) > 0
            THEN sum(abs(coalesce(o.part, 0) - coalesce(n.part, 0))) / 2 END AS distance,
        count(*) - count(o.part) AS n_new_values, count(*) - count(n.part) AS n_gone_values
    FROM (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS part FROM loaded GROUP BY 1) o
    FULL JOIN (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS part FROM fed GROUP BY 1) n
        ON o.v IS NOT DISTINCT FROM n.v
    """
    for column in ("idcanal", "idsucursal", "idproducto", "idcliente", "dias_entrega")
)

CANDIDATE_KEYS = _union_all(f"""
    SELECT '{table}' AS table_name, '{",".join(columns)}' AS column_set, n_rows,
        n_rows - n_complete AS n_null_rows, n_distinct, max_repeats, n_distinct = n_rows AS is_key
    FROM (
        SELECT (SELECT count(*) FROM {table}) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_complete,
            count(*) AS n_distinct, coalesce(max(n), 0) AS max_repeats
        FROM (
            SELECT count(*) AS n FROM {table}
            WHERE {" IS NOT NULL AND ".join(columns)} IS NOT NULL GROUP BY {", ".join(columns)}
        )
    )
    """ for table, column_sets in PROPOSED_KEYS.items() for columns in column_sets)

FOREIGN_KEY_CANDIDATES = _union_all(
    f"""
    SELECT '{column}' AS child_column, '{table}.{key}' AS parent_column,
        count(DISTINCT {column}) AS n_values, count(DISTINCT parent) AS n_found,
        n_found / nullif(n_values, 0) AS containment, count({column}) - count(parent) AS orphan_rows
    FROM venta_novedades LEFT JOIN (SELECT DISTINCT {key} AS parent FROM {table}) ON {column} = parent
    """
    for column in ("idcanal", "idcliente", "idsucursal", "idempleado", "idproducto")
    for table, key in PARENT_KEYS
)

_DETERMINANTS = (
    "idventa",
    "fecha",
    "idcliente",
    "idsucursal",
    "idempleado",
    "idproducto",
)
FUNCTIONAL_DEPENDENCIES = _union_all(f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS n_values,
        count(*) FILTER (partners > 1) AS n_violating,
        coalesce(sum(n_rows - commonest), 0)::BIGINT AS rows_to_remove, n_violating = 0 AS holds
    FROM (
        SELECT count(*) AS partners, sum(n) AS n_rows, max(n) AS commonest
        FROM (SELECT {determinant}, count(*) AS n FROM venta WHERE {determinant} IS NOT NULL GROUP BY {determinant}, {dependent})
        GROUP BY {determinant}
    )
    """ for determinant, dependent in permutations(_DETERMINANTS, 2))

# Test every column subset; ``absent`` is a bitmask of the columns excluded from the subset.
DISCOVER_MINIMAL_KEYS = f"""
WITH repeated AS (
    SELECT DISTINCT grouping({", ".join(reversed(IDENTIFYING_COLUMNS))}) AS absent
    FROM cliente GROUP BY CUBE ({", ".join(IDENTIFYING_COLUMNS)}) HAVING count(*) > 1
),
unique_sets AS (
    SELECT range AS absent FROM range({2 ** len(IDENTIFYING_COLUMNS) - 1}) EXCEPT FROM repeated
)
SELECT array_to_string(members, ',') AS column_set, len(members)::INT AS n_columns
FROM (
    SELECT [c FOR c, place IN {IDENTIFYING_COLUMNS} IF (absent >> (place - 1)) & 1 = 0] AS members
    FROM unique_sets u
    WHERE NOT EXISTS (
        SELECT 1 FROM unique_sets s WHERE s.absent > u.absent AND s.absent & u.absent = u.absent)
)
"""

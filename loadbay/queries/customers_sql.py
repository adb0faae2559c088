"""DuckDB SQL for the expected results of ``customers``."""

from loadbay.schemas import CUSTOMERS

_TRACKED_COLUMNS = [
    name
    for name in CUSTOMERS
    if name not in ("idcliente", "fecha_alta", "usuario_alta")
]


def _normalize_text_sql(expr: str) -> str:
    return f"translate(lower(rtrim({expr}, ' ')), 'áéíóúü', 'aeiouu')"


def _fill_blank_sql(expr: str) -> str:
    return f"if(coalesce(trim({expr}, ' '), '') = '', 'Sin Dato', {expr})"


def _parse_coordinate_sql(expr: str) -> str:
    return f"""coalesce(CASE WHEN regexp_full_match({expr}, ' *[+-]?\\d+([.,]\\d+)? *')
        THEN try_cast(replace(trim({expr}, ' '), ',', '.') AS DECIMAL(13,10)) END, 0)"""


def _comparison_value_sql(table_alias: str, name: str) -> str:
    return (
        _normalize_text_sql(f"{table_alias}.{name}")
        if CUSTOMERS[name] == "string"
        else f"{table_alias}.{name}"
    )


_LOCALITY_JOIN_CONDITION = f"""{_normalize_text_sql("a.provincia_original")} = {_normalize_text_sql(_fill_blank_sql("f.provincia"))}
    AND {_normalize_text_sql("a.localidad_original")} = {_normalize_text_sql(_fill_blank_sql("f.localidad"))}"""


def cleaned_customers_sql(feed_table: str, lookup_table: str = "aux_localidad") -> str:
    """Build SQL that deduplicates and cleans the customers in a feed table."""
    return f"""
    SELECT id AS idcliente, {_fill_blank_sql("nombre_y_apellido")} AS nombre_y_apellido,
        {_fill_blank_sql("domicilio")} AS domicilio, telefono, edad,
        CASE WHEN edad IS NULL THEN '-' WHEN age <= 30 THEN '1_Hasta 30 años'
             WHEN age <= 40 THEN '2_De 31 a 40 años' WHEN age <= 50 THEN '3_De 41 a 50 años'
             WHEN age <= 60 THEN '4_De 51 a 60 años' ELSE '5_Desde 60 años' END AS rango_etario,
        coalesce((SELECT min(idlocalidad) FROM {lookup_table} a WHERE {_LOCALITY_JOIN_CONDITION}), 0)
            AS idlocalidad,
        (-abs(if(lat < -55, lon, lat)))::DECIMAL(13,10) AS latitud,
        (-abs(if(lat < -55, lat, lon)))::DECIMAL(13,10) AS longitud,
        fecha_alta, usuario_alta, fecha_ultima_modificacion, usuario_ultima_modificacion, marca_baja
    FROM (
        SELECT *, {_parse_coordinate_sql("y")} AS lat, {_parse_coordinate_sql("x")} AS lon,
            if(regexp_full_match(edad, ' *[+-]?\\d+(\\.\\d+)? *'), try_cast(edad AS DOUBLE), 0)
                AS age
        FROM {feed_table} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY linea DESC) = 1
    ) f
    """


def _merge_sql(
    master_table: str,
    feed_table: str,
    when_clauses: str,
    lookup_table: str = "aux_localidad",
) -> str:
    select_list = ", ".join(
        f"if(accion = 'inserted' OR (accion = 'updated' AND {name in _TRACKED_COLUMNS}),"
        f" n.{name}, o.{name}) AS {name}"
        for name in CUSTOMERS
    )
    return f"""
    SELECT {select_list}, accion
    FROM (
        SELECT o, n, CASE WHEN o.idcliente IS NULL THEN 'inserted' {when_clauses}
            ELSE 'unchanged' END AS accion
        FROM {master_table} o
        FULL JOIN ({cleaned_customers_sql(feed_table, lookup_table)}) n ON o.idcliente = n.idcliente
    )
    """


def merged_customers_sql(
    master_table: str, feed_table: str, lookup_table: str = "aux_localidad"
) -> str:
    """Build SQL that returns the result of upserting a feed table into a master table."""
    change_condition = " OR ".join(
        f"{_comparison_value_sql('o', name)} <> {_comparison_value_sql('n', name)}"
        for name in _TRACKED_COLUMNS
    )
    return _merge_sql(
        master_table,
        feed_table,
        f"WHEN {change_condition} THEN 'updated'",
        lookup_table,
    )


CLEAN_CUSTOMERS = cleaned_customers_sql("cliente_novedades")

LOAD_CUSTOMERS = merged_customers_sql("cliente", "cliente_novedades")

UPDATE_CHANGED_CUSTOMERS = (
    f"SELECT * FROM ({LOAD_CUSTOMERS}) WHERE accion <> 'inserted'"
)

_ANY_COLUMN_CHANGED = " OR ".join(
    f"{_comparison_value_sql('o', name)} IS DISTINCT FROM {_comparison_value_sql('n', name)}"
    for name in _TRACKED_COLUMNS
)
LOAD_CUSTOMERS_NULL_SAFE = _merge_sql(
    "cliente",
    "cliente_novedades",
    f"WHEN n.idcliente IS NOT NULL AND ({_ANY_COLUMN_CHANGED}) THEN 'updated'",
)

CLOSE_MISSING_CUSTOMERS = """
SELECT * REPLACE (1::TINYINT AS marca_baja, DATE '2021-01-02' AS fecha_ultima_modificacion,
    'etl' AS usuario_ultima_modificacion)
FROM cliente c
WHERE c.marca_baja IS DISTINCT FROM 1
    AND NOT EXISTS (SELECT 1 FROM cliente_novedades WHERE id = c.idcliente)
"""

UPSERT_CUSTOMERS_BY_DATE = _merge_sql(
    "cliente",
    "cliente_novedades",
    """WHEN n.fecha_ultima_modificacion > o.fecha_ultima_modificacion THEN 'updated'
       WHEN n.fecha_ultima_modificacion < o.fecha_ultima_modificacion THEN 'stale'""",
)

CHANGED_CUSTOMERS = f"WITH n AS ({CLEAN_CUSTOMERS})" + " UNION ALL ".join(f"""
    SELECT idcliente, '{name}' AS column_name, o.{name}::VARCHAR AS old_value,
        n.{name}::VARCHAR AS new_value, o.{name} IS NOT NULL AND n.{name} IS NOT NULL AS noticed
    FROM cliente o JOIN n USING (idcliente)
    WHERE {_comparison_value_sql("o", name)} IS DISTINCT FROM {_comparison_value_sql("n", name)}
    """ for name in _TRACKED_COLUMNS)

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in CUSTOMERS
)
SNAPSHOT_DIFF_CUSTOMERS = f"""
SELECT coalesce(o.idcliente, n.idcliente) AS idcliente,
    CASE WHEN o.idcliente IS NULL THEN 'inserted' WHEN n.idcliente IS NULL THEN 'deleted'
         ELSE 'updated' END AS change_type,
    CASE WHEN o.idcliente = n.idcliente THEN concat_ws(',', {_CHANGED_COLUMN_NAMES}) END
        AS changed_columns
FROM cliente o FULL JOIN ({CLEAN_CUSTOMERS}) n ON o.idcliente = n.idcliente
WHERE concat_ws(',', {_CHANGED_COLUMN_NAMES}) <> ''
"""

UNMATCHED_LOCALITIES = f"""
SELECT linea, id, {_fill_blank_sql("provincia")} AS provincia, {_fill_blank_sql("localidad")} AS localidad
FROM cliente_novedades f
WHERE NOT EXISTS (SELECT 1 FROM aux_localidad a WHERE a.idlocalidad IS NOT NULL AND {_LOCALITY_JOIN_CONDITION})
"""

_UNMATCHED_LOCALITY_COUNTS = f"""
SELECT {_normalize_text_sql("u.provincia")} AS provincia, {_normalize_text_sql("u.localidad")} AS localidad,
    count(*) AS n_rows
FROM ({UNMATCHED_LOCALITIES}) u GROUP BY 1, 2
"""

REGISTER_NEW_LOCALITIES = f"""
WITH ids AS (SELECT idlocalidad FROM localidad UNION ALL SELECT idlocalidad FROM aux_localidad)
SELECT (SELECT coalesce(max(idlocalidad), 0) FROM ids)
        + row_number() OVER (ORDER BY provincia, localidad) AS idlocalidad,
    provincia AS provincia_original, localidad AS localidad_original, n_rows
FROM ({_UNMATCHED_LOCALITY_COUNTS})
"""

# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
SUGGEST_LOCALITIES = f"""
WITH places AS ({_UNMATCHED_LOCALITY_COUNTS}),
known AS (
    SELECT {_normalize_text_sql("provincia_original")} AS p, {_normalize_text_sql("localidad_original")} AS l, idlocalidad
    FROM aux_localidad WHERE idlocalidad IS NOT NULL
),
pairs AS (
    SELECT *,
        array_to_string(list_distinct(string_split(provincia || localidad || p || l, '')), '')
            AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM places JOIN known
        ON abs(length(provincia) - length(p)) + abs(length(localidad) - length(l)) <= 2
),
nearest AS (
    SELECT provincia, localidad, idlocalidad,
        levenshtein(translate(provincia, used, bytes), translate(p, used, bytes))
        + levenshtein(translate(localidad, used, bytes), translate(l, used, bytes)) AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY provincia, localidad ORDER BY distance, idlocalidad) = 1
)
SELECT provincia, localidad, n_rows, idlocalidad, distance::INT AS distance
FROM places LEFT JOIN nearest USING (provincia, localidad)
"""

ACCEPT_LOCALITY_SUGGESTIONS = f"""
SELECT provincia AS provincia_original, localidad AS localidad_original, idlocalidad
FROM ({SUGGEST_LOCALITIES}) WHERE idlocalidad IS NOT NULL
"""

IMPUTE_COORDINATES = """
SELECT idcliente, idlocalidad,
    if(c.latitud = 0, coalesce(l.latitud, c.latitud), c.latitud) AS latitud,
    if(c.longitud = 0, coalesce(l.longitud, c.longitud), c.longitud) AS longitud,
    coalesce((c.latitud = 0 AND l.latitud <> 0) OR (c.longitud = 0 AND l.longitud <> 0), false)
        AS imputed
FROM cliente c LEFT JOIN localidad l USING (idlocalidad)
"""

DUPLICATE_CUSTOMER_CLUSTERS = f"""
WITH RECURSIVE traits AS (
    SELECT idcliente, regexp_replace(telefono, '[^0-9]', '', 'g') AS phone,
        {_normalize_text_sql("nombre_y_apellido")} AS person, {_normalize_text_sql("domicilio")} AS address
    FROM cliente
),
links(a, b) AS (
    SELECT idcliente, min(idcliente) OVER (PARTITION BY phone) FROM traits WHERE length(phone) >= 7
    UNION
    SELECT idcliente, min(idcliente) OVER (PARTITION BY person, address) FROM traits
    WHERE person NOT IN ('', 'sin dato') AND address NOT IN ('', 'sin dato')
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(idcliente, origin) AS (
    SELECT idcliente, idcliente FROM cliente
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = idcliente WHERE origin < b
)
SELECT idcliente, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY idcliente
"""

CUSTOMER_TENURE_MONTHS = """
SELECT idcliente, fecha_alta,
    (date_diff('month', fecha_alta, DATE '2021-02-28')
        - (fecha_alta <= DATE '2021-02-28' AND day(fecha_alta) > 28)::INT
        + (fecha_alta > DATE '2021-02-28' AND day(fecha_alta) < 28)::INT)::INT AS meses
FROM cliente
"""

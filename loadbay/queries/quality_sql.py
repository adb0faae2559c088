"""DuckDB reference SQL for the ``quality`` queries."""

from loadbay.schemas import CUSTOMER_FEED_LENGTHS, SALES_FEED_LENGTHS


def _constraint_checks_sql(
    table: str, key: str, date_columns: list[str], max_lengths: dict[str, int]
) -> list[str]:
    checks = [
        ("not_null", name, f"count(*) - count({name})") for name in (key, *date_columns)
    ]
    checks.append(("unique", key, f"count({key}) - count(DISTINCT {key})"))
    for name, limit in max_lengths.items():
        checks.append(
            ("max_length", name, f"count(*) FILTER (length({name}) > {limit})")
        )
    return [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, '{name}' AS column_name,
            count(*) AS n_rows, {violations} AS n_violations FROM {table}"""
        for rule, name, violations in checks
    ]


CHECK_CONSTRAINTS = " UNION ALL ".join(
    _constraint_checks_sql(
        "venta_novedades", "idventa", ["fecha", "fecha_entrega"], SALES_FEED_LENGTHS
    )
    + _constraint_checks_sql(
        "cliente_novedades",
        "id",
        ["fecha_alta", "fecha_ultima_modificacion"],
        CUSTOMER_FEED_LENGTHS,
    )
)

FIND_ORPHANS = """
WITH s AS (
    SELECT idventa, fecha, idcliente, idproducto, idsucursal, idempleado FROM venta_novedades
)
SELECT 'cliente' AS missing_from, * FROM s
WHERE idcliente IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cliente c WHERE c.idcliente = s.idcliente)
    AND NOT EXISTS (SELECT 1 FROM cliente_novedades c WHERE c.id = s.idcliente)
UNION ALL
SELECT 'producto', * FROM s
WHERE idproducto IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM producto p WHERE p.idproducto = s.idproducto)
UNION ALL
SELECT 'empleado', * FROM s
WHERE idsucursal IS NOT NULL AND idempleado IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM empleado e WHERE e.idsucursal = s.idsucursal AND e.codigoempleado = s.idempleado)
"""

FAILED_SCREENS = r"""
SELECT *, list_sort(list_distinct([
    CASE WHEN idventa IS NULL THEN 'idventa_null' END,
    CASE WHEN idcliente IS NULL THEN 'idcliente_null' END,
    CASE WHEN idcanal NOT IN (1, 2, 3) THEN 'idcanal_value' END,
    if(regexp_full_match(precio, '\d+(\.\d+)?'), NULL, 'precio_pattern'),
    if(regexp_full_match(replace(cantidad, chr(13), ''), '\d+'), NULL, 'cantidad_pattern'),
    CASE WHEN fecha_entrega - fecha NOT BETWEEN 0 AND 30 THEN 'entrega_range' END
])) AS failed
FROM venta_novedades
"""

ERROR_EVENTS = f"""
SELECT row_number() OVER (
    ORDER BY fecha_archivo, idventa NULLS FIRST, screen, bad_value NULLS FIRST
) AS error_id, *
FROM (
    SELECT fecha_archivo, idventa, screen,
        CASE screen WHEN 'idcanal_value' THEN idcanal::VARCHAR WHEN 'precio_pattern' THEN precio
            WHEN 'cantidad_pattern' THEN cantidad
            WHEN 'entrega_range' THEN (fecha_entrega - fecha)::VARCHAR END AS bad_value
    FROM (SELECT *, unnest(failed) AS screen FROM ({FAILED_SCREENS}))
)
"""

# The audit dimension without its surrogate key, whose values are arbitrary.
AUDIT_OUTCOMES = f"""
SELECT fecha_archivo, coalesce(array_to_string(failed, ','), '') AS failed_screens,
    len(failed)::INT AS n_errors, count(*) AS n_facts
FROM ({FAILED_SCREENS}) GROUP BY ALL
"""

BRANCH_QUALITY_SCORECARD = f"""
WITH sales AS (SELECT date_trunc('month', fecha)::DATE AS mes, * FROM ({FAILED_SCREENS})),
tallies AS (
    SELECT mes, idsucursal, screen, count(*) AS n
    FROM (SELECT mes, idsucursal, unnest(failed) AS screen FROM sales) GROUP BY ALL
),
branches AS (
    SELECT mes, idsucursal, count(*) AS n_rows, count(*) FILTER (len(failed) > 0) AS n_failing,
        sum(len(failed))::BIGINT AS n_errors
    FROM sales GROUP BY ALL
)
SELECT *, n_failing / n_rows AS failing_share,
    (SELECT first(screen ORDER BY n DESC, screen) FROM tallies t
     WHERE t.mes = b.mes AND t.idsucursal IS NOT DISTINCT FROM b.idsucursal) AS worst_screen
FROM branches b
"""

MISSING_LOAD_DAYS = """
SELECT *, (last_day - first_day + 1)::INT AS n_days,
    (SELECT count(*) FROM venta_novedades f
     WHERE f.idsucursal = g.idsucursal AND f.fecha BETWEEN first_day AND last_day) AS feed_rows
FROM (
    SELECT idsucursal, fecha + 1 AS first_day,
        lead(fecha) OVER (PARTITION BY idsucursal ORDER BY fecha) - 1 AS last_day
    FROM venta WHERE idsucursal IS NOT NULL
    QUALIFY first_day <= last_day
) g
"""

DAILY_VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM venta
),
counts AS (
    SELECT fecha, count(v.fecha) AS n FROM calendar LEFT JOIN venta v USING (fecha) GROUP BY 1
),
compared AS (
    SELECT d.fecha, d.n, sum(e.n) AS total, 8 * d.n - sum(e.n) AS gap,
        8 * sum(e.n * e.n) - sum(e.n) * sum(e.n) AS spread
    FROM counts d JOIN counts e ON d.fecha - e.fecha IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2 HAVING count(*) = 8
)
SELECT fecha, n AS n_rows, total / 8 AS usual_mean, sqrt(spread) / 8 AS usual_stddev,
    CASE WHEN gap * gap <= 9 * spread THEN 'normal' WHEN gap > 0 THEN 'high' ELSE 'low' END
        AS verdict
FROM compared
"""

PRODUCT_STATISTICS = """
SELECT idproducto, count(*) AS n_rows, avg(precio) AS precio_mean,
    stddev_pop(precio) AS precio_stddev, avg(cantidad) AS cantidad_mean,
    stddev_pop(cantidad) AS cantidad_stddev
FROM venta GROUP BY 1
"""

QUARTILE_OUTLIERS = """
WITH quartiles AS (
    SELECT idproducto, year(fecha) AS anio,
        list(precio ORDER BY precio)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(precio ORDER BY precio)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM venta GROUP BY 1, 2
)
SELECT idventa, fecha, v.idproducto, precio, outlier, q1, q3
FROM venta v JOIN quartiles q ON v.idproducto = q.idproducto AND year(fecha) = anio
WHERE 2 * (q1 - precio) > 3 * (q3 - q1) OR 2 * (precio - q3) > 3 * (q3 - q1)
"""

ITERATIVE_SIGMA_CLIPPING = """
WITH RECURSIVE passes(idproducto, n_rounds, n_rows, kept) AS (
    SELECT idproducto, 0, count(*), list(cantidad::HUGEINT)
    FROM venta WHERE idproducto IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT idproducto, n_rounds + 1, n_rows, survivors
    FROM (
        SELECT *, [x FOR x IN kept IF x >= 0
            AND (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)] AS survivors
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS total,
                list_sum([x * x FOR x IN kept]) AS squares
            FROM passes
        )
    )
    WHERE len(survivors) < n
)
SELECT idproducto, n_rounds, n_rows - len(kept) AS n_removed, len(kept) AS n_kept,
    list_avg(kept) AS cantidad_mean, list_stddev_pop(kept) AS cantidad_stddev
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY idproducto)
"""

"""Reference SQL for the reporting jobs, in DuckDB's dialect.

Each constant states what one job returns as plain SQL over the project
tables registered as views under their own names (``obligaciones``,
``pagos``, ``telefonos``). The test suite runs them in DuckDB on the same
Parquet files and compares the rows with the Spark jobs. The SQL is written
for clarity, not speed; the Spark jobs are the ones meant to scale.
"""

from __future__ import annotations


def _amount(c: str) -> str:
    cleaned = f"translate({c}, ',$ .', '.')"
    return (f"TRY_CAST(CASE WHEN regexp_full_match({cleaned}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN {cleaned} END AS DECIMAL(18,2))")


def _canon(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+') "
            f"THEN regexp_replace({c}, '^0+([0-9])', '\\1') ELSE {c} END")


def _band(d: str) -> str:
    parts = [f"WHEN {d} = 0 THEN 'AL DIA'"]
    parts += [f"WHEN {d} < {b} THEN 'MENOS {b}'" for b in (30, 60, 90, 120, 180, 360, 540)]
    return "CASE " + " ".join(parts) + " ELSE 'MAS DE 540' END"


def _compliance(t: str, m: str) -> str:
    return (f"CASE WHEN {m} IS NULL OR {m} = 0 THEN 'NO CUMPLE' "
            f"WHEN ({m} > 0 AND {t} > {m}) OR ({m} < 0 AND {t} < {m}) THEN 'CUMPLE TOTAL' "
            f"WHEN ({m} > 0 AND {t} >= 0.7 * {m} AND {t} <= {m}) "
            f"OR ({m} < 0 AND {t} <= 0.7 * {m} AND {t} >= {m}) THEN 'CUMPLE PARCIAL' "
            f"ELSE 'NO CUMPLE' END")


def _agreement(c: str) -> str:
    return f"CASE WHEN TRY_CAST({c} AS DECIMAL(38,10)) = 1 THEN 'CON_ACUERDO' ELSE 'SIN_ACUERDO' END"


def _phone_type(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '7[0-5][0-9]{{8}}') THEN 'CELULAR' "
            f"WHEN regexp_full_match({c}, '[1-5][0-9]{{6}}') THEN 'FIJO' END")


_TOTALS = f"""
approved AS (
  SELECT {_canon('cuenta')} AS cuenta, {_amount('pagos')} AS amount
  FROM pagos WHERE estado_pago = 'APROBADO' AND cuenta IS NOT NULL
),
totals AS (
  SELECT cuenta, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total_pagos,
         CAST(COUNT(amount) AS BIGINT) AS num_pagos
  FROM approved GROUP BY cuenta
)"""

_ROWS = f"""{_TOTALS},
ob AS (
  SELECT {_canon('identificacion')} AS identificacion, obligacion,
         {_amount('saldo_capital_mes')} AS saldo_capital_mes, {_amount('pago_minimo')} AS pago_minimo,
         {_amount('dias_mora')} AS dias_mora, estado_cliente, producto, observaciones,
         NULLIF(regexp_extract(obligacion, '[0-9]+'), '') AS obligacion_num
  FROM obligaciones
),
rows AS (
  SELECT ob.*, COALESCE(t.total_pagos, CAST(0 AS DECIMAL(28,2))) AS total_pagos,
         COALESCE(t.num_pagos, CAST(0 AS BIGINT)) AS num_pagos,
         {_compliance('COALESCE(t.total_pagos, 0)', 'ob.pago_minimo')} AS cumple_pago_minimo,
         {_band('ob.dias_mora')} AS rango_dias_mora,
         {_agreement('ob.estado_cliente')} AS estado_origen
  FROM ob LEFT JOIN totals t ON ob.obligacion_num = t.cuenta
)"""

_PORTFOLIO = f"""
portfolio AS (
  SELECT identificacion, CAST(COUNT(*) AS BIGINT) AS filas,
         CAST(COUNT(DISTINCT obligacion) + MAX(CASE WHEN obligacion IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS productos,
         CAST(COALESCE(SUM(saldo_capital_mes), 0) AS DECIMAL(28,2)) AS saldo_total_cliente,
         MAX(dias_mora) AS max_dias_mora
  FROM ob WHERE identificacion IS NOT NULL GROUP BY identificacion
),
customers AS (
  SELECT identificacion, filas, productos,
         CASE WHEN productos = 1 THEN 'MONOPRODUCTO' ELSE 'MULTIPRODUCTO' END AS tipo_cliente,
         saldo_total_cliente, max_dias_mora, {_band('max_dias_mora')} AS rango_mora_cliente
  FROM portfolio
)"""

_PHONES = f"""
classified AS (
  SELECT {_canon('identificacion')} AS identificacion, telefono_1, fuente,
         NULLIF(regexp_replace(telefono_1, '[^0-9]', '', 'g'), '') AS telefono_limpio
  FROM telefonos
),
valid AS (
  SELECT identificacion, telefono_1, fuente, telefono_limpio, {_phone_type('telefono_limpio')} AS tipo_telefono
  FROM classified
  WHERE identificacion IS NOT NULL AND {_phone_type('telefono_limpio')} IS NOT NULL
),
slots AS (
  SELECT identificacion, tipo_telefono, telefono_limpio,
         CAST(row_number() OVER (PARTITION BY identificacion, tipo_telefono ORDER BY telefono_limpio) AS INTEGER) AS n
  FROM valid
),
two_slots AS (
  SELECT identificacion,
         MAX(CASE WHEN tipo_telefono = 'CELULAR' AND n = 1 THEN telefono_limpio END) AS celular_1,
         MAX(CASE WHEN tipo_telefono = 'CELULAR' AND n = 2 THEN telefono_limpio END) AS celular_2,
         MAX(CASE WHEN tipo_telefono = 'FIJO' AND n = 1 THEN telefono_limpio END) AS fijo_1,
         MAX(CASE WHEN tipo_telefono = 'FIJO' AND n = 2 THEN telefono_limpio END) AS fijo_2
  FROM slots GROUP BY identificacion
)"""

PAYMENT_TOTALS_PER_ACCOUNT_SQL = f"WITH {_TOTALS} SELECT cuenta, total_pagos, num_pagos FROM totals"

OBLIGATION_PAYMENTS_SQL = f"""WITH {_ROWS}
SELECT identificacion, obligacion, obligacion_num, total_pagos, num_pagos FROM rows"""

MINIMUM_PAYMENT_COMPLIANCE_SQL = f"""WITH {_ROWS}
SELECT identificacion, obligacion, obligacion_num, pago_minimo, total_pagos, cumple_pago_minimo FROM rows"""

COMPLIANCE_SUMMARY_SQL = f"""WITH {_ROWS}
SELECT cumple_pago_minimo, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(SUM(total_pagos) AS DECIMAL(38,2)) AS total_pagos
FROM rows GROUP BY cumple_pago_minimo"""

AGREEMENT_SUMMARY_SQL = f"""WITH {_ROWS}
SELECT estado_origen, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(COUNT(*) FILTER (WHERE num_pagos > 0) AS BIGINT) AS con_pago,
       CAST(SUM(total_pagos) AS DECIMAL(38,2)) AS total_pagos
FROM rows GROUP BY estado_origen"""

COMPLIANCE_BY_BAND_SQL = f"""WITH {_ROWS}
SELECT rango_dias_mora, cumple_pago_minimo, CAST(COUNT(*) AS BIGINT) AS filas
FROM rows GROUP BY rango_dias_mora, cumple_pago_minimo"""

PAID_SHARE_BY_BAND_SQL = f"""WITH {_ROWS}
SELECT rango_dias_mora, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(COUNT(*) FILTER (WHERE num_pagos > 0) AS BIGINT) AS con_pago,
       CAST(COUNT(*) FILTER (WHERE num_pagos > 0) AS DOUBLE) / COUNT(*) AS proporcion
FROM rows GROUP BY rango_dias_mora"""

LABEL_DISTRIBUTION_SQL = f"""WITH {_ROWS},
labelled AS (SELECT CASE WHEN num_pagos > 0 THEN 1 ELSE 0 END AS target_pago FROM rows)
SELECT CAST(target_pago AS INTEGER) AS target_pago, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM labelled) AS proporcion
FROM labelled GROUP BY target_pago"""

KEY_COVERAGE_SQL = f"""WITH {_ROWS},
matched_accounts AS (SELECT t.* FROM totals t WHERE t.cuenta IN (SELECT obligacion_num FROM ob WHERE obligacion_num IS NOT NULL))
SELECT CAST((SELECT COUNT(*) FROM ob) AS BIGINT) AS filas,
       CAST((SELECT COUNT(obligacion_num) FROM ob) AS BIGINT) AS con_clave,
       CAST((SELECT COUNT(*) FROM ob WHERE obligacion_num IN (SELECT cuenta FROM totals)) AS BIGINT) AS con_cuenta,
       CAST((SELECT COUNT(*) FROM ob) - (SELECT COUNT(*) FROM ob WHERE obligacion_num IN (SELECT cuenta FROM totals)) AS BIGINT) AS sin_cuenta,
       CAST((SELECT COUNT(*) FROM totals) AS BIGINT) AS cuentas,
       CAST((SELECT COUNT(*) FROM matched_accounts) AS BIGINT) AS cuentas_con_obligacion,
       CAST((SELECT COUNT(*) FROM totals) - (SELECT COUNT(*) FROM matched_accounts) AS BIGINT) AS cuentas_huerfanas,
       CAST(COALESCE((SELECT SUM(total_pagos) FROM totals WHERE cuenta NOT IN (SELECT cuenta FROM matched_accounts)), 0)
            AS DECIMAL(38,2)) AS total_huerfano"""

ORPHAN_PAYMENTS_SQL = f"""WITH {_ROWS}
SELECT cuenta, total_pagos, num_pagos FROM totals
WHERE cuenta NOT IN (SELECT obligacion_num FROM ob WHERE obligacion_num IS NOT NULL)"""

PAYMENT_STATUS_COUNTS_SQL = """
SELECT estado_pago, CAST(COUNT(*) AS BIGINT) AS filas FROM pagos GROUP BY estado_pago"""


def _unparsed(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS tabla, '{column}' AS columna, CAST(COUNT(*) AS BIGINT) AS filas, "
            f"CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS nulos, "
            f"CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {_amount(column)} IS NULL) AS BIGINT) "
            f"AS no_numericos FROM {table}")


UNPARSED_AMOUNTS_SQL = " UNION ALL ".join([
    _unparsed("obligaciones", "saldo_capital_mes"),
    _unparsed("obligaciones", "pago_minimo"),
    _unparsed("obligaciones", "dias_mora"),
    _unparsed("pagos", "pagos"),
])

CUSTOMER_PORTFOLIO_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}
SELECT identificacion, filas, productos, tipo_cliente, saldo_total_cliente, max_dias_mora,
       rango_mora_cliente FROM customers"""

CUSTOMER_TYPE_COUNTS_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}
SELECT tipo_cliente, CAST(COUNT(*) AS BIGINT) AS clientes FROM customers GROUP BY tipo_cliente"""

CUSTOMER_BAND_COUNTS_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}
SELECT rango_mora_cliente, CAST(COUNT(*) AS BIGINT) AS clientes,
       CAST(COALESCE(SUM(saldo_total_cliente), 0) AS DECIMAL(38,2)) AS saldo
FROM customers GROUP BY rango_mora_cliente"""

DELINQUENCY_BAND_COUNTS_SQL = f"""WITH {_ROWS}
SELECT rango_dias_mora, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(COALESCE(SUM(saldo_capital_mes), 0) AS DECIMAL(38,2)) AS saldo,
       CAST(COUNT(DISTINCT identificacion) AS BIGINT) AS clientes
FROM rows GROUP BY rango_dias_mora"""

CUSTOMER_PAYMENT_LABEL_SQL = f"""WITH {_ROWS}
SELECT identificacion, CAST(COUNT(*) AS BIGINT) AS filas, CAST(SUM(num_pagos) AS BIGINT) AS num_pagos,
       CAST(CASE WHEN SUM(num_pagos) > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_cliente
FROM rows WHERE identificacion IS NOT NULL GROUP BY identificacion"""

CUSTOMERS_WITHOUT_PHONE_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}, {_PHONES}
SELECT identificacion, filas, saldo_total_cliente FROM customers
WHERE identificacion NOT IN (SELECT identificacion FROM valid)"""

VALID_PHONES_SQL = f"""WITH {_PHONES}
SELECT identificacion, telefono_1, fuente, telefono_limpio, tipo_telefono FROM valid"""

PHONE_SLOTS_SQL = f"""WITH {_PHONES}
SELECT identificacion, tipo_telefono, telefono_limpio, n, lower(tipo_telefono) || '_' || n AS slot FROM slots"""

PHONES_TWO_SLOTS_SQL = f"""WITH {_PHONES}
SELECT identificacion, celular_1, celular_2, fijo_1, fijo_2 FROM two_slots"""

PHONE_TYPE_COUNTS_SQL = f"""WITH {_PHONES},
kinds AS (SELECT * FROM (VALUES ('CELULAR'), ('FIJO'), ('INVALIDO')) k(tipo)),
typed AS (SELECT COALESCE({_phone_type('telefono_limpio')}, 'INVALIDO') AS tipo FROM classified)
SELECT k.tipo, CAST(COUNT(t.tipo) AS BIGINT) AS filas
FROM kinds k LEFT JOIN typed t ON k.tipo = t.tipo GROUP BY k.tipo"""

ENRICH_OBLIGATIONS_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}, {_PHONES}
SELECT r.identificacion, r.obligacion, r.saldo_capital_mes, r.pago_minimo, r.dias_mora,
       r.estado_cliente, r.producto, r.observaciones, r.obligacion_num, r.total_pagos, r.num_pagos,
       p.celular_1, p.celular_2, p.fijo_1, p.fijo_2,
       COALESCE(c.tipo_cliente, 'MULTIPRODUCTO') AS tipo_cliente, r.estado_origen,
       c.saldo_total_cliente, r.rango_dias_mora,
       COALESCE(c.rango_mora_cliente, 'MAS DE 540') AS rango_mora_cliente, r.cumple_pago_minimo
FROM rows r
LEFT JOIN two_slots p ON r.identificacion = p.identificacion
LEFT JOIN customers c ON r.identificacion = c.identificacion"""

CONTACTABILITY_BY_BAND_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}, {_PHONES},
contact AS (
  SELECT identificacion, MAX(CASE WHEN tipo_telefono = 'CELULAR' THEN 1 ELSE 0 END) AS m,
         MAX(CASE WHEN tipo_telefono = 'FIJO' THEN 1 ELSE 0 END) AS f
  FROM valid GROUP BY identificacion
),
joined AS (
  SELECT c.rango_mora_cliente, c.saldo_total_cliente, COALESCE(k.m, 0) AS m, COALESCE(k.f, 0) AS f
  FROM customers c LEFT JOIN contact k ON c.identificacion = k.identificacion
)
SELECT rango_mora_cliente, CAST(COUNT(*) AS BIGINT) AS clientes,
       CAST(COUNT(*) FILTER (WHERE m = 1) AS BIGINT) AS con_celular,
       CAST(COUNT(*) FILTER (WHERE m = 0 AND f = 1) AS BIGINT) AS solo_fijo,
       CAST(COUNT(*) FILTER (WHERE m = 0 AND f = 0) AS BIGINT) AS sin_telefono,
       CAST(COALESCE(SUM(saldo_total_cliente) FILTER (WHERE m = 0 AND f = 0), 0) AS DECIMAL(38,2))
         AS saldo_sin_telefono
FROM joined GROUP BY rango_mora_cliente"""

COLLECTION_WORKLIST_SQL = f"""WITH {_ROWS}, {_PORTFOLIO}, {_PHONES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rango_mora_cliente
                               ORDER BY saldo_total_cliente DESC, identificacion) AS posicion
  FROM customers
)
SELECT r.rango_mora_cliente, CAST(r.posicion AS INTEGER) AS posicion, r.identificacion,
       r.saldo_total_cliente, r.max_dias_mora, r.productos, p.celular_1, p.fijo_1
FROM ranked r LEFT JOIN two_slots p ON r.identificacion = p.identificacion
WHERE r.posicion <= 50"""

_CUTS = f"""
cuts AS (
  SELECT fecha_corte, {_canon('identificacion')} AS identificacion, obligacion,
         NULLIF(regexp_extract(obligacion, '[0-9]+'), '') AS obligacion_num,
         {_amount('saldo_capital_mes')} AS saldo_capital_mes, {_amount('pago_minimo')} AS pago_minimo,
         {_amount('dias_mora')} AS dias_mora
  FROM cortes_mensuales
),
dates AS (
  SELECT fecha_corte, LAG(fecha_corte) OVER (ORDER BY fecha_corte) AS anterior,
         LEAD(fecha_corte) OVER (ORDER BY fecha_corte) AS siguiente
  FROM (SELECT DISTINCT fecha_corte FROM cortes_mensuales)
),
paid AS (
  SELECT * FROM (
    SELECT {_canon('cuenta')} AS cuenta, {_amount('pagos')} AS importe, CAST(fecha_pago AS DATE) AS dia,
           CAST(cargado_en AS DATE) AS cargado
    FROM pagos WHERE estado_pago = 'APROBADO' AND cuenta IS NOT NULL AND fecha_pago IS NOT NULL
  ) WHERE importe IS NOT NULL
)"""

BALANCE_ROLLFORWARD_SQL = f"""
WITH {_CUTS},
balances AS (
  SELECT fecha_corte, obligacion_num, SUM(COALESCE(saldo_capital_mes, 0)) AS saldo FROM cuts GROUP BY ALL
),
steps AS (
  SELECT d.anterior, d.fecha_corte, o.obligacion_num, a.saldo AS antes, b.saldo AS ahora
  FROM dates d CROSS JOIN (SELECT DISTINCT obligacion_num FROM cuts) o
  LEFT JOIN balances a ON a.fecha_corte = d.anterior AND a.obligacion_num IS NOT DISTINCT FROM o.obligacion_num
  LEFT JOIN balances b ON b.fecha_corte = d.fecha_corte AND b.obligacion_num IS NOT DISTINCT FROM o.obligacion_num
  WHERE d.anterior IS NOT NULL
)
SELECT anterior AS fecha_anterior, fecha_corte, COALESCE(SUM(antes), 0) AS saldo_anterior,
       COALESCE(SUM(ahora) FILTER (antes IS NULL), 0) AS saldo_nuevas,
       COALESCE(SUM(antes) FILTER (ahora IS NULL), 0) AS saldo_retiradas,
       COALESCE(SUM(ahora - antes) FILTER (ahora > antes), 0) AS aumentos,
       COALESCE(SUM(antes - ahora) FILTER (ahora < antes), 0) AS disminuciones,
       COALESCE(SUM(ahora), 0) AS saldo_actual,
       (SELECT COALESCE(SUM(importe), 0) FROM paid p
        WHERE p.dia > steps.anterior AND p.dia <= steps.fecha_corte
          AND p.cuenta IN (SELECT obligacion_num FROM cuts c WHERE c.fecha_corte = steps.anterior
                           AND obligacion_num IS NOT NULL)) AS pagado
FROM steps GROUP BY anterior, fecha_corte"""

MONTHLY_FEATURES_SQL = f"""
WITH {_CUTS},
customers AS (
  SELECT fecha_corte, identificacion, COALESCE(SUM(saldo_capital_mes), 0) AS saldo_total_cliente
  FROM cuts WHERE identificacion IS NOT NULL GROUP BY ALL
),
history AS (
  SELECT d.fecha_corte, p.cuenta,
         SUM(importe) FILTER (known AND dia >= d.fecha_corte - 29) AS pagado_30d,
         COUNT(DISTINCT dia) FILTER (known AND dia >= d.fecha_corte - 29) AS dias_con_pago_30d,
         SUM(importe) FILTER (known) AS pagado_90d, COUNT(DISTINCT dia) FILTER (known) AS dias_con_pago_90d,
         BOOL_OR(dia > d.fecha_corte AND dia <= d.siguiente) AS paid_next
  FROM dates d CROSS JOIN paid p,
       LATERAL (SELECT dia BETWEEN d.fecha_corte - 89 AND d.fecha_corte AND cargado <= d.fecha_corte AS known)
  GROUP BY ALL
)
SELECT c.fecha_corte, c.identificacion, c.obligacion, c.obligacion_num, c.saldo_capital_mes, c.pago_minimo,
       c.dias_mora, s.saldo_total_cliente, COALESCE(pagado_30d, 0) AS pagado_30d,
       COALESCE(dias_con_pago_30d, 0) AS dias_con_pago_30d, COALESCE(pagado_90d, 0) AS pagado_90d,
       COALESCE(dias_con_pago_90d, 0) AS dias_con_pago_90d,
       CASE WHEN d.siguiente IS NOT NULL THEN CAST(COALESCE(paid_next, false) AS INTEGER) END AS target_pago
FROM cuts c JOIN dates d USING (fecha_corte)
LEFT JOIN customers s ON s.fecha_corte = c.fecha_corte AND s.identificacion = c.identificacion
LEFT JOIN history h ON h.fecha_corte = c.fecha_corte AND h.cuenta = c.obligacion_num"""


_ATTEMPTS = f"""
attempts AS (
  SELECT id_pago, {_canon('cuenta')} AS cuenta, {_amount('pagos')} AS monto, fecha_pago FROM (
    SELECT *, row_number() OVER (PARTITION BY id_pago ORDER BY cargado_en DESC) AS version FROM pagos
  ) WHERE version = 1 AND estado_pago = 'APROBADO'
)"""

PAYMENT_ALLOCATION_SQL = f"""
WITH {_ATTEMPTS}, {_ROWS.lstrip()},
debts AS (
  SELECT identificacion, obligacion_num, SUM(COALESCE(saldo_capital_mes, 0)) AS debe, MAX(dias_mora) AS dias_mora
  FROM ob WHERE identificacion IS NOT NULL AND obligacion_num IS NOT NULL GROUP BY ALL
),
owners AS (SELECT obligacion_num AS cuenta, MIN(identificacion) AS identificacion FROM debts GROUP BY ALL),
paid AS (
  SELECT identificacion, id_pago, monto, SUM(monto) OVER (
    PARTITION BY identificacion ORDER BY fecha_pago NULLS LAST, id_pago ROWS UNBOUNDED PRECEDING) AS hasta
  FROM attempts JOIN owners USING (cuenta) WHERE monto > 0
),
owed AS (
  SELECT identificacion, obligacion_num, debe, SUM(debe) OVER (
    PARTITION BY identificacion ORDER BY dias_mora DESC NULLS LAST, obligacion_num ROWS UNBOUNDED PRECEDING) AS hasta
  FROM debts WHERE debe > 0
)
SELECT p.id_pago, p.identificacion, d.obligacion_num,
       CAST(LEAST(p.hasta, d.hasta) - GREATEST(p.hasta - monto, d.hasta - debe) AS DECIMAL(28,2)) AS asignado
FROM paid p JOIN owed d ON p.identificacion = d.identificacion
 AND p.hasta - monto < d.hasta AND d.hasta - debe < p.hasta"""

PAYMENT_ASOF_SNAPSHOT_SQL = f"""
WITH {_ATTEMPTS}, {_CUTS},
states AS (
  SELECT obligacion_num, fecha_corte, SUM(COALESCE(saldo_capital_mes, 0)) AS saldo, MAX(dias_mora) AS dias_mora
  FROM cuts WHERE obligacion_num IS NOT NULL GROUP BY ALL
)
SELECT a.id_pago, a.cuenta, a.monto, a.fecha_pago, s.fecha_corte,
       CASE WHEN s.fecha_corte IS NOT NULL THEN {_band('s.dias_mora')} END AS rango_dias_mora,
       CAST(s.saldo AS DECIMAL(28,2)) AS saldo
FROM attempts a LEFT JOIN states s ON s.obligacion_num = a.cuenta AND s.fecha_corte = (
  SELECT MAX(e.fecha_corte) FROM states e
  WHERE e.obligacion_num = a.cuenta AND e.fecha_corte < CAST(a.fecha_pago AS DATE))"""

REPEATED_CHARGES_SQL = f"""
WITH {_ATTEMPTS},
marked AS (
  SELECT *, COALESCE(fecha_pago > LAG(fecha_pago) OVER w + INTERVAL 24 HOURS, true) AS empieza
  FROM attempts WHERE cuenta IS NOT NULL AND fecha_pago IS NOT NULL AND monto > 0
  WINDOW w AS (PARTITION BY cuenta, monto ORDER BY fecha_pago)
),
runs AS (
  SELECT *, COUNT(*) FILTER (empieza) OVER (PARTITION BY cuenta, monto ORDER BY fecha_pago, id_pago) AS serie
  FROM marked
)
SELECT cuenta, monto, MIN(fecha_pago) AS desde, MAX(fecha_pago) AS hasta, COUNT(*) AS cargos,
       CAST(monto * (COUNT(*) - 1) AS DECIMAL(38,2)) AS exceso
FROM runs GROUP BY cuenta, monto, serie HAVING COUNT(*) > 1"""

PAYMENT_STREAKS_SQL = f"""
WITH {_CUTS.replace('cortes_mensuales', '(SELECT DATE \'2000-01-01\' AS fecha_corte, * FROM obligaciones)')},
months AS (SELECT DISTINCT cuenta, year(dia) * 12 + month(dia) - 1 AS mes FROM paid),
runs AS (
  SELECT cuenta, COUNT(*) AS meses, MIN(mes) AS inicio, MAX(mes) AS fin FROM (
    SELECT *, mes - row_number() OVER (PARTITION BY cuenta ORDER BY mes) AS serie FROM months
  ) GROUP BY cuenta, serie
)
SELECT o.obligacion_num, CAST(COALESCE(SUM(meses), 0) AS INTEGER) AS meses_con_pago,
       CAST(COALESCE(MAX(meses), 0) AS INTEGER) AS racha_maxima,
       make_date(CAST(MAX({{'m': meses, 'i': inicio}}).i // 12 AS BIGINT),
                 CAST(MAX({{'m': meses, 'i': inicio}}).i % 12 + 1 AS BIGINT), 1) AS inicio_racha_maxima,
       CAST(COALESCE(MAX(meses) FILTER (fin = (SELECT MAX(mes) FROM months)), 0) AS INTEGER) AS racha_actual
FROM (SELECT DISTINCT obligacion_num FROM cuts WHERE obligacion_num IS NOT NULL) o
LEFT JOIN runs r ON r.cuenta = o.obligacion_num GROUP BY ALL"""

ROLLING_COLLECTIONS_SQL = f"""
WITH paid AS (
  SELECT canal, CAST(fecha_pago AS DATE) AS dia, {_amount('pagos')} AS monto
  FROM pagos WHERE estado_pago = 'APROBADO' AND fecha_pago IS NOT NULL
)
SELECT d.canal, d.dia, COUNT(*) AS pagos_30d, CAST(SUM(monto) AS DECIMAL(38,2)) AS total_30d,
       MEDIAN(CAST(monto AS DOUBLE)) AS mediana_30d
FROM (SELECT DISTINCT canal, dia FROM paid WHERE monto IS NOT NULL) d
JOIN paid p ON p.canal IS NOT DISTINCT FROM d.canal AND p.dia BETWEEN d.dia - 29 AND d.dia
WHERE monto IS NOT NULL GROUP BY ALL"""

HEAVY_ACCOUNTS_SQL = f"""
WITH {_TOTALS}
SELECT cuenta, total_pagos, num_pagos, CAST(total_pagos AS DOUBLE) / CAST(todo AS DOUBLE) AS participacion
FROM totals, (SELECT SUM(total_pagos) AS todo FROM totals) WHERE todo > 0 AND total_pagos * 1000 > todo"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_CUTS},
sides AS (
  SELECT d.anterior, d.fecha_corte, 1 AS signo, c.* EXCLUDE (fecha_corte)
  FROM cortes_mensuales c JOIN dates d ON d.fecha_corte = c.fecha_corte WHERE d.anterior IS NOT NULL
  UNION ALL BY NAME
  SELECT d.anterior, d.fecha_corte, -1 AS signo, c.* EXCLUDE (fecha_corte)
  FROM cortes_mensuales c JOIN dates d ON d.anterior = c.fecha_corte
),
marked AS (
  SELECT *, BOOL_OR(signo = 1) OVER w AS esta, BOOL_OR(signo = -1) OVER w AS estaba FROM sides
  WINDOW w AS (PARTITION BY fecha_corte, obligacion)
)
SELECT anterior AS fecha_anterior, fecha_corte,
       CASE WHEN NOT estaba THEN 'ALTA' WHEN NOT esta THEN 'BAJA' ELSE 'CAMBIO' END AS cambio,
       identificacion, obligacion, saldo_capital_mes, pago_minimo, dias_mora, estado_cliente, producto,
       CAST(SUM(signo) AS BIGINT) AS copias
FROM marked GROUP BY ALL HAVING SUM(signo) <> 0"""

BAND_FLOW_SETS_SQL = f"""
WITH {_CUTS},
bands AS (
  SELECT fecha_corte, identificacion, {_band('MAX(dias_mora)')} AS rango
  FROM cuts WHERE identificacion IS NOT NULL GROUP BY fecha_corte, identificacion
),
members AS (
  SELECT DISTINCT a.fecha_corte AS desde, b.fecha_corte AS hasta, rango, identificacion
  FROM dates a JOIN dates b ON a.fecha_corte <= b.fecha_corte
  JOIN bands c ON c.fecha_corte BETWEEN a.fecha_corte AND b.fecha_corte
),
pairs AS (
  SELECT a.desde, a.hasta, a.rango AS rango_a, b.rango AS rango_b
  FROM (SELECT DISTINCT desde, hasta, rango FROM members) a
  JOIN (SELECT DISTINCT desde, hasta, rango FROM members) b USING (desde, hasta) WHERE a.rango <> b.rango
)
SELECT p.desde, p.hasta, p.rango_a, p.rango_b, COUNT(*) AS clientes_a, COUNT(m.identificacion) AS en_ambos,
       COUNT(*) - COUNT(m.identificacion) AS solo_a
FROM pairs p JOIN members a ON a.desde = p.desde AND a.hasta = p.hasta AND a.rango = p.rango_a
LEFT JOIN members m ON m.desde = p.desde AND m.hasta = p.hasta AND m.rango = p.rango_b
 AND m.identificacion = a.identificacion
GROUP BY ALL"""

RECOVERY_CURVES_SQL = f"""
WITH {_CUTS},
states AS (
  SELECT obligacion_num, fecha_corte, SUM(COALESCE(saldo_capital_mes, 0)) AS saldo, MAX(dias_mora) AS dias_mora
  FROM cuts WHERE obligacion_num IS NOT NULL GROUP BY ALL
),
starts AS (
  SELECT obligacion_num, MIN(fecha_corte) AS cohorte, ARG_MIN(saldo, fecha_corte) AS saldo
  FROM states WHERE dias_mora > 0 GROUP BY ALL
),
cohorts AS (SELECT cohorte, COUNT(*) AS obligaciones, SUM(saldo) AS saldo FROM starts GROUP BY ALL),
recovered AS (
  SELECT cohorte, dia, SUM(importe) AS importe
  FROM starts JOIN paid ON cuenta = obligacion_num AND dia > cohorte GROUP BY ALL
)
SELECT c.cohorte, d.fecha_corte,
       CAST((SELECT COUNT(*) FROM dates e WHERE e.fecha_corte > c.cohorte AND e.fecha_corte <= d.fecha_corte)
            AS INTEGER) AS cortes,
       c.obligaciones, CAST(c.saldo AS DECIMAL(38,2)) AS saldo_inicial,
       CAST(COALESCE(SUM(r.importe), 0) AS DECIMAL(38,2)) AS recuperado,
       CAST(COALESCE(SUM(r.importe), 0) AS DOUBLE) / NULLIF(CAST(c.saldo AS DOUBLE), 0) AS tasa
FROM cohorts c JOIN dates d ON d.fecha_corte > c.cohorte
LEFT JOIN recovered r ON r.cohorte = c.cohorte AND r.dia <= d.fecha_corte
GROUP BY c.cohorte, d.fecha_corte, c.obligaciones, c.saldo"""

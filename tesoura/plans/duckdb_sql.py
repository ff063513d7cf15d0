"""Building blocks of the reference SQL (DuckDB dialect) that states what the queries return.

The input tables are visible under their own names (``report_lines``,
``catalog_lines``, ``staff``, ``commission_overrides``, ``expense_entries``,
``ledger_rows``).  Each query's reference SQL is a constant beside the query
in its jobs module, composed from the expressions and common table
expressions here.  They restate every rule independently of the Spark code
(different engine, regular expressions and arithmetic), so the tests that
compare the two catch drift in either.
"""

from __future__ import annotations

# Outer white space as Python's str.strip() sees it.
WS = r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_RE = r"^[+-]?[0-9]+$"
DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
UTF8_RE = (
    r"^(?:[\x{00}-\x{7f}]|[\x{c2}-\x{df}][\x{80}-\x{bf}]|\x{e0}[\x{a0}-\x{bf}][\x{80}-\x{bf}]"
    r"|[\x{e1}-\x{ec}\x{ee}\x{ef}][\x{80}-\x{bf}]{2}|\x{ed}[\x{80}-\x{9f}][\x{80}-\x{bf}]"
    r"|\x{f0}[\x{90}-\x{bf}][\x{80}-\x{bf}]{2}|[\x{f1}-\x{f3}][\x{80}-\x{bf}]{3}|\x{f4}[\x{80}-\x{8f}][\x{80}-\x{bf}]{2})*$"
)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"coalesce({x}, '')"


def amount(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
        f"WHEN regexp_matches({s}, '{DEC_RE}') THEN try_cast({s} AS DECIMAL(10,2)) END)"
    )


def amount_ok(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {amount(x)} IS NOT NULL)"


def quantity(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
        f"WHEN regexp_matches({s}, '{INT_RE}') THEN try_cast({s} AS INTEGER) END)"
    )


def quantity_ok(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {quantity(x)} IS NOT NULL)"


def day_first(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{DATE_RE}') THEN try_strptime({x}, '%d/%m/%Y')::DATE END)"


def upper_key(x: str) -> str:
    return f"upper(trim({blank(x)}, ' '))"


def catalog_key(x: str) -> str:
    return f"upper({strip(blank(x))})"


def repair(x: str) -> str:
    latin1 = f"from_hex(list_aggr(list_transform(string_split({x}, ''), lambda c: lpad(to_hex(unicode(c)), 2, '0')), 'string_agg', ''))"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN {x} "
        f"WHEN regexp_matches({x}, '[^\\x{{00}}-\\x{{ff}}]') THEN {x} "
        f"WHEN regexp_matches({x}, '{UTF8_RE}') THEN decode({latin1}) ELSE {x} END)"
    )


def payment(x: str) -> str:
    return (
        f"(CASE WHEN lower({x}) LIKE 'pix%' THEN 'Pix' "
        f"WHEN lower({x}) LIKE '*credito pacote%' THEN 'Crédito Pacote' ELSE {x} END)"
    )


def fingerprint() -> str:
    parts = [
        blank("service_date"),
        strip(blank("order_code")),
        f"upper({strip(blank('service_name'))})",
        f"upper({strip(blank('professional_name'))})",
        f"upper({strip(blank('client_name'))})",
        blank("total_amount"),
        f"upper({strip(blank('payment_method'))})",
    ]
    return "sha256(" + " || '|' || ".join(parts) + ")"


def brl_text(x: str) -> str:
    return strip(f"replace(replace(replace({blank(x)}, 'R$', ''), '.', ''), ',', '.')")


def brl_wide(x: str) -> str:
    t = brl_text(x)
    return f"(CASE WHEN regexp_matches({t}, '{DEC_RE}') THEN try_cast({t} AS DECIMAL(38,2)) ELSE 0::DECIMAL(38,2) END)"


def duration_seconds(x: str) -> str:
    s = f"lower({strip(x)})"
    h = r"^([0-9]+)\s*h$"
    m = r"^([0-9]+)\s*min$"
    hm = r"^([0-9]+)\s*h\s*([0-9]+)\s*min$"
    hs = r"^([0-9]+)\s*h\s*([0-9]+)$"
    dh = r"^([0-9]+\.[0-9]+)\s*h$"
    ck = r"^([0-9]+):([0-5][0-9])$"

    def g(p: str, i: int) -> str:
        return f"try_cast(regexp_extract({s}, '{p}', {i}) AS BIGINT)"

    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
        f"WHEN regexp_matches({s}, '{h}') THEN {g(h, 1)} * 3600 "
        f"WHEN regexp_matches({s}, '{m}') THEN {g(m, 1)} * 60 "
        f"WHEN regexp_matches({s}, '{hm}') THEN {g(hm, 1)} * 3600 + {g(hm, 2)} * 60 "
        f"WHEN regexp_matches({s}, '{hs}') THEN {g(hs, 1)} * 3600 + {g(hs, 2)} "
        f"WHEN regexp_matches({s}, '{dh}') THEN round(try_cast(regexp_extract({s}, '{dh}', 1) AS DECIMAL(20,6)) * 3600, 0)::BIGINT "
        f"WHEN regexp_matches({s}, '{ck}') THEN {g(ck, 1)} * 3600 + {g(ck, 2)} * 60 END)"
    )


def money_key(x: str) -> str:
    return f"regexp_replace(({x})::DECIMAL(10,2)::VARCHAR, '0$', '')"


def scrub_phone(x: str) -> str:
    p = f"regexp_replace({blank(x)}, '\\.0$', '')"
    return f"(CASE WHEN lower({p}) IN ('nan', 'none', 'null') THEN '' ELSE {p} END)"


def format_phone(x: str) -> str:
    s = strip(blank(x))
    d = f"regexp_replace(regexp_replace({s}, '\\.0$', ''), '[^0-9]', '', 'g')"
    return (
        f"(CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null') THEN '' "
        f"WHEN length({d}) = 10 THEN '(' || substr({d}, 1, 2) || ') ' || substr({d}, 3, 4) || '-' || substr({d}, 7, 4) "
        f"WHEN length({d}) = 11 THEN '(' || substr({d}, 1, 2) || ') ' || substr({d}, 3, 5) || '-' || substr({d}, 8, 4) "
        f"ELSE {blank(x)} END)"
    )


# One-to-many letters and letters without a decomposition, in ASCII.
FOLD_REPLACEMENTS = (
    ("ß", "ss"), ("ẞ", "SS"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"),
    ("ø", "o"), ("Ø", "O"), ("đ", "d"), ("Đ", "D"), ("ł", "l"), ("Ł", "L"),
)


def fold_name(x: str) -> str:
    s = strip(blank(x))
    r = f"(CASE WHEN {s} LIKE '%Ã%' OR {s} LIKE '%Â%' THEN {repair(s)} ELSE {s} END)"
    out = f"strip_accents({r})"
    for a, b in FOLD_REPLACEMENTS:
        out = f"replace({out}, '{a}', '{b}')"
    return strip(out)


def ledger_payment(x: str) -> str:
    return (
        f"(CASE {blank(x)} WHEN 'PIX (Externo)' THEN 'Pix' WHEN '*Credito Pacote' THEN 'Crédito Pacote' "
        f"ELSE {blank(x)} END)"
    )


def exact_share(part: str, whole: str) -> str:
    """round(100 * part / whole, 2), half away from zero, in exact integer arithmetic."""
    p = f"(({part}) * 100)::HUGEINT"
    w = f"(({whole}) * 100)::HUGEINT"
    num = f"(abs({p}) * 10000 * 2 + abs({w}))"
    q = f"(({num}) // (2 * abs({w})))"
    return f"(CASE WHEN {whole} IS NULL OR {part} IS NULL OR {whole} = 0 THEN NULL ELSE (sign({p}) * sign({w}) * {q})::DECIMAL(38,0) / 100 END)::DECIMAL(7,2)"


def exact_ratio(num: str, den: str, scale_mult: int = 1) -> str:
    """round(num * scale_mult / den, 2) half away from zero, num in cents-precision decimal, den integer."""
    n = f"(({num}) * 100)::HUGEINT * {scale_mult}"
    d = f"({den})::HUGEINT"
    q = f"((abs({n}) * 2 + abs({d})) // (2 * abs({d})))"
    return f"((sign({n}) * sign({d}) * {q})::DECIMAL(38,0) / 100)::DECIMAL(20,2)"


# ----------------------------------------------------------- common tables

TYPED = f"""typed AS (
  SELECT line_id, source_file,
    {day_first('service_date')} AS service_date,
    {blank('order_code')} AS order_code, {blank('service_name')} AS service_name, {blank('category')} AS category,
    {quantity('quantity')} AS quantity,
    {amount('unit_price')} AS unit_price, {amount('total_amount')} AS total_amount, {amount('balance')} AS balance,
    {blank('professional_name')} AS professional_name, {blank('client_name')} AS client_name,
    {blank('client_cpf')} AS client_cpf, {blank('client_email')} AS client_email,
    {blank('client_phone')} AS client_phone, {blank('payment_method')} AS payment_method,
    {fingerprint()} AS unique_hash,
    CASE WHEN {day_first('service_date')} IS NULL THEN 'service_date'
         WHEN NOT {quantity_ok('quantity')} THEN 'quantity'
         WHEN NOT {amount_ok('unit_price')} THEN 'unit_price'
         WHEN NOT {amount_ok('total_amount')} THEN 'total_amount'
         WHEN NOT {amount_ok('balance')} THEN 'balance' END AS reject_reason
  FROM report_lines)"""

STAGED = f"""staged AS (
  SELECT line_id, service_date, order_code, {upper_key('service_name')} AS service_name,
    {upper_key('category')} AS category, quantity, unit_price, total_amount,
    {repair('professional_name')} AS professional_name, {repair('client_name')} AS client_name,
    client_phone, {payment('payment_method')} AS payment_method, unique_hash
  FROM typed WHERE reject_reason IS NULL)"""

RAW = """raw AS (
  SELECT * FROM typed WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY unique_hash ORDER BY line_id) = 1)"""

CLEAN_CATALOG = f"""clean_catalog AS (
  SELECT line_id,
    {catalog_key('service_name')} AS service_name,
    {catalog_key('category')} AS base_category,
    try_cast({brl_wide('price')} AS DECIMAL(10,2)) AS base_price,
    try_cast({brl_wide('cost')} AS DECIMAL(10,2)) AS avg_cost,
    {duration_seconds('duration')} AS duration_seconds,
    try_cast({brl_wide('commission')} AS DECIMAL(5,2)) AS default_commission_percentage,
    (duration IS NULL OR duration = '' OR {duration_seconds('duration')} IS NOT NULL) AS duration_valid,
    CASE WHEN {brl_wide('price')} IS NULL OR try_cast({brl_wide('price')} AS DECIMAL(10,2)) IS NULL THEN 'price'
         WHEN {brl_wide('cost')} IS NULL OR try_cast({brl_wide('cost')} AS DECIMAL(10,2)) IS NULL THEN 'cost'
         WHEN {brl_wide('commission')} IS NULL OR try_cast({brl_wide('commission')} AS DECIMAL(5,2)) IS NULL THEN 'commission'
    END AS overflow
  FROM catalog_lines)"""

SERVICES = """services AS (
  SELECT row_number() OVER (ORDER BY service_name)::INTEGER AS service_id, service_name, base_category, base_price,
    avg_cost, duration_seconds, default_commission_percentage, true AS is_active
  FROM (SELECT * FROM clean_catalog WHERE duration_valid AND overflow IS NULL
        QUALIFY row_number() OVER (PARTITION BY service_name ORDER BY line_id DESC) = 1))"""

STAFF_SCREENED = """staff_screened AS (
  SELECT *, coalesce(first_rule, CASE WHEN row_number() OVER (
      PARTITION BY professional_name, first_rule IS NULL ORDER BY entry_id) > 1 THEN 'unique' END) AS reason
  FROM (SELECT *, CASE WHEN professional_name IS NULL THEN 'required'
      WHEN contract_model IS NOT NULL AND contract_model NOT IN ('PJ', 'CLT', 'Sócio') THEN 'domain'
      WHEN monthly_fixed_cost IS NOT NULL AND try_cast(monthly_fixed_cost AS DECIMAL(10,2)) IS NULL THEN 'bounds'
      END AS first_rule FROM staff))"""

STAFF_DIM = """staff_dim AS (
  SELECT row_number() OVER (ORDER BY entry_id)::INTEGER AS professional_id, professional_name, contract_model,
    monthly_fixed_cost::DECIMAL(10,2) AS monthly_fixed_cost, fixed_commission_rate::DECIMAL(5,2) AS fixed_commission_rate,
    hire_date, is_active
  FROM staff_screened WHERE reason IS NULL)"""

PROFESSIONALS = f"""seeded AS (
  SELECT (SELECT coalesce(max(professional_id), 0) FROM staff_dim)
         + row_number() OVER (ORDER BY professional_name) AS professional_id, professional_name
  FROM (SELECT DISTINCT {repair('professional_name')} AS professional_name FROM raw) n
  WHERE professional_name IS NOT NULL AND professional_name NOT IN (SELECT professional_name FROM staff_dim)),
professionals AS (
  SELECT professional_id, professional_name, fixed_commission_rate FROM staff_dim
  UNION ALL SELECT professional_id::INTEGER, professional_name, NULL::DECIMAL(5,2) FROM seeded)"""

EXCEPTIONS = f"""overrides_screened AS (
  SELECT o.*, p.professional_id, s.service_id, s.service_name AS service_key,
    CASE WHEN o.commission_percentage IS NULL THEN 'required'
         WHEN p.professional_id IS NULL OR s.service_id IS NULL THEN 'reference' END AS first_rule
  FROM commission_overrides o
  LEFT JOIN staff_dim p ON p.professional_name = o.professional_name
  LEFT JOIN services s ON s.service_name = {catalog_key('o.service_name')}),
exceptions AS (
  SELECT professional_id, service_id, professional_name, service_key AS service_name,
    commission_percentage::DECIMAL(5,2) AS commission_percentage, created_at
  FROM overrides_screened WHERE first_rule IS NULL
  QUALIFY row_number() OVER (PARTITION BY professional_id, service_id ORDER BY created_at DESC, entry_id DESC) = 1)"""

def facts(service: str, exception: str) -> str:
    """Fact rows of ``raw``; the arguments join a sale with its service ``s`` and its commission exception ``e``."""
    return f"""fact_base AS (
  SELECT r.unique_hash AS source_id, r.service_date, date_trunc('month', r.service_date)::DATE AS service_month,
    dayofweek(r.service_date)::INTEGER AS weekday_number, r.order_code,
    p.professional_id, {repair('r.professional_name')} AS professional_name,
    s.service_id, {upper_key('r.service_name')} AS service_name, s.base_category AS category,
    r.total_amount AS gross_revenue,
    coalesce(e.commission_percentage, p.fixed_commission_rate, s.default_commission_percentage, 0)::DECIMAL(5,2) AS commission_percent,
    CASE WHEN e.commission_percentage IS NOT NULL THEN 'exception' WHEN p.fixed_commission_rate IS NOT NULL THEN 'fixed'
         WHEN s.default_commission_percentage IS NOT NULL THEN 'service' ELSE 'zero' END AS level,
    coalesce(s.avg_cost, 0)::DECIMAL(10,2) AS service_avg_cost, s.duration_seconds AS service_duration_seconds,
    {payment('r.payment_method')} AS payment_method, {repair('r.client_name')} AS client_name, r.client_phone,
    r.unique_hash
  FROM raw r
  LEFT JOIN professionals p ON p.professional_name = {repair('r.professional_name')}
  LEFT JOIN {service}
  LEFT JOIN {exception}),
facts_all AS (
  SELECT source_id, service_date, service_month, weekday_number, order_code, professional_id, professional_name,
    service_id, service_name, category, gross_revenue, commission_percent,
    round(gross_revenue * commission_percent * 0.01, 2)::DECIMAL(10,2) AS commission_value,
    service_avg_cost, service_duration_seconds,
    round(gross_revenue - gross_revenue * commission_percent * 0.01 - service_avg_cost, 2)::DECIMAL(10,2) AS contribution_margin,
    payment_method, client_name, client_phone, unique_hash, level
  FROM fact_base),
facts AS (
  SELECT * FROM facts_all
  WHERE NOT (length(rtrim(order_code)) > 50 OR length(rtrim(professional_name)) > 100
    OR length(rtrim(service_name)) > 100 OR length(rtrim(coalesce(category, ''))) > 50
    OR length(rtrim(payment_method)) > 50 OR length(rtrim(client_name)) > 100 OR length(rtrim(client_phone)) > 50))"""


FACTS = facts(
    f"services s ON s.service_name = {upper_key('r.service_name')}",
    "exceptions e ON e.professional_id = p.professional_id AND e.service_id = s.service_id",
)

FACT_COLUMNS_SQL = (
    "source_id, service_date, service_month, weekday_number, order_code, professional_id, professional_name, "
    "service_id, service_name, category, gross_revenue, commission_percent, commission_value, service_avg_cost, "
    "service_duration_seconds, contribution_margin, payment_method, client_name, client_phone, unique_hash"
)

# Everything up to the facts a quarantine refresh stores.
WAREHOUSE_CTES = ",\n".join([TYPED, RAW, CLEAN_CATALOG, SERVICES, STAFF_SCREENED, STAFF_DIM, PROFESSIONALS, EXCEPTIONS, FACTS])

EXPENSES_KEPT = """expenses_kept AS (
  SELECT expense_id, payment_date, reference_month, description, category, expense_type, payment_method,
    installments, current_installment, amount::DECIMAL(10,2) AS amount
  FROM expense_entries
  WHERE payment_date IS NOT NULL AND reference_month IS NOT NULL AND amount IS NOT NULL
    AND (expense_type IS NULL OR expense_type IN ('Fixo', 'Variável'))
    AND (payment_method IS NULL OR payment_method IN ('Dinheiro', 'PIX', 'Crédito', 'Débito'))
    AND NOT (payment_method IS NOT NULL AND payment_method <> 'Crédito'
             AND (installments IS NOT NULL OR current_installment IS NOT NULL))
    AND try_cast(amount AS DECIMAL(10,2)) IS NOT NULL)"""

APPOINTMENTS = f"""appointments AS (
  SELECT line_id, {blank('service_date')} AS service_date, {blank('order_code')} AS order_code,
    {blank('service_name')} AS service_name, {blank('category')} AS category, {blank('quantity')} AS quantity,
    {amount('total_amount')} AS total_amount, {blank('professional_name')} AS professional_name,
    {blank('client_name')} AS client_name, {scrub_phone('client_phone')} AS client_phone,
    {blank('payment_method')} AS payment_method, client_phone AS source_phone,
    {blank('order_code')} || '|' || {blank('service_name')} || '|' || {money_key(amount('total_amount'))} AS external_id
  FROM report_lines WHERE {amount('total_amount')} IS NOT NULL)"""

FORMATTED = f"""formatted AS (
  SELECT line_id, service_date, professional_name, service_name, {fold_name('client_name')} AS client_name,
    {format_phone('source_phone')} AS client_phone, quantity, category, total_amount::DOUBLE AS total_amount,
    {ledger_payment('payment_method')} AS payment_method, 'Agenda' AS origin, external_id
  FROM appointments)"""

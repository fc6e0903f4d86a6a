"""SQL fragments shared by the ``*_SQL`` statements, implemented independently of the jobs they describe."""

BUSINESS_KEY = "vertriebskanal, produkttyp, fluggesellschaft, buchungsmonat, reisemonat"
CHANNEL_SERIES_KEY = "vertriebskanal, produkttyp, fluggesellschaft, reisemonat"
RAW_FACT_COLUMNS = (
    "buchungsmonate",
    "reisemonate",
    "personenanzahl",
    "erloeswert_tsd_eur_raw",
)


def trim_columns(*columns: str) -> str:
    """Build a select list that trims leading and trailing spaces from each column."""
    return ", ".join(f"trim({name}, ' ') AS {name}" for name in columns)


def is_blank(expr: str) -> str:
    """Build a predicate that checks whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def clean_text(expr: str) -> str:
    """Build an expression that repairs mojibake and keeps only space-separated alphanumeric tokens."""
    hex_digits = f"array_to_string([printf('%02x', unicode(c)) FOR c IN regexp_extract_all({expr}, '(?s).')], '')"
    decoded = rf"if(regexp_full_match({expr}, '[\x00-\xff]+'), try(decode(unhex({hex_digits}))), NULL)"
    cleaned = rf"regexp_replace(nfc_normalize(coalesce({decoded}, {expr})), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')"
    return f"nullif(trim({cleaned}, ' '), '')"


def is_valid_month(expr: str) -> str:
    """Build a predicate that checks whether a string is a valid YYYYMM month."""
    return f"coalesce(regexp_full_match({expr}, '(19|20)[0-9][0-9](0[1-9]|1[0-2])'), false)"


def month_start(month: str) -> str:
    """Build an expression for the first day of a valid YYYYMM month."""
    return f"try_strptime({month}, '%Y%m')::DATE"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_valid_number(expr: str) -> str:
    """Build a predicate that checks whether a string matches the expected number format."""
    return f"coalesce(regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]*[.,]?[0-9]+'), false)"


def _parse_number(expr: str, sql_type: str, special_values_regex: str = "") -> str:
    pattern = rf"\s*([+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?{special_values_regex})\s*"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast(replace({expr}, ',', '.') AS {sql_type}), NULL)"


def to_double(expr: str) -> str:
    """Build an expression that parses a numeric string as a double."""
    return _parse_number(expr, "DOUBLE", "|NaN|[+-]?Infinity")


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a floating-point division that returns null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


PASSENGERS = _parse_number("personenanzahl", "DECIMAL(18,2)")
REVENUE = _parse_number("erloeswert_tsd_eur_raw", "DECIMAL(18,3)")
MISSING_AIRPORT = f"({is_blank('abflughafen')} OR {is_blank('zielflughafen')})"
BAD_ROUTE_ROW = (
    f"({MISSING_AIRPORT} OR NOT {is_valid_number('personenanzahl')}"
    f" OR NOT {is_valid_number('erloeswert_tsd_eur_raw')})"
)

# Sales-channel history with one flag per quality rule, true where the row fails the rule.
RULE_FLAGS = f"""(
    SELECT ingestion_date,
           {is_blank('vertriebskanal')} OR {is_blank('produkttyp')} OR {is_blank('fluggesellschaft')} AS keys_filled,
           length(vertriebskanal) > 60 OR length(produkttyp) > 60 OR length(fluggesellschaft) > 60
               AS text_length,
           NOT ({is_valid_month('buchungsmonat')} AND {is_valid_month('reisemonat')}) AS months_valid,
           NOT months_valid AND reisemonat < buchungsmonat AS travel_not_before_booking,
           personenzahl IS NULL OR erloeswert_tsd_eur IS NULL AS measures_filled,
           personenzahl < 0 AS passengers_not_negative
    FROM channel_history)"""


def operator_silver(bronze: str = "operator_feed") -> str:
    """Build the subquery for the tour-operator silver table."""
    return f"""(
        SELECT reiseveranstalter_konzern_ebene AS rv_konzern, reiseveranstalter_marken_ebene AS rv_marke,
               buchungsmonate AS buchungsmonat, reisemonate AS reisemonat, input_file,
               {PASSENGERS} AS personenzahl, {REVENUE} AS erloeswert_tsd_eur, ingestion_date
        FROM {bronze})"""


def route_silver(bronze: str = "route_feed") -> str:
    """Build the subquery for the airport-route silver table."""
    return f"""(
        SELECT {trim_columns('reiseveranstalter_x_trad_')},
               nullif(trim(abflughafen, ' '), '') AS abflughafen,
               nullif(trim(zielflughafen, ' '), '') AS zielflughafen,
               {trim_columns('buchungsmonate', 'reisemonate', 'input_file')},
               {to_double('personenanzahl')} AS personenanzahl_num,
               {to_double('erloeswert_tsd_eur_raw')} AS erloeswert_tsd_eur, ingestion_date
        FROM {bronze})"""


def channel_silver(bronze: str = "channel_feed") -> str:
    """Build the subquery for the sales-channel silver table."""
    return f"""(
        SELECT {trim_columns('vertriebskanal', 'produkttyp', 'fluggesellschaft')},
               trim(buchungsmonate, ' ') AS buchungsmonat, trim(reisemonate, ' ') AS reisemonat,
               {PASSENGERS} AS personenzahl, {REVENUE} AS erloeswert_tsd_eur,
               {trim_columns('input_file')}, ingestion_date
        FROM {bronze})"""


def with_revenue_changes(silver: str, series_key: str = CHANNEL_SERIES_KEY) -> str:
    """Build a subquery that adds the previous revenue in each series and the absolute and relative change."""
    return f"""(
        SELECT *,
               try_cast(erloeswert_tsd_eur::DECIMAL(28,3) - previous_value AS DECIMAL(18,3))
                   AS erloeswert_mom_abs,
               {safe_divide('erloeswert_tsd_eur::DECIMAL(28,3) - previous_value', 'previous_value')}
                   AS erloeswert_mom_pct,
               previous_value IS NULL AS mom_prev_missing
        FROM (SELECT *, lag(erloeswert_tsd_eur) OVER (
                            PARTITION BY {series_key}
                            ORDER BY buchungsmonat NULLS FIRST, ingestion_date, input_file,
                                     erloeswert_tsd_eur NULLS FIRST, personenzahl NULLS FIRST
                        ) AS previous_value
              FROM {silver}))"""


def mom_fact(silver: str, version: str | None, stored: bool = False) -> str:
    """Build the month-over-month fact query, omitting ``data_version`` if ``version`` is None."""
    month = "nullif(buchungsmonat, '')" if stored else "buchungsmonat"
    return f"""
        SELECT vertriebskanal, produkttyp, fluggesellschaft, {month} AS buchungsmonat, reisemonat,
               personenzahl, erloeswert_tsd_eur, erloeswert_mom_abs, erloeswert_mom_pct,
               mom_prev_missing, input_file{f', {version} AS data_version' if version else ''}
        FROM {with_revenue_changes(silver)}"""


def normalized(headers: str) -> str:
    """Build an expression that normalizes a list of headers to snake case."""
    name = "regexp_replace(regexp_replace(trim(h, ' '), '[()]', '', 'g'), '[ .:/-]+', '_', 'g')"
    name = f"replace(replace(replace(replace({name}, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss')"
    return f"[lower({name}) FOR h IN {headers}]"


def find_header_index(headers: str, *predicates: str) -> str:
    """Build an expression for the 1-based index of the first matching header ``h``, trying predicates in order."""
    positions = (
        f"list_position([{predicate} FOR h IN {headers}], true)"
        for predicate in predicates
    )
    return f"coalesce({', '.join(positions)})"


def rename_revenue_header(headers: str, *predicates: str) -> str:
    """Build an expression that gives the matching header the canonical revenue name, unless already present."""
    return f"""if(list_contains({headers}, 'erloeswert_tsd_eur_raw'), {headers}, list_transform(
        {headers},
        lambda name, i: if(i = {find_header_index(headers, *predicates)}, 'erloeswert_tsd_eur_raw', name)))"""


# Predicates that identify the revenue header, in priority order.
MARKED_REVENUE_PREDICATES = ("contains(h, '(Tsd. EUR)')", "contains(lower(h), 'erl')")
GARBLED_REVENUE_PREDICATES = (
    "contains(h, '(Tsd. EUR)')",
    "regexp_matches(regexp_replace(lower(h), '[^a-z0-9]', '', 'g'), 'erl|umsatz')",
)
NORMALIZED_REVENUE_PREDICATES = ("contains(h, 'tsd_eur')", "contains(h, 'erloeswert')")


def archive(deliveries: str = "deliveries") -> str:
    """Build CTEs that expose the archive as ``files`` and ``records``, excluding empty records."""
    return rf"""
WITH lines AS (
    SELECT delivery_id, record_id, record_bytes AS bytes FROM delivery_records
    UNION ALL SELECT delivery_id, NULL, header_bytes FROM deliveries WHERE header_bytes IS NOT NULL
), decoded AS (
    SELECT lines.*,
           file_encoding IS DISTINCT FROM 'ISO-8859-1' AND try(decode(bytes)) IS NULL AS undecodable,
           CASE WHEN file_encoding = 'ISO-8859-1' THEN array_to_string(
                    [chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(bytes), '..')], '')
                ELSE coalesce(try(decode(bytes)), array_to_string(
                    [coalesce(try(decode(unhex(b))), chr(65533)) FOR b IN regexp_extract_all(hex(bytes),
                     '(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){{1,2}}|F[0-4](?:[89AB].){{1,3}}|..')], ''))
           END AS text
    FROM lines JOIN {deliveries} USING (delivery_id)
), split AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f) FOR f IN regexp_extract_all(
                   if(record_id IS NULL AND starts_with(text, chr(65279)), text[2:], text) || ';',
                   '("(?:\\"|[^"])*"|[^;]*);', 1)] AS fields
    FROM decoded WHERE octet_length(bytes) > 0
), named AS (
    SELECT deliveries.*, fields AS headers, regexp_extract(file_name, '^[A-Za-z]+') AS dataset,
           try_strptime(regexp_extract(file_name, '^[A-Za-z]+_((19|20)[0-9]{{6}})\.csv$', 1),
                        '%Y%m%d')::DATE AS ingestion_date,
           {rename_revenue_header('fields', *MARKED_REVENUE_PREDICATES)} AS bronze_headers
    FROM {deliveries} LEFT JOIN (FROM split WHERE record_id IS NULL) USING (delivery_id)
), files AS MATERIALIZED (
    SELECT *, headers IS NOT NULL AND ingestion_date IS NOT NULL AS loadable,
           loadable AND delivery_id = max(delivery_id) FILTER (loadable) OVER (PARTITION BY file_name)
               AS live,
           {normalized('bronze_headers')} AS bronze_names
    FROM named
), records AS (
    SELECT files.*, file_name AS input_file, text, len(fields) IS NOT DISTINCT FROM len(headers) AS good,
           list_resize([nullif(f, '') FOR f IN fields], len(headers)) AS field_values
    FROM split JOIN files USING (delivery_id) WHERE record_id IS NOT NULL
), counted AS (
    SELECT files.*,
           (SELECT count(*) FROM records r WHERE r.delivery_id = files.delivery_id AND good) AS ok_rows,
           (SELECT count(*) FROM records r WHERE r.delivery_id = files.delivery_id AND NOT good) AS err_rows,
           delivery_id IN (SELECT delivery_id FROM decoded WHERE undecodable) AS undecodable
    FROM files
)"""


ARCHIVE = archive()

"""Pieces of DuckDB SQL that state what the jobs compute, for tests.

Each plan module builds SQL that states its result from these pieces as module-level
constants beside the job it describes.  The SQL reads the same tables,
registered as views under their names.
"""

from __future__ import annotations


def bucket_us(us: str, width: int) -> str:
    """Epoch-aligned bucket start in microseconds (floor, also before 1970)."""
    w = width * 1_000_000
    return f"({us} - ((({us}) % {w}) + {w}) % {w})"


def bar_aggs(price: str, order: str, high_col: str | None = None, low_col: str | None = None) -> str:
    """open, high, low, close over ``price`` with ties broken by ``order`` (after time ``us``)."""
    hi = high_col or price
    lo = low_col or price
    return (
        f"first({price} ORDER BY us, {order}) AS open, "
        f"coalesce(max({hi}) FILTER (WHERE NOT isnan({hi})), max({hi})) AS high, "
        f"min({lo}) AS low, "
        f"first({price} ORDER BY us DESC, {order}) AS close"
    )


def tick_bars(source: str, width: int, price: str, group: str, order: str, label: str = "bar_start") -> str:
    """Bars from a relation with columns ``us`` and ``price``; ``group`` lists series columns ('' for none)."""
    sel = f"{group}, " if group else ""
    return (
        f"SELECT {sel}make_timestamp({bucket_us('us', width)}) AS {label}, "
        f"{bar_aggs(price, order)}, count(*) AS volume FROM ({source}) GROUP BY ALL"
    )


def tick_time_us(text: str, zone: str | None = None) -> str:
    """Tick time text (yyyyMMdd HHmmss + 1-6 fraction digits) to epoch microseconds, NULL if invalid."""
    frac = f"substr({text}, 16)"
    wall = f"try_strptime(substr({text}, 1, 15), '%Y%m%d %H%M%S')"
    if zone:
        wall = f"timezone('{zone}', {wall})"
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}} [0-9]{{7,12}}') THEN "
        f"epoch_us({wall}) + CAST({frac} AS BIGINT) * CAST(pow(10, 6 - length({frac})) AS BIGINT) END"
    )


def csv_tick_lines(table: str, n_fields: int, zone: str | None = None) -> str:
    """Parsed CSV tick lines with ``us, ask, bid, volume[, symbol], reason``."""
    sym = ", f[5] AS symbol" if n_fields == 5 else ""
    return f"""
        SELECT file_name, line_no, line, us, ask, bid, volume{sym},
               CASE WHEN len(f) <> {n_fields} THEN 'field_count'
                    WHEN us IS NULL THEN 'timestamp'
                    WHEN ask IS NULL THEN 'ask'
                    WHEN bid IS NULL THEN 'bid'
                    WHEN volume IS NULL THEN 'volume' END AS reason
        FROM (
            SELECT file_name, line_no, line, f,
                   {tick_time_us('f[1]', zone)} AS us,
                   TRY_CAST(f[2] AS DOUBLE) AS ask,
                   TRY_CAST(f[3] AS DOUBLE) AS bid,
                   TRY_CAST(f[4] AS DOUBLE) AS volume
            FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM {table})
        )"""


def _json_number(doc: str, key: str) -> str:
    t = f"json_type({doc}, '$.{key}')"
    s = f"json_extract_string({doc}, '$.{key}')"
    return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'VARCHAR') THEN TRY_CAST({s} AS DOUBLE) END"


def json_tick_lines(table: str, instrument: str | None = "symbol") -> str:
    """Parsed JSON tick lines with ``us, ask, bid, volume[, symbol], reason``."""
    doc = "jline"
    ts_text = f"CASE WHEN json_type({doc}, '$.timestamp') = 'VARCHAR' THEN json_extract_string({doc}, '$.timestamp') END"
    sym_cols, sym_check, sym_out = "", "", ""
    if instrument:
        t = f"json_type({doc}, '$.{instrument}')"
        sym_cols = (
            f", CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '$.{instrument}') "
            f"WHEN {t} = 'NULL' OR {t} IS NULL THEN NULL "
            f"ELSE CAST(json_extract({doc}, '$.{instrument}') AS VARCHAR) END AS {instrument}, "
            f"list_contains(json_keys({doc}), '{instrument}') AS has_symbol"
        )
        sym_check = "WHEN NOT has_symbol THEN 'symbol_missing'"
        sym_out = f", {instrument}"
    valid_obj = "coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false)"
    return f"""
        SELECT file_name, line_no, line, us, ask, bid, volume{sym_out},
               CASE WHEN NOT is_obj THEN 'not_json'
                    WHEN us IS NULL THEN 'timestamp'
                    WHEN ask IS NULL THEN 'ask'
                    WHEN bid IS NULL THEN 'bid'
                    WHEN volume IS NULL THEN 'volume'
                    {sym_check} END AS reason
        FROM (
            SELECT file_name, line_no, line, is_obj,
                   {tick_time_us(f'({ts_text})')} AS us,
                   {_json_number(doc, 'ask')} AS ask,
                   {_json_number(doc, 'bid')} AS bid,
                   {_json_number(doc, 'volume')} AS volume
                   {sym_cols}
            FROM (
                SELECT file_name, line_no, line, {valid_obj} AS is_obj,
                       CASE WHEN {valid_obj} THEN line ELSE '{{}}' END AS {doc}
                FROM {table}
            )
        )"""


def bar_csv_lines(table: str) -> str:
    """Parsed one-minute bar CSV lines: ``us, open, high, low, close, volume, symbol, reason``."""
    return f"""
        SELECT file_name, line_no, us, open, high, low, close, volume, symbol,
               CASE WHEN len(f) <> 7 THEN 'field_count' WHEN us IS NULL THEN 'timestamp'
                    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'price'
                    WHEN volume IS NULL THEN 'volume' END AS reason
        FROM (
            SELECT file_name, line_no, f,
                   CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                        THEN epoch_us(try_strptime(f[1], '%Y-%m-%d %H:%M:%S')) END AS us,
                   TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS high,
                   TRY_CAST(f[4] AS DOUBLE) AS low, TRY_CAST(f[5] AS DOUBLE) AS close,
                   TRY_CAST(f[6] AS BIGINT) AS volume, f[7] AS symbol
            FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM {table})
        )"""


def bar_json_lines(table: str) -> str:
    """Parsed one-minute bar JSON lines: ``us, open, high, low, close, volume, symbol``."""
    def num(k: str) -> str:
        return f"TRY_CAST(json_extract_string(line, '$.{k}') AS DOUBLE)"
    return f"""
        SELECT file_name, line_no,
               epoch_us(try_strptime(json_extract_string(line, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) AS us,
               {num('open')} AS open, {num('high')} AS high, {num('low')} AS low, {num('close')} AS close,
               TRY_CAST(json_extract_string(line, '$.volume') AS BIGINT) AS volume,
               json_extract_string(line, '$.symbol') AS symbol
        FROM {table}"""


def rebar_sql(source: str, width: int, label_text: bool = True) -> str:
    """Roll parsed bars (``us, open, high, low, close, volume, symbol``) up to ``width`` seconds."""
    start = f"make_timestamp({bucket_us('us', width)})"
    label = f"strftime({start}, '%Y-%m-%d %H:%M:%S') AS timestamp" if label_text else f"{start} AS bar_start"
    return f"""
        SELECT {label},
               first(open ORDER BY us, file_name, line_no) AS open,
               coalesce(max(high) FILTER (WHERE NOT isnan(high)), max(high)) AS high,
               min(low) AS low,
               first(close ORDER BY us DESC, file_name, line_no) AS close,
               CAST(sum(volume) AS BIGINT) AS volume, symbol
        FROM ({source}) GROUP BY ALL"""

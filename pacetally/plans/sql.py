"""DuckDB SQL fragments shared by several queries. Timestamps are timezone-naive and in UTC."""

from pacetally.operators.csv_rows import CALORIE_NEEDS, SLEEP_NEEDS, CsvLayout


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


def date(text: str) -> str:
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def time_bucket(timestamp: str, minutes: int) -> str:
    return (
        f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def to_local_time(timestamp: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {timestamp}))"


def format_local_time(timestamp: str) -> str:
    return f"strftime({to_local_time(timestamp)}, '%Y-%m-%d %H:%M:%S.%g')"


def strip_bom(text: str) -> str:
    return rf"regexp_replace({text}, '^\x{{FEFF}}', '')"


def explode_words(table: str, column: str = "line") -> str:
    """Explode ``column`` into one row per ``word``."""
    return rf"(SELECT * EXCLUDE ({column}), unnest(regexp_extract_all({column}, '\p{{L}}+')) AS word FROM {table})"


def checked(lines: str, layout: CsvLayout) -> str:
    """Parse CSV data lines into the layout's typed columns. ``field_no`` is the first invalid field, if any."""
    parsers = {"bigint": integer, "date": date, "string": str}
    fields = list(enumerate(layout.types.items(), start=1))
    typed_columns = ", ".join(
        f"{parsers[dtype](f'f[{index}]')} AS {name}" for index, (name, dtype) in fields
    )
    error_cases = " ".join(
        f"WHEN f[{index}] <> '' AND {name} IS NULL THEN {index}"
        for index, (name, _) in fields
    )
    return f"""(
        SELECT *, CASE WHEN len(f) > {len(fields)} THEN {len(fields) + 1} {error_cases} END AS field_no
        FROM (
            SELECT *, {typed_columns}
            FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM {lines})
            WHERE NOT contains(line, '{layout.header}') AND rtrim(line, ',') <> ''))"""


def parsed(table: str, column: str) -> str:
    """Parse ``column`` into ``user_name``, ``team``, ``score`` and ``millis``. ``parses`` flags the valid rows."""
    user, team, score, millis = (
        rf"regexp_replace(string_split({column}, ',')[{index}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
        for index in range(1, 5)
    )
    return f"""(
        SELECT *, score IS NOT NULL AND millis IS NOT NULL AS parses
        FROM (
            SELECT *, {user} AS user_name, {team} AS team,
                   {integer(score, "INTEGER")} AS score, {integer(millis)} AS millis
            FROM {table}))"""


def sessionize(
    events: str,
    key: str = "user_name",
    time_col: str = "event_time",
    gap_minutes: int = 5,
) -> str:
    """Aggregate events into sessions: ``key``, ``session_start``, ``session_end``, ``events`` and ``total_score``."""
    return f"""(
        SELECT {key}, min({time_col}) AS session_start, max({time_col}) + INTERVAL {gap_minutes} MINUTE AS session_end,
               count(*) AS events, sum(score)::BIGINT AS total_score
        FROM (
            SELECT *, sum(coalesce(pause >= INTERVAL {gap_minutes} MINUTE, true)::INTEGER)
                      OVER (PARTITION BY {key} ORDER BY {time_col}) AS session_no
            FROM (SELECT *, {time_col} - lag({time_col}) OVER (PARTITION BY {key} ORDER BY {time_col}) AS pause FROM {events}))
        GROUP BY {key}, session_no)"""


def crossings_of(events: str, keys: str, time_col: str, threshold: int) -> str:
    """Select the events that raise their running ``total_score`` to or past a multiple of ``threshold``."""
    return f"""(
        SELECT * FROM (
            SELECT *, sum(score) OVER (
                PARTITION BY {keys} ORDER BY {time_col}, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS total_score
            FROM {events})
        WHERE (total_score - score) // {threshold} < total_score // {threshold})"""


def hourly_spammers(events: str) -> str:
    """Select ``window_start``, ``user_name``, ``total_score`` and ``mean_total`` for each hour's spammers."""
    return f"""(
        SELECT window_start, user_name, total_score,
               sum(total_score) OVER hourly / count(*) OVER hourly AS mean_total
        FROM (SELECT window_start, user_name, sum(score)::BIGINT AS total_score FROM {events} GROUP BY ALL)
        WINDOW hourly AS (PARTITION BY window_start)
        QUALIFY total_score > 2.5 * mean_total)"""


def clean_scores_of(events: str) -> str:
    """Compute ``total_score`` per ``window_start`` and ``team``, excluding each hour's spammers."""
    return f"""(
        SELECT window_start, team, sum(score)::BIGINT AS total_score
        FROM {events} ANTI JOIN {hourly_spammers(events)} AS spammers USING (window_start, user_name)
        GROUP BY ALL)"""


def strip_file_boms(table: str, position_col: str, file_col: str = "''") -> str:
    """Strip the byte-order mark (BOM) from the first line of each file in a table of lines."""
    is_first = f"{position_col} = min({position_col}) OVER (PARTITION BY {file_col})"
    return f"(SELECT * REPLACE (CASE WHEN {is_first} THEN {strip_bom('line')} ELSE line END AS line) FROM {table})"


def join_first_band(days: str, bands: str, condition: str = "true") -> str:
    """Left join each record to the first band matching its ``age`` and ``condition``. Unmatched records get nulls."""
    return f"""(
        SELECT days.*, bands.* EXCLUDE (line_no) FROM {days} AS days
        LEFT JOIN {bands} AS bands ON days.age BETWEEN min_age AND max_age AND {condition}
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY line_no) = 1)"""


def _bands(table: str, layout: CsvLayout) -> str:
    lines = checked(strip_file_boms(table, "line_no"), layout)
    columns = ", ".join(
        f"{name} AS band_{name}" if name == "gender" else name
        for name in layout.columns
    )
    return f"(FROM (SELECT line_no, {columns} FROM {lines} WHERE field_no IS NULL) WHERE COLUMNS(*) IS NOT NULL)"


CALORIE_BANDS = _bands("calorie_need_lines", CALORIE_NEEDS)
SLEEP_BANDS = _bands("sleep_need_lines", SLEEP_NEEDS)

PLAYS = f"""(
    SELECT *, date_trunc('hour', event_time) AS window_start
    FROM (
        SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("received_at")} AS received_at)
        FROM game_events WHERE COLUMNS(*) IS NOT NULL))"""

LOGGED_EVENTS = f"(FROM {parsed('game_log_lines', 'line')} WHERE parses)"

MESSAGE_TIME = "CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(timestamp_ms) END"

LIVE_EVENTS = f"""(
    SELECT message_id AS event_id, user_name, team, score, {MESSAGE_TIME} AS event_time,
           {to_utc("published_at")} AS received_at, date_trunc('hour', event_time) AS window_start
    FROM {parsed("game_messages", "payload")}
    WHERE parses AND timestamp_ms IS NOT NULL)"""

SESSION_MICROS = "(epoch_us(session_end) - epoch_us(session_start))"

UPLOAD_LINES = rf"""(
    SELECT file_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, CASE WHEN parts[-1] = '' THEN array_pop_back(parts) ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array({strip_bom("body")}, '\r\n|\r|\n') AS parts FROM fitness_files)))"""

RECORDS = """(
    SELECT *, (year(record_date) - year(birth_date)
               - (strftime(record_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER)::INTEGER AS age
    FROM fitness_days WHERE member_id IS NOT NULL AND record_date IS NOT NULL)"""

MEMBER_DAYS = f"""(
    FROM {RECORDS} QUALIFY row_number() OVER (PARTITION BY member_id, record_date ORDER BY record_id DESC) = 1)"""

"""Shared fragments of the equivalent SQL (DuckDB dialect).

Lists are 1-based in DuckDB, so record field ``i`` (0-based) is ``f[i + 1]``.
"""

# Split fields of every access line: trailing commas trimmed, then split at each comma.
SPLIT_LINES_SQL = r"""
SELECT file_id, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM access_lines
"""

# Validation status of every access line.
LINE_STATUS_SQL = rf"""
SELECT file_id, line_no, line,
       CASE WHEN contains(line, 'TIME_STAMP') THEN 'header'
            WHEN len(f) < 12 THEN 'too_short'
            WHEN len(f) = 12 THEN 'missing_user_ip'
            WHEN NOT regexp_matches(f[11], '[^\x00-\x20]') THEN 'blank_host'
            ELSE 'ok' END AS status
FROM ({SPLIT_LINES_SQL}) s
"""

# Six-field records of the valid access lines.
VALID_RECORDS_SQL = rf"""
SELECT file_id, line_no, f[1] AS date, f[9] AS server_ip, f[4] AS user_id,
       f[13] AS user_ip, f[11] AS dst_host, f[12] AS dst_param
FROM ({SPLIT_LINES_SQL}) s
WHERE NOT contains(line, 'TIME_STAMP') AND len(f) >= 13 AND regexp_matches(f[11], '[^\x00-\x20]')
"""

# Tokens of every text line, with their 1-based position.
TOKENS_SQL = r"""
SELECT doc_id, line_no, unnest(range(1, len(t) + 1)) AS pos, unnest(t) AS word
FROM (SELECT doc_id, line_no,
             CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS t
      FROM text_lines) s
"""

# Occurrences of every word.
WORD_COUNTS_SQL = rf"""
SELECT word, count(*) AS n FROM ({TOKENS_SQL}) t GROUP BY word
"""

# Event time of a record date: only 'YYYY-MM-DD HH:MM:SS' is read, as UTC.
EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END
"""

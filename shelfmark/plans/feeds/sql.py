"""DuckDB SQL equivalents of the file feed queries."""

from shelfmark.plans.sql import ENTRIES

INBOX_SCAN = f"""
WITH {ENTRIES}
SELECT file_id, feed, file_name, stamp, mark,
    CASE WHEN is_directory THEN 'directory' WHEN stamp > mark THEN 'new' WHEN stamp <= mark THEN 'late'
        ELSE 'unstamped' END AS status
FROM marked WHERE folder = 'inbound'"""

FEED_MARK_ADVANCE = f"""
WITH loaded AS (FROM ({INBOX_SCAN}) WHERE status = 'new'),
feeds AS (SELECT feed AS name FROM loaded UNION SELECT file_name FROM file_check WHERE file_name IS NOT NULL),
facts AS (
    SELECT name, EXISTS (FROM file_check WHERE file_name = name) AS known,
        (SELECT ifnull(max(uploaded_time), 0) FROM file_check WHERE file_name = name) AS old_mark,
        (SELECT max(stamp) FROM loaded WHERE feed = name) AS newest,
        (SELECT count(*) FROM loaded WHERE feed = name) AS files_loaded
    FROM feeds
)
SELECT name AS file_name, old_mark, ifnull(newest, old_mark) AS uploaded_time, files_loaded,
    CASE WHEN NOT known THEN 'inserted' WHEN files_loaded > 0 THEN 'advanced' ELSE 'unchanged' END AS action
FROM facts"""

ARCHIVE_RETENTION = """
SELECT file_id, feed, file_name, modified_at,
    row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, file_name) > 30 AS expired
FROM feed_files WHERE folder = 'archive' AND NOT is_directory"""

AUDIT_HEADER_DRIFT = f"""
WITH {ENTRIES},
named AS (
    SELECT *, string_split(header_line, '|') AS pieces,
        [name FOR name, place IN pieces IF list_position(pieces, name) = place] AS names
    FROM deliveries WHERE stamp IS NOT NULL AND header_line IS NOT NULL
), changed AS (
    SELECT file_id, stamp, names, lag(file_id) OVER w AS previous_file_id, lag(names) OVER w AS earlier
    FROM named WINDOW w AS (ORDER BY stamp, file_id) QUALIFY lag(header_line) OVER w <> header_line
)
SELECT file_id, stamp, previous_file_id,
    list_sort([n FOR n IN names IF n NOT IN earlier]) AS added,
    list_sort([n FOR n IN earlier IF n NOT IN names]) AS removed,
    [n FOR n IN names IF n IN earlier] <> [n FOR n IN earlier IF n IN names] AS reordered
FROM changed"""

WAITING_FILES = f"SELECT * EXCLUDE status FROM ({INBOX_SCAN}) WHERE status = 'new'"

CURRENT_MARKS = """
SELECT file_name AS feed, ifnull(max(uploaded_time), 0) AS mark FROM file_check WHERE feed IS NOT NULL GROUP BY feed"""

FEED_FRESHNESS = f"""
WITH {ENTRIES},
files AS (
    SELECT feed, try_strptime(file_name[15:28], '%Y%m%d%H%M%S') AS at_time FROM entries
    WHERE NOT is_directory AND stamp >= 1e10 AND at_time <= DATE '2025-01-01'
        AND strftime(at_time, '%Y%m%d%H%M%S') = file_name[15:28]
),
gaps AS (
    SELECT feed, epoch(at_time - lag(at_time) OVER (PARTITION BY feed ORDER BY at_time))::BIGINT AS gap
    FROM (SELECT DISTINCT * FROM files)
),
feeds AS (
    SELECT feed, (SELECT count(*) FROM files WHERE feed = f.feed) AS file_count,
        (SELECT max(at_time) FROM files WHERE feed = f.feed) AS last_time,
        (SELECT list(gap ORDER BY gap)[(count(gap) + 1) // 2] FROM gaps WHERE feed = f.feed) AS usual_gap_seconds
    FROM (SELECT feed FROM feed_files UNION SELECT file_name FROM file_check) f WHERE feed IS NOT NULL
)
SELECT *, last_time + to_seconds(usual_gap_seconds) AS next_due,
    CASE WHEN file_count = 0 THEN 'no_files' WHEN usual_gap_seconds IS NULL THEN 'unknown'
        WHEN epoch(DATE '2025-01-01') - epoch(last_time) > 2 * usual_gap_seconds THEN 'overdue'
        ELSE 'on_time' END AS status
FROM feeds"""

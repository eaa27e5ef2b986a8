"""DuckDB SQL equivalents of the triage jobs. Rankings are computed by brute force over all ticket-file pairs."""

from shelfmark.plans.sql import ENTRIES

_SPACE = r"[\t-\r\x85\pZ]"

_NODES = """
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS ticket, ticket -> '$.fields.description' AS body
    FROM issues
),
tree AS (
    SELECT issue_id, []::BIGINT[] AS path, body AS node FROM parsed WHERE (body ->> '$.type') = 'doc'
    UNION ALL
    SELECT issue_id, list_append(path, place), node -> 'content' -> place
    FROM (SELECT *, unnest(range(json_array_length(node, '$.content')::BIGINT)) AS place FROM tree)
    WHERE json_type(node -> 'content' -> place) = 'OBJECT'
),
nodes AS (
    SELECT issue_id, path, if(json_type(node, '$.type') = 'VARCHAR', node ->> 'type', NULL) AS node_type,
        if(node_type = 'text' AND json_type(node, '$.text') = 'VARCHAR', node ->> 'text', NULL) AS node_text
    FROM tree
)"""


def _column_names_sql(text_col: str, prefix_pattern: str) -> str:
    extract_sql = f"regexp_extract(ifnull({text_col}, ''), '(?i){prefix_pattern}([A-Za-z0-9_'', ]+)', 1)"
    return f"[trim(piece, ' ''') FOR piece IN string_split({extract_sql}, ',') IF trim(piece) <> '']"


_TICKETS = rf"""{_NODES},
pieces AS (
    SELECT issue_id, path, node_text AS piece FROM nodes
    UNION ALL
    SELECT issue_id, list_append(path, 1 << 30), chr(10) FROM nodes
    WHERE node_type IN ('paragraph', 'heading', 'blockquote')
),
flattened AS (
    SELECT issue_id,
        regexp_replace(ifnull(string_agg(piece, '' ORDER BY path), ''), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS flat
    FROM pieces GROUP BY issue_id
),
texts AS (
    SELECT issue_id, repo_id, created_at, fixed_file_id, ifnull(json_type(ticket) = 'OBJECT', false) AS readable,
        if(json_type(ticket, '$.fields.summary') = 'VARCHAR', ticket ->> '$.fields.summary', '') AS summary,
        CASE WHEN flat IS NOT NULL THEN flat
            WHEN json_type(body) = 'VARCHAR' THEN body ->> '$'
            WHEN body::VARCHAR NOT IN ('null', '{{}}', '[]', '0', '0.0', 'false') THEN body::VARCHAR
            ELSE '' END AS description
    FROM parsed LEFT JOIN flattened USING (issue_id)
),
tickets AS (
    SELECT *,
        list_sort(list_distinct([lower(word) FOR word IN regexp_extract_all(summary || ' ' || description, '[\pL\pN_]+')
            IF length(word) > 2])) AS keywords,
        {_column_names_sql("description", f"(?:add|missing|include){_SPACE}+columns?{_SPACE}*")} AS add_columns,
        {_column_names_sql("description", f"remove{_SPACE}+columns?{_SPACE}*")} AS remove_columns
    FROM texts
)"""

_CANDIDATES = """
candidates AS (
    SELECT *, ifnull(contains(lower(hint_text), lower(file_name)), false) AS hinted
    FROM source_files LEFT JOIN repo_hints USING (repo_id) WHERE suffix(file_name, '.py') OR suffix(file_name, '.sql')
)"""

_RANKED = f"""{_TICKETS}, {_CANDIDATES},
scored AS (
    SELECT issue_id, repo_id, fixed_file_id, source_file_id, file_name,
        len([k FOR k IN keywords IF contains(lower(file_name), k)])::INTEGER AS keyword_points,
        if(hinted, 2, 0) AS hint_points,
        list_has_any(keywords, if(suffix(file_name, '.py'), ['python', 'code'], ['sql', 'query']))::INTEGER
            AS suffix_points,
        keyword_points + hint_points + suffix_points AS score
    FROM tickets JOIN candidates USING (repo_id)
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY issue_id ORDER BY score DESC, source_file_id))::INTEGER AS file_rank
    FROM scored
),
best AS (SELECT issue_id, source_file_id, file_name, score FROM ranked WHERE file_rank = 1)"""

ISSUE_TEXT_EXTRACT = f"WITH RECURSIVE {_TICKETS} SELECT issue_id, readable, summary, description FROM tickets"
ISSUE_KEYWORDS = f"WITH RECURSIVE {_TICKETS} SELECT issue_id, keywords FROM tickets"
ISSUE_COLUMN_REQUESTS = f"WITH RECURSIVE {_TICKETS} SELECT issue_id, add_columns, remove_columns FROM tickets"
HINTED_FILES = f"WITH {_CANDIDATES} SELECT source_file_id, repo_id, file_name FROM candidates WHERE hinted"

RICH_TEXT_NODES = f"""
WITH RECURSIVE {_NODES}
SELECT issue_id, ifnull(array_to_string(path, '.'), '') AS node_path, len(path)::INTEGER AS depth, node_type, node_text
FROM nodes"""

_MARKER = r"AI Suggestion.*?:.*?{}[^\n]*columns?[^:]*: "

SOURCE_COMMENT_REQUESTS = f"""
SELECT source_file_id, {_column_names_sql("source_text", _MARKER.format("(?:add|include|missing)"))} AS add_columns,
    {_column_names_sql("source_text", _MARKER.format("remove"))} AS remove_columns
FROM source_files"""

SOURCE_INCLUDE_CLOSURE = """
WITH RECURSIVE lines AS (SELECT *, unnest(string_split(source_text, chr(10))) AS line FROM source_files),
includes AS (
    SELECT DISTINCT l.source_file_id AS a, f.source_file_id AS b
    FROM lines l JOIN source_files f ON l.repo_id = f.repo_id AND suffix(f.file_name, '.py')
        AND if(suffix(line, chr(13)), line[:-2], line) = '# MAGIC %run "./' || f.file_name[:-4] || '"'
),
chains AS (
    SELECT a, b, [b] AS visited FROM includes
    UNION ALL
    SELECT c.a, i.b, list_append(visited, i.b) FROM chains c JOIN includes i ON i.a = c.b WHERE i.b NOT IN visited
)
SELECT a AS source_file_id, b AS included_file_id, min(len(visited))::INTEGER AS hops FROM chains GROUP BY ALL"""

KEYWORD_FILE_MATCHES = f"""
WITH RECURSIVE {_TICKETS}, {_CANDIDATES}
SELECT source_file_id, keyword, repo_id, file_name, count(*) AS issue_count
FROM (SELECT repo_id, unnest(keywords) AS keyword FROM tickets) JOIN candidates USING (repo_id)
WHERE contains(lower(file_name), keyword) GROUP BY ALL"""

ISSUE_FILE_SCORES = f"""
WITH RECURSIVE {_RANKED} SELECT * EXCLUDE (repo_id, fixed_file_id, file_name) FROM ranked WHERE score > 0"""

ISSUE_BEST_FILE = f"""
WITH RECURSIVE {_RANKED}
SELECT issue_id, source_file_id, file_name, score FROM issues LEFT JOIN best USING (issue_id)"""


def _merge_requests_sql(column: str) -> str:
    new_requests_sql = f"[n FOR n, place IN m.{column} IF list_position(m.{column}, n) = place AND n NOT IN t.{column}]"
    return f"list_concat(t.{column}, {new_requests_sql}) AS {column}"


ISSUE_TRIAGE = f"""
WITH RECURSIVE {_RANKED}
SELECT issue_id, summary, description, source_file_id, file_name, score, {_merge_requests_sql("add_columns")},
    {_merge_requests_sql("remove_columns")}
FROM tickets t LEFT JOIN best USING (issue_id) LEFT JOIN ({SOURCE_COMMENT_REQUESTS}) m USING (source_file_id)"""

FILE_COLUMN_BACKLOG = f"""
WITH RECURSIVE {_RANKED},
requests AS (
    SELECT issue_id, created_at, upper(unnest(add_columns)) AS column_name, true AS adds FROM tickets
    UNION SELECT issue_id, created_at, upper(unnest(remove_columns)), false FROM tickets
)
SELECT source_file_id, column_name, count(*) FILTER (adds) AS add_issues, count(*) FILTER (NOT adds) AS remove_issues,
    add_issues > 0 AND remove_issues > 0 AS contested, min(created_at) AS first_asked,
    bool_or(contains(lower(ifnull(source_text, '')), lower(column_name))) AS mentioned
FROM requests JOIN best USING (issue_id) JOIN source_files USING (source_file_id)
WHERE column_name <> '' GROUP BY source_file_id, column_name"""

REQUESTED_FEED_COLUMNS = f"""
WITH RECURSIVE {_TICKETS}, {ENTRIES},
asked AS (
    SELECT column_name, count(DISTINCT issue_id) AS issue_count, min(created_at) AS first_asked
    FROM (SELECT *, upper(unnest(add_columns)) AS column_name FROM tickets) WHERE column_name <> '' GROUP BY ALL
)
SELECT asked.*, count(stamp) AS deliveries, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM asked LEFT JOIN deliveries ON list_contains(string_split(header_line, '|'), column_name) GROUP BY ALL"""

FIXED_FILE_RANKS = f"""
WITH RECURSIVE {_RANKED} SELECT issue_id, repo_id, file_rank AS rank FROM ranked WHERE source_file_id = fixed_file_id"""

TRIAGE_ACCURACY = f"""
WITH RECURSIVE {_RANKED}
SELECT repo_id, count(*) AS labelled, count(*) FILTER (file_rank = 1) AS top1, count(*) FILTER (file_rank <= 5) AS top5,
    avg(1 / file_rank) AS mean_reciprocal_rank
FROM ranked WHERE source_file_id = fixed_file_id GROUP BY repo_id"""

FIXABLE_FILES = (
    f"WITH {_CANDIDATES} SELECT source_file_id, repo_id, file_name FROM candidates"
)

"""Subqueries in DuckDB's SQL that the statements beside the queries share."""

# White space: U+0009-U+000D, U+001C-U+001F and the Unicode separators that allow a line break.
BLANK_PATTERN = (
    r"'[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]*'"
)

FIELDS = "(CASE WHEN regexp_full_match(line, ',+') THEN [] ELSE string_split(rtrim(line, ','), ',') END)"
NON_EMPTY_FIELDS = "list_filter(string_split(line, ','), lambda f: f <> '')"
LINE_TOKENS = "(CASE WHEN regexp_full_match(line, ' +') THEN [] ELSE string_split(rtrim(line, ' '), ' ') END)"
LINE_WORDS = "list_filter(string_split(line, ' '), lambda w: w <> '')"
UTC_DAY = "CAST(make_timestamp(epoch_us(file_time)) AS DATE)"

TOKENS = f"(SELECT line_id, file_time, unnest({LINE_TOKENS}) AS word FROM text_lines)"

WORDS = f"""(
    SELECT line_id, file_path, file_time, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           unnest({LINE_WORDS}) AS word
    FROM text_lines)"""

WORD_PAIRS = f"""(
    SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word
    FROM (SELECT {LINE_WORDS} AS w FROM text_lines) WHERE len(w) > 1)"""

_KEYED_TEMPLATE = """(
    SELECT *, split_part(line, ',', 1) AS key FROM {} WHERE NOT regexp_full_match(line, ',+'))"""
KEYED_STUDENTS = _KEYED_TEMPLATE.format("student_lines")
KEYED_RECORDS = _KEYED_TEMPLATE.format("record_lines")

ROSTER_ENTRIES = """(
    SELECT *, split_part(line, ',', 1) AS key, split_part(line, ',', 2) AS name,
           split_part(line, ',', 3) AS class_code
    FROM student_lines WHERE key <> '' AND name <> '')"""

CURRENT_ROSTER_ENTRIES = f"""(
    SELECT key, name, class_code, file_time FROM {ROSTER_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_time DESC, line_id DESC) = 1)"""

RECORD_FIELDS = """(
    SELECT *, split_part(line, ',', 1) AS key, split_part(line, ',', 2) AS subject,
           split_part(line, ',', 3) AS mark_text, split_part(line, ',', 4) AS date_text,
           CASE WHEN regexp_full_match(mark_text, '[0-9]{1,3}')
                THEN TRY_CAST(mark_text AS INT) END AS mark,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND date_text >= '0001' THEN TRY_CAST(date_text AS DATE) END AS exam_date
    FROM record_lines)"""

MARKS = f"(SELECT * FROM {RECORD_FIELDS} WHERE key <> '' AND subject <> '' AND mark IS NOT NULL)"

BEST_MARKS = f"(SELECT key, subject, max(mark) AS best_mark FROM {MARKS} GROUP BY ALL)"

SCORES = """(
    SELECT *, split_part(line, ',', 1) AS label, TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS k
    FROM score_lines WHERE regexp_full_match(line, '[^,]*,[+-]?[0-9]+,*') AND k IS NOT NULL)"""

BUCKETED_SCORES = f"""(
    SELECT *, CASE WHEN k >= 68 THEN 2 WHEN k >= 34 THEN 1 ELSE 0 END AS bucket
    FROM {SCORES} WHERE k > -34)"""

LOOKUP_NAMES = f"""(
    SELECT f[1] AS key, arg_max(f[2], line_no) AS name
    FROM (SELECT line_no, {NON_EMPTY_FIELDS} AS f FROM lookup_lines) WHERE len(f) >= 2 GROUP BY 1)"""

VALID_NAMES = (
    f"(SELECT * FROM {LOOKUP_NAMES} WHERE NOT regexp_full_match(name, {BLANK_PATTERN}))"
)

ENRICHED_RECORDS = f"""(
    SELECT line_id, key, name, f[2] AS f1, f[3] AS f2
    FROM (SELECT line_id, {NON_EMPTY_FIELDS} AS f FROM record_lines)
    JOIN {VALID_NAMES} ON f[1] = key WHERE len(f) >= 3)"""

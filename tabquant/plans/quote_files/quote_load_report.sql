-- Every line of every file is ignored, rejected, a duplicate or loaded.
WITH prepared AS (
  SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS line,
         line_no = min(line_no) OVER (PARTITION BY file_name) AS skipped
  FROM quote_lines),
split AS (
  SELECT *,
         CASE WHEN contains(line, '"') THEN
           list_transform(
             string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), ''), ','),
             lambda x: replace(x, chr(1), ','))
         ELSE string_split(line, ',') END AS fields
  FROM prepared),
checked AS (
  SELECT *,
         CASE WHEN trim(line) = '' THEN 'blank'
              WHEN lower(trim(fields[1])) = 'date' THEN 'header'
              WHEN len(fields) <> 7 THEN 'field_count'
              WHEN NOT (regexp_full_match(trim(fields[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_cast(trim(fields[1]) AS DATE) IS NOT NULL) THEN 'bad_date'
              WHEN NOT (regexp_full_match(trim(fields[2]), '-?[0-9]+(\.[0-9]{1,5})?')
                        AND try_cast(trim(fields[2]) AS DECIMAL(10,5)) IS NOT NULL
                        AND regexp_full_match(trim(fields[3]), '-?[0-9]+(\.[0-9]{1,5})?')
                        AND try_cast(trim(fields[3]) AS DECIMAL(10,5)) IS NOT NULL
                        AND regexp_full_match(trim(fields[4]), '-?[0-9]+(\.[0-9]{1,5})?')
                        AND try_cast(trim(fields[4]) AS DECIMAL(10,5)) IS NOT NULL
                        AND regexp_full_match(trim(fields[5]), '-?[0-9]+(\.[0-9]{1,5})?')
                        AND try_cast(trim(fields[5]) AS DECIMAL(10,5)) IS NOT NULL
                        AND regexp_full_match(trim(fields[6]), '-?[0-9]+')
                        AND try_cast(trim(fields[6]) AS BIGINT) IS NOT NULL
                        AND regexp_full_match(trim(fields[7]), '-?[0-9]+')
                        AND try_cast(trim(fields[7]) AS BIGINT) IS NOT NULL) THEN 'bad_number'
              ELSE 'parsed' END AS status
  FROM split),
parsed AS (
  SELECT file_name, line_no,
         row_number() OVER (PARTITION BY upper(split_part(file_name, '.', 1)), CAST(trim(fields[1]) AS DATE)
                            ORDER BY line_no, file_name) AS rn
  FROM checked WHERE status = 'parsed' AND NOT skipped),
told AS (
  SELECT c.file_name, CASE WHEN skipped OR status IN ('blank', 'header') THEN 'ignored'
                           WHEN status <> 'parsed' THEN 'rejected'
                           WHEN p.rn = 1 THEN 'loaded' ELSE 'duplicate' END AS fate
  FROM checked c LEFT JOIN parsed p ON p.file_name = c.file_name AND p.line_no = c.line_no)
SELECT file_name, upper(split_part(file_name, '.', 1)) AS symbol, count(*) AS n_lines,
       count(*) FILTER (fate = 'ignored') AS n_ignored, count(*) FILTER (fate = 'rejected') AS n_rejected,
       count(*) FILTER (fate = 'duplicate') AS n_duplicates, count(*) FILTER (fate = 'loaded') AS n_loaded
FROM told GROUP BY file_name

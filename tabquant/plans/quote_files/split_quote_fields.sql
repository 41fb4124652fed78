-- Plain comma split: trailing empty fields dropped, an empty line gives one empty field.
WITH prepared AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS line FROM quote_lines),
split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM prepared)
SELECT file_name, line_no, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM split

-- Lines that differ from their file's first line, compared exactly.
SELECT l.file_name, l.line_no, l.value
FROM quote_lines l
LEFT JOIN (SELECT file_name, value AS header FROM quote_lines WHERE line_no = 1) h
  ON l.file_name = h.file_name
WHERE h.header IS NULL OR l.value <> h.header

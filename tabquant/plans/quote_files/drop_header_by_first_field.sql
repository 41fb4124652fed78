-- Lines whose text before the first comma is not exactly 'Date'.
SELECT file_name, line_no, value FROM quote_lines WHERE split_part(value, ',', 1) <> 'Date'

WITH {{uploaded}}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL

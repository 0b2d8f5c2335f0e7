SELECT file_name, line_no, reason FROM classified WHERE reason IS NOT NULL

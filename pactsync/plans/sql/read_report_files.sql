-- records: latin_files standard_files file_lines file_records
SELECT * EXCLUDE (received_at, report_id, line_no) FROM records

-- records: latin_files standard_files file_lines file_records
SELECT * FROM refreshed

SELECT dt_inic_vig, inicio_vigencia, count(*) AS row_count FROM parsed GROUP BY ALL

SELECT
    id, inicio_vigencia,
    inicio_vigencia IN (DATE '1900-01-01', DATE '9999-12-31') AS placeholder,
    coalesce(inicio_vigencia < data_assinatura, false) AS before_signing,
    coalesce(year(inicio_vigencia) - ano_contrato::HUGEINT NOT IN (0, 1), false) AS outside_year
FROM refreshed
WHERE placeholder OR before_signing OR outside_year

(coalesce(edad_madre BETWEEN 10 AND 60, true) AND coalesce(ano BETWEEN 2000 AND 2035, true))

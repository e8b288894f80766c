CASE
    WHEN regexp_matches(fecha_nacimiento, '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}( |$)')
        THEN try_cast(left(fecha_nacimiento, 10) AS DATE)
    WHEN regexp_full_match(fecha_nacimiento, '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
        THEN try_strptime(fecha_nacimiento, '%d/%m/%Y')::DATE
    WHEN regexp_full_match(fecha_nacimiento, '[0-9]{5}') AND fecha_nacimiento BETWEEN '00002' AND '73050'
        THEN DATE '1899-12-30' + try_cast(fecha_nacimiento AS INTEGER)
END

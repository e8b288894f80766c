CASE WHEN regexp_full_match($1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $1 NOT LIKE '0000%' THEN try_cast($1 AS DATE) END

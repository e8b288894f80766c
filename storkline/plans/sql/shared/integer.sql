CASE WHEN {{is_number {{trim $1}}}}
     THEN try_cast(trunc(try_cast({{trim $1}} AS DECIMAL(38, 18))) AS BIGINT) END

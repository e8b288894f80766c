CASE WHEN $1 NOT IN {{null_tokens}} THEN nullif({{trim $1}}, '') END

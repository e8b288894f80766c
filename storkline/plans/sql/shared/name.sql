-- DuckDB has no compatibility decomposition, so the signs that registers use are spelt out.
trim(regexp_replace(regexp_replace(regexp_replace(
    replace(replace(replace(
        translate(strip_accents(lower($1)), 'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚªº²³', 'abcdefghijklmnopqrstuvwxyzao23'),
        'ﬁ', 'fi'), '½', '12'), '№', 'o'),
    '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', '_', 'g'), '[^a-z0-9_]', '', 'g'), '_+', '_', 'g'), '_')

WITH {{located_births}},
shares AS (
    SELECT ano, municipality_id, municipality_name, count(*) AS births,
           count(*) FILTER (edad_madre < 20) AS teen_births, teen_births / births AS teen_share
    FROM located_births
    WHERE municipality_id IS NOT NULL AND ano IS NOT NULL AND edad_madre IS NOT NULL
    GROUP BY ano, municipality_id, municipality_name
    HAVING births >= 20
)
SELECT ano,
       row_number() OVER (PARTITION BY ano ORDER BY teen_share DESC, births DESC, municipality_id)::INTEGER AS rank_no,
       municipality_id, municipality_name, births, teen_births, teen_share
FROM shares
QUALIFY rank_no <= 10

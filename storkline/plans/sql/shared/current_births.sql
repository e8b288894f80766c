{{cleaned}},
current_births AS (
    SELECT *, {{birth_date}} AS birth_date FROM cleaned WHERE {{in_range}} QUALIFY {{is_last_version}}
)

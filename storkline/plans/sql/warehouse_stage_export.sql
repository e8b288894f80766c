WITH {{cleaned}}
SELECT row_id, ingest_date, {{register_columns}}, peso_gramos, observaciones FROM cleaned WHERE {{in_range}}

WITH {{cleaned}}
SELECT row_id, hospital_id, ingest_date, {{register_columns}} FROM cleaned WHERE {{in_range}}

WITH {{cleaned}}
SELECT * FROM cleaned

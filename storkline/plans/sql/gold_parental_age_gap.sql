WITH {{current_births}}
SELECT edad_madre, count(*) AS births, count(*) - count(gap) AS father_unknown,
       avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap, median(gap)::DOUBLE AS median_gap
FROM (SELECT edad_madre, CASE WHEN edad_padre BETWEEN 10 AND 90 THEN edad_padre - edad_madre END AS gap
      FROM current_births)
WHERE edad_madre IS NOT NULL
GROUP BY edad_madre

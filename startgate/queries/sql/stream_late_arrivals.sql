-- uses: dated_rows
SELECT landing_day, count(*) AS n_rows, count(DISTINCT source_id) AS n_files,
       count(*) FILTER (race_day IS NULL) AS n_undated,
       max(landing_day - race_day)::INT AS max_delay_days, avg(landing_day - race_day) AS mean_delay_days
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landing_day FROM dated_rows)
GROUP BY landing_day

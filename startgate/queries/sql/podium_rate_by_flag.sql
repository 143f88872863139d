-- uses: deduplicate_results
SELECT discipline, flag, flag_value, count(*) AS starts, sum(podium)::BIGINT AS podiums,
       avg(podium) AS podium_rate, avg(wcp) AS mean_wcp
FROM deduplicate_results
UNPIVOT (flag_value FOR flag IN (
    own_trainer, home_race, startmorning, startafternoon, earlyseason, midseason, top20, top21_30))
GROUP BY discipline, flag, flag_value

-- uses: deduplicate_results
SELECT name, gender, birthyear, starts,
       first(name) OVER (PARTITION BY plain, gender, birthyear ORDER BY starts DESC, name) AS canonical_name,
       count(*) OVER person AS n_spellings,
       (sum(starts) OVER person)::BIGINT AS career_starts,
       (sum(wcp) OVER person)::BIGINT AS career_wcp,
       count(*) OVER (PARTITION BY plain) > count(*) OVER person AS has_namesake
FROM (
    SELECT name, gender, (year(date) - age)::INT AS birthyear, count(*) AS starts, sum(wcp) AS wcp,
           trim(regexp_replace(nfc_normalize(lower(name)), '[\pZ\x09-\x0D\x85]+', ' ', 'g'), ' ') AS plain
    FROM deduplicate_results
    GROUP BY ALL
)
WINDOW person AS (PARTITION BY plain, gender, birthyear)

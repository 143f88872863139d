SELECT *
FROM (
    SELECT url, page_id, page_kind, season_code, length(html)::INT AS html_length,
           count(*) OVER (PARTITION BY url) AS n_fetches
    FROM race_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
WHERE season_code BETWEEN 2025 AND 2025

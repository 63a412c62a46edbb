-- Each category's profit in every month, year to date and a year earlier.
-- uses: fact_order
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS sold_in, sum(profit::DECIMAL(38, 4)) AS profit
    FROM fact_order
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, earliest, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT category, min(sold_in) OVER () AS earliest, max(sold_in) OVER () AS latest FROM sold)
)
SELECT
    c.category,
    month_start,
    round(coalesce(sum(profit) FILTER (sold_in = month_start), 0), 2)::DOUBLE AS total_profit,
    round(coalesce(sum(profit) FILTER (year(sold_in) = year(month_start)), 0), 2)::DOUBLE AS year_to_date,
    CASE WHEN month_start - INTERVAL 1 YEAR >= earliest THEN
        round(coalesce(sum(profit) FILTER (sold_in = month_start - INTERVAL 1 YEAR), 0), 2)::DOUBLE
    END AS prior_year_profit
FROM calendar AS c
LEFT JOIN sold AS s ON s.category IS NOT DISTINCT FROM c.category AND sold_in <= month_start
GROUP BY c.category, month_start, earliest

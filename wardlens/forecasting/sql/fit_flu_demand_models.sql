-- Each coefficient is the slope on the part of its regressor that the other can't explain.
WITH partialled AS (
    SELECT *,
           interest - degrees * regr_slope(interest, degrees) OVER region AS own_interest,
           degrees - interest * regr_slope(degrees, interest) OVER region AS own_degrees,
           count(*) OVER region >= 10
               AND var_pop(degrees) OVER region > 1e-20
               AND corr(interest, degrees) OVER region ** 2 < 1 - 1e-12 AS is_solvable
    FROM (${flu_examples})
    WINDOW region AS (PARTITION BY region_name)
),
fitted AS (
    SELECT *,
           CASE WHEN is_solvable THEN regr_slope(flu, own_interest) OVER region END AS search_coef,
           CASE WHEN is_solvable THEN regr_slope(flu, own_degrees) OVER region END AS temp_coef
    FROM partialled
    WINDOW region AS (PARTITION BY region_name)
)
SELECT region_name,
       count(*) AS examples,
       avg(flu - search_coef * interest - temp_coef * degrees) AS intercept,
       search_coef, temp_coef,
       stddev_pop(flu - search_coef * interest - temp_coef * degrees) AS rmse
FROM fitted
GROUP BY ALL

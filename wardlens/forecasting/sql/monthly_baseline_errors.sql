-- Each backtested month's examples, and the error of assuming no change.
WITH examples AS (${week_ahead_outcomes})
SELECT month_start,
       (SELECT count(*) FROM examples WHERE target_date < month_start) AS train_examples,
       count(*) AS test_examples,
       avg(abs(actual_rate - current_rate)) AS baseline_mae
FROM (SELECT *, date_trunc('month', report_date)::DATE AS month_start FROM examples)
GROUP BY month_start
HAVING month_start > (SELECT min(target_date) FROM examples)

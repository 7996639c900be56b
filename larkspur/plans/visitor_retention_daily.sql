-- Visitors of each first day that are active again on each later day.
WITH days AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
  FROM user_behavior WHERE user_id IS NOT NULL AND NOT epoch_s BETWEEN 0 AND 86399
), cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id
), sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS day_no, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size

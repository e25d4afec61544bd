-- Whether every submitted parameter row may run (reason wording aside).
SELECT run_id, job,
  coalesce(CASE job
    WHEN 'outliers' THEN set_id IS NOT NULL AND d > 0 AND m >= 0 AND k >= 1 AND l >= 1
    WHEN 'kcenter' THEN set_id IS NOT NULL AND m >= 0 AND k >= 1 AND l >= 1
    WHEN 'frequent' THEN stream_id IS NOT NULL AND n >= 1 AND epsilon > 0 AND epsilon < phi AND phi <= 1 AND delta > 0 AND delta < 1 AND seed IS NOT NULL
    WHEN 'distinct' THEN stream_id IS NOT NULL AND threshold >= 1
    ELSE false END, false) AS valid
FROM run_params

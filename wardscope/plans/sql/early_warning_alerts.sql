-- Times at which the early warning score of an admission reaches 7.
WITH measured AS (
  SELECT hadm_id, charttime, CASE itemid WHEN 220179 THEN 220050 ELSE itemid END AS sign, valuenum AS v
  FROM chartevents
  WHERE itemid IN (220210, 220277, 220050, 220179, 220045, 223761) AND valuenum > 0 AND valuenum < 9999
), points AS (
  SELECT hadm_id, charttime, sign, max(CASE sign
    WHEN 220210 THEN CASE WHEN v <= 8 THEN 3 WHEN v <= 11 THEN 1 WHEN v <= 20 THEN 0 WHEN v <= 24 THEN 2 ELSE 3 END
    WHEN 220277 THEN CASE WHEN v <= 91 THEN 3 WHEN v <= 93 THEN 2 WHEN v <= 95 THEN 1 ELSE 0 END
    WHEN 220050 THEN CASE WHEN v <= 90 THEN 3 WHEN v <= 100 THEN 2 WHEN v <= 110 THEN 1 WHEN v <= 219 THEN 0 ELSE 3 END
    WHEN 220045 THEN CASE WHEN v <= 40 THEN 3 WHEN v <= 50 THEN 1 WHEN v <= 90 THEN 0 WHEN v <= 110 THEN 1 WHEN v <= 130 THEN 2 ELSE 3 END
    ELSE CASE WHEN v <= 95 THEN 3 WHEN v <= 96.8 THEN 1 WHEN v <= 100.4 THEN 0 WHEN v <= 102.2 THEN 1 ELSE 2 END END) AS p
  FROM measured GROUP BY ALL
), latest AS (
  SELECT a.hadm_id, a.charttime, b.sign, arg_max(b.p, b.charttime) AS p
  FROM (SELECT DISTINCT hadm_id, charttime FROM points) a
  JOIN points b ON b.hadm_id = a.hadm_id AND b.charttime BETWEEN a.charttime - INTERVAL 24 HOUR AND a.charttime
  GROUP BY ALL
), scores AS (
  SELECT hadm_id, charttime, sum(p)::INTEGER AS score FROM latest GROUP BY ALL
)
SELECT hadm_id, charttime AS alert_time, score
FROM (SELECT *, lag(score) OVER (PARTITION BY hadm_id ORDER BY charttime) AS before FROM scores)
WHERE score >= 7 AND coalesce(before, 0) < 7

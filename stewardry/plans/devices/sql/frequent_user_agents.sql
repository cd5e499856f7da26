SELECT captured AS user_agent, count(DISTINCT capture_id) AS captures,
       (sum(captures) OVER ())::BIGINT AS total
FROM device_captures WHERE question = 'userAgent' AND captured <> ''
GROUP BY captured QUALIFY captures * 100 >= total

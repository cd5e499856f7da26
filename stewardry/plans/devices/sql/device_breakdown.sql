SELECT survey_id, platform, is_mobile, count(*) AS response_count,
       count(*) / sum(count(*)) OVER (PARTITION BY survey_id) AS share
FROM (
    SELECT survey_id, contains(lower(captured), 'mobile') AS is_mobile,
           coalesce(nullif(lower(trim(regexp_extract(captured, '\(([^;)]*)[;)]', 1), ' ')), ''),
                    'unknown') AS platform
    FROM winning_captures JOIN live_responses USING (response_id)
    WHERE question = 'userAgent' AND survey_id IS NOT NULL
)
GROUP BY survey_id, platform, is_mobile

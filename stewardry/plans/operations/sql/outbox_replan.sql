WITH runs (run_no, earlier_cutoff, cutoff) AS (
    VALUES (1, NULL, TIMESTAMP '2023-01-01'),
           (2, TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-24'),
           (3, TIMESTAMP '2023-06-24', TIMESTAMP '2023-01-01'),
           (4, TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-01')
),
planned AS (
    SELECT run_no, survey_id, count(*) FILTER (last_edit < earlier_cutoff) AS ids_before,
           count(*) FILTER (last_edit < cutoff) AS pending_ids
    FROM live_responses JOIN runs ON last_edit < greatest(earlier_cutoff, cutoff)
    WHERE survey_id IS NOT NULL GROUP BY ALL
)
SELECT run_no, survey_id,
       CASE WHEN ids_before = 0 THEN 'new'
            WHEN pending_ids = 0 THEN 'withdrawn'
            WHEN pending_ids = ids_before THEN 'unchanged'
            ELSE 'replaced' END AS change,
       (pending_ids + 99) // 100 AS pending_requests, pending_ids
FROM planned

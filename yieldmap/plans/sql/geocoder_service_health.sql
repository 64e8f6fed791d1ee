WITH requests AS (
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS reply,
           reply ->> '$.address.postcode' AS answer,
           count(answer) OVER (
               PARTITION BY latitude, longitude ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_answers
    FROM geocoder_replies
)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS request_day, count(*) AS request_count,
       count(*) FILTER (http_status IS NULL) AS timed_out, count(*) FILTER (http_status <> 200) AS refused,
       count(answer) AS found, count(reply) - count(answer) AS missed, count(*) FILTER (earlier_answers > 0) AS needless
FROM requests GROUP BY request_day

-- Participant rows per event per UTC hour.
SELECT event_id, date_trunc('hour', registered_at) AS hour, CAST(count(*) AS BIGINT) AS arrivals
FROM participants GROUP BY 1, 2

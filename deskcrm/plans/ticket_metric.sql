-- Latest metric versions per ticket with calendar-minute values.
SELECT DISTINCT ticket_id, created_at, solved_at, reply_time_in_minutes.calendar AS ttfr,
       full_resolution_time_in_minutes.calendar AS ttr, reopens, replies,
       requester_wait_time_in_minutes.calendar AS requester_wait_time,
       agent_wait_time_in_minutes.calendar AS agent_wait_time, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn
      FROM ticket_metrics)
WHERE rn = 1

-- Latest rating per ticket, ties kept, copies removed.
SELECT DISTINCT id, assignee_id, group_id, requester_id, ticket_id, score, reason, comment,
       created_at, updated_at, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn
      FROM satisfaction_ratings)
WHERE rn = 1

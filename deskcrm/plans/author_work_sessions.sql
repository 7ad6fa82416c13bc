-- Sessions per human author with gaps of at most 30 minutes.
WITH au AS (SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits WHERE author_id <> -1),
flagged AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM au WINDOW w AS (PARTITION BY author_id ORDER BY created_at, id, ticket_id)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY author_id ORDER BY created_at, id, ticket_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS audits,
       count(DISTINCT ticket_id) AS tickets
FROM numbered GROUP BY author_id, session

-- Latest ratings per assignee with names of the assignee's latest user rows.
WITH sr AS (
  SELECT DISTINCT id, assignee_id, group_id, requester_id, ticket_id, score, reason, comment, created_at, updated_at
  FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn FROM satisfaction_ratings)
  WHERE rn = 1
), cnt AS (
  SELECT assignee_id, count(*) AS ratings, CAST(sum(CASE WHEN score = 'good' THEN 1 ELSE 0 END) AS BIGINT) AS good,
         CAST(sum(CASE WHEN score = 'bad' THEN 1 ELSE 0 END) AS BIGINT) AS bad
  FROM sr GROUP BY assignee_id
), names AS (
  SELECT DISTINCT id, name FROM (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn FROM users) WHERE rn = 1
)
SELECT c.assignee_id, n.name AS assignee, c.ratings, c.good, c.bad,
       100.0 * c.good / NULLIF(c.good + c.bad, 0) AS csat
FROM cnt c LEFT JOIN names n ON n.id = c.assignee_id

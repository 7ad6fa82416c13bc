-- Tickets created and now solved per organization and month.
WITH latest AS (
  SELECT DISTINCT * EXCLUDE (rk)
  FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM tickets) WHERE rk = 1
)
SELECT organization_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
       count(DISTINCT id) AS tickets,
       count(DISTINCT CASE WHEN status IN ('solved', 'closed') THEN id END) AS solved
FROM latest GROUP BY ALL

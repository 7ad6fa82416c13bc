-- Rows at each ticket's highest _sdc_sequence, exact copies removed.
SELECT DISTINCT * EXCLUDE (rk)
FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM tickets)
WHERE rk = 1

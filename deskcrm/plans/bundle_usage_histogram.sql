-- Tickets per bundle-usage answer (NULL is an answer).
WITH td AS (
  SELECT DISTINCT ticket_id, field_id, value, value_binary FROM (
    SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn FROM (
      SELECT id AS ticket_id, f.id AS field_id, f.value AS value, f.value__bo AS value_binary, _sdc_sequence
      FROM (SELECT id, _sdc_sequence, unnest(custom_fields) AS f FROM tickets))) WHERE rn = 1
)
SELECT bundle_usage, count(*) AS count FROM (
  SELECT DISTINCT ticket_id, value_binary AS bundle_usage FROM td WHERE field_id = 360000036206 AND value IS NOT NULL)
GROUP BY bundle_usage

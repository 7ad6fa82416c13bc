-- Distinct non-NULL values of custom field 47641647 in the latest versions.
WITH elems AS (
  SELECT id AS ticket_id, f.id AS field_id, f.value AS value, _sdc_sequence
  FROM (SELECT id, _sdc_sequence, unnest(custom_fields) AS f FROM tickets)
), latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn
                 FROM elems) WHERE rn = 1
)
SELECT DISTINCT ticket_id, value AS cause FROM latest WHERE field_id = 47641647 AND value IS NOT NULL

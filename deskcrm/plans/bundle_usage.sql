-- Boolean bundle-usage answer where the text value is present, latest versions.
WITH elems AS (
  SELECT id AS ticket_id, f.id AS field_id, f.value AS value, f.value__bo AS value_binary, _sdc_sequence
  FROM (SELECT id, _sdc_sequence, unnest(custom_fields) AS f FROM tickets)
), latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn
                 FROM elems) WHERE rn = 1
)
SELECT DISTINCT ticket_id, value_binary AS bundle_usage FROM latest
WHERE field_id = 360000036206 AND value IS NOT NULL

-- Custom field elements of the newest versions that have any, ties kept.
WITH elems AS (
  SELECT id AS ticket_id, f.id AS field_id, f.value AS value, f.value__bo AS value_binary,
         updated_at, _sdc_sequence
  FROM (SELECT id, updated_at, _sdc_sequence, unnest(custom_fields) AS f FROM tickets)
)
SELECT DISTINCT ticket_id, field_id, value, value_binary, updated_at, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn FROM elems)
WHERE rn = 1

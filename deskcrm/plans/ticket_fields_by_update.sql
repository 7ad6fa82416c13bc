-- Custom fields of ticket 1's versions with the latest updated_at among versions that have fields.
WITH elems AS (
  SELECT id AS ticket_id, f.id AS field_id, f.value AS value, f.value__bo AS value_binary, updated_at
  FROM (SELECT id, updated_at, unnest(custom_fields) AS f FROM tickets WHERE id IN (1))
)
SELECT DISTINCT ticket_id, field_id, value, value_binary, updated_at, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) AS rn FROM elems)
WHERE rn = 1

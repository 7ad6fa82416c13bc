-- Every event of every audit (no watermark), one row per distinct tuple.
SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)

-- Distinct latest values of each known custom field side by side per ticket.
WITH td AS (
  SELECT DISTINCT ticket_id, field_id, value, value_binary FROM (
    SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rn FROM (
      SELECT id AS ticket_id, f.id AS field_id, f.value AS value, f.value__bo AS value_binary, _sdc_sequence
      FROM (SELECT id, _sdc_sequence, unnest(custom_fields) AS f FROM tickets))) WHERE rn = 1
)
SELECT ticket_id,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 33471847 AND value IS NOT NULL), [])) AS priority,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 33020448 AND value IS NOT NULL), [])) AS component,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 47641647 AND value IS NOT NULL), [])) AS cause,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 24843497 AND value IS NOT NULL), [])) AS kafka_version,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 26235617 AND value IS NOT NULL), [])) AS java_version,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE field_id = 26235607 AND value IS NOT NULL), [])) AS operating_system,
  list_sort(coalesce(list(DISTINCT value_binary) FILTER (WHERE field_id = 360000036206 AND value IS NOT NULL
                                                         AND value_binary IS NOT NULL), [])) AS bundle_usage,
  count(DISTINCT field_id) AS fields
FROM td GROUP BY ticket_id

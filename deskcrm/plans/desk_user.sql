-- Latest user versions, ties kept, copies removed.
SELECT DISTINCT id, name, created_at, updated_at, email, role, organization_id,
       default_group_id AS group_id, time_zone, suspended, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn FROM users)
WHERE rn = 1

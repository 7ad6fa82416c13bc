-- Newest row per CRM role id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, parentroleid) AS rn
  FROM crm_user_roles)
WHERE rn = 1

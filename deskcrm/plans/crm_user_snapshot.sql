-- Newest row per CRM user id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, firstname, lastname,
    email, userroleid, isactive, lastmodifieddate) AS rn
  FROM crm_users)
WHERE rn = 1

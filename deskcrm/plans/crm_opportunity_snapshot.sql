-- Live opportunity rows only, then the newest per id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, accountid,
    stagename, amount, closedate, isdeleted) AS rn
  FROM crm_opportunities WHERE isdeleted = false)
WHERE rn = 1

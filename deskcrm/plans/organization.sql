-- Latest organization versions with flattened fields and contract dates as dates.
SELECT DISTINCT id, name, organization_fields.subscription_type, organization_fields.organization_type,
       organization_fields.technical_account_manager AS tam, organization_fields.timezone,
       organization_fields.systems_engineer, organization_fields.region, organization_fields.customer_id,
       organization_fields.critical_customer,
       CAST(substr(organization_fields.effective_date, 1, 10) AS DATE) AS effective_date,
       CAST(substr(organization_fields.renewal_date, 1, 10) AS DATE) AS renewal_date,
       created_at, deleted_at, details, notes, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn FROM organizations)
WHERE rn = 1

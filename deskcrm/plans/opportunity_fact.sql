-- Live opportunities with their current account's name.
WITH acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, ownerid,
      sales_engineer_se__c, eam_owner__c, account_manager_c, technical_account_manager__c,
      renewal_risk_status__c, subscription_tier__c, industry, uses_our_ip__c, isdeleted, systemmodstamp) AS rn
    FROM crm_accounts WHERE isdeleted = false) WHERE rn = 1
), opp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, accountid,
      stagename, amount, closedate, isdeleted) AS rn
    FROM crm_opportunities WHERE isdeleted = false) WHERE rn = 1
), usr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, firstname, lastname,
      email, userroleid, isactive, lastmodifieddate) AS rn FROM crm_users) WHERE rn = 1
), rol AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, parentroleid) AS rn
    FROM crm_user_roles) WHERE rn = 1
), opf AS (
  SELECT o.id, o.name, o.stagename, o.amount, o.closedate, o.accountid AS account_id, a.name AS account_name
  FROM opp o LEFT JOIN acc a ON a.id = o.accountid
), org AS (
  SELECT DISTINCT id, name, organization_fields.subscription_type, organization_fields.organization_type,
       organization_fields.customer_id, organization_fields.critical_customer,
       CAST(substr(organization_fields.effective_date, 1, 10) AS DATE) AS effective_date,
       CAST(substr(organization_fields.renewal_date, 1, 10) AS DATE) AS renewal_date, deleted_at
  FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn FROM organizations)
  WHERE rn = 1
), bridge AS (
  SELECT DISTINCT * FROM (
    SELECT p.account_name, p.name, p.id AS opportunity_id, g.name AS org_name, g.id AS org_id, p.account_id
    FROM org g JOIN opf p ON g.customer_id = substr(p.id, 1, 15)
    UNION ALL
    SELECT account_name, name, opportunity_id, org_name, org_id, account_id FROM org_account_overrides)
)
SELECT * FROM opf

-- Distinct accounts and rows per person and coverage role.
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
), rep AS (
  SELECT u.name AS user, u.firstname AS first_name, u.lastname AS last_name, 'Rep' AS role,
         r.name AS owner_role, a.id AS account_id, a.name AS account_name
  FROM acc a JOIN usr u ON u.id = a.ownerid JOIN rol r ON r.id = u.userroleid
), mgr AS (
  SELECT DISTINCT m.manager AS user, mu.firstname AS first_name, mu.lastname AS last_name, 'Manager' AS role,
         m.manager_role AS owner_role, rep.account_id, rep.account_name
  FROM rep JOIN role_mappings m ON m.role = rep.owner_role LEFT JOIN usr mu ON mu.id = m.manager_id
  WHERE m.manager_role <> 'Companywide'
), am AS (
  SELECT DISTINCT u.name, u.firstname, u.lastname, 'Account Manager', r.name, a.id, a.name
  FROM acc a LEFT JOIN usr u ON u.id = a.account_manager_c LEFT JOIN rol r ON r.id = u.userroleid
  WHERE a.account_manager_c IS NOT NULL
), eam AS (
  SELECT DISTINCT u.name, u.firstname, u.lastname, 'EAM', r.name, a.id, a.name
  FROM acc a LEFT JOIN usr u ON u.id = a.eam_owner__c LEFT JOIN rol r ON r.id = u.userroleid
  WHERE a.eam_owner__c IS NOT NULL
), se AS (
  SELECT DISTINCT u.name AS user, u.firstname AS first_name, u.lastname AS last_name, 'SE' AS role,
         r.name AS owner_role, a.id AS account_id, a.name AS account_name
  FROM acc a LEFT JOIN usr u ON u.id = a.sales_engineer_se__c LEFT JOIN rol r ON r.id = u.userroleid
  WHERE a.sales_engineer_se__c IS NOT NULL
), sem AS (
  SELECT DISTINCT m.manager, mu.firstname, mu.lastname, 'SE Manager', m.manager_role, se.account_id, se.account_name
  FROM se JOIN role_mappings m ON m.role = se.owner_role LEFT JOIN usr mu ON mu.id = m.manager_id
  WHERE m.manager_role <> 'Companywide' AND m.manager_role LIKE '%SE%' AND m.manager IS NOT NULL
), repmap AS (
  SELECT * FROM rep UNION ALL SELECT * FROM mgr UNION ALL SELECT * FROM am UNION ALL SELECT * FROM eam
  UNION ALL SELECT * FROM se UNION ALL SELECT * FROM sem
)
SELECT user, role, count(DISTINCT account_id) AS accounts, count(*) AS rows FROM repmap GROUP BY user, role

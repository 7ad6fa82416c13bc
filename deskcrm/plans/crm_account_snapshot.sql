-- Live account rows only, then the newest per id (ties broken by the remaining columns).
SELECT id, name, ownerid, sales_engineer_se__c, eam_owner__c, account_manager_c, technical_account_manager__c, renewal_risk_status__c, subscription_tier__c, industry, uses_our_ip__c, isdeleted, systemmodstamp, _sdc_batched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC, name, ownerid,
    sales_engineer_se__c, eam_owner__c, account_manager_c, technical_account_manager__c,
    renewal_risk_status__c, subscription_tier__c, industry, uses_our_ip__c, isdeleted, systemmodstamp) AS rn
  FROM crm_accounts WHERE isdeleted = false)
WHERE rn = 1

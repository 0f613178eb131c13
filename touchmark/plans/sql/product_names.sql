SELECT unnest(['dolphin', 'casatka', 'pills', 'gepard', 'monkey', 'gepard_saved']) AS crm_prod_nm

SELECT 'contact_history' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM contact_history)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'contact_offers' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM contact_offers)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'personal_offers' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM personal_offers)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'customer_reactions' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM customer_reactions)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'mobile_offers' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM mobile_offers)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'product_requests' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM product_requests)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'batch_contacts' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM batch_contacts)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'client_register' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM client_register)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'branch_dict' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM branch_dict)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'product_dict' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM product_dict)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'campaigns' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM campaigns)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))
UNION ALL
SELECT 'campaign_dict' AS table_name, column_name, row_cnt, row_cnt - filled AS null_cnt
FROM (SELECT count(*) AS row_cnt, count(COLUMNS(*)) FROM campaign_dict)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_cnt))))

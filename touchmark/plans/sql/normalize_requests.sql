SELECT CASE WHEN feed = 'gepard' AND upper(depo_product) = 'НАКОПИТЕЛЬНЫЙ' THEN 'gepard_saved' ELSE feed END
           AS crm_prod_nm,
       CASE feed WHEN 'casatka' THEN product_name WHEN 'pills' THEN product_type WHEN 'gepard' THEN depo_product
           ELSE product_nm END AS product_nm,
       CASE feed WHEN 'pills' THEN gold_customer_id ELSE customer_id END AS client_id_in_response_table,
       CASE feed WHEN 'pills' THEN pills_request_id WHEN 'gepard' THEN depo_request_id
           WHEN 'monkey' THEN mrtg_request_id ELSE request_id END AS request_id,
       request_dt, issue_id, issue_dt, start_dt,
       TRY_CAST(CAST(issue_sum AS VARCHAR) AS DECIMAL(25, 2)) AS issue_sum
FROM product_requests
WHERE feed IN ('dolphin', 'casatka', 'pills', 'monkey') OR (feed = 'gepard' AND depo_product IS NOT NULL)

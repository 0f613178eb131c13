-- uses: join_registered_clients
SELECT c.* EXCLUDE (branch_entity_id), b.branch_id, b.branch_nm
FROM join_registered_clients c LEFT JOIN branch_dict b ON b.branch_id = c.branch_entity_id

-- Newest version of every entity, kept only when that version is not deleted.
SELECT 'clusters' AS history, workspace_id, cluster_id AS entity_id, version_seq, change_time,
       cluster_name AS name
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, cluster_id
                                   ORDER BY change_time DESC, version_seq DESC) AS rn
      FROM clusters)
WHERE rn = 1 AND delete_time IS NULL
UNION ALL
SELECT 'instance_pools' AS history, workspace_id, instance_pool_id AS entity_id, version_seq, change_time,
       instance_pool_name AS name
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, instance_pool_id
                                   ORDER BY change_time DESC, version_seq DESC) AS rn
      FROM instance_pools)
WHERE rn = 1 AND delete_time IS NULL
UNION ALL
SELECT 'warehouses' AS history, workspace_id, warehouse_id AS entity_id, version_seq, change_time,
       warehouse_name AS name
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, warehouse_id
                                   ORDER BY change_time DESC, version_seq DESC) AS rn
      FROM warehouses)
WHERE rn = 1 AND delete_time IS NULL
UNION ALL
SELECT 'jobs' AS history, workspace_id, job_id AS entity_id, version_seq, change_time,
       name AS name
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id
                                   ORDER BY change_time DESC, version_seq DESC) AS rn
      FROM jobs)
WHERE rn = 1 AND delete_time IS NULL
UNION ALL
SELECT 'served_entities' AS history, workspace_id, served_entity_id AS entity_id, version_seq, change_time,
       served_entity_name AS name
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, served_entity_id
                                   ORDER BY change_time DESC, version_seq DESC) AS rn
      FROM served_entities)
WHERE rn = 1 AND endpoint_delete_time IS NULL

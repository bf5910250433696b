-- The gateways of each user's last listing that names any.
SELECT user_id, agent_id AS doc_id, agent_name, file_id
FROM ${listed_agents}
WHERE agent_id IS NOT NULL
QUALIFY file_id = max(file_id) OVER (PARTITION BY user_id)
    AND row_number() OVER (PARTITION BY file_id, agent_id ORDER BY position_no) = 1

-- The connection slot of every listed gateway.
SELECT file_id, position_no, user_id, agent_id, position_no % 5 AS slot_no
FROM ${listed_agents}

-- When each message meant for both topics first reached either.
SELECT log_id, collection_type, message_part,
    min(sent_at) FILTER (topic = 'store') AS store_at,
    min(sent_at) FILTER (topic = 'harmonize') AS harmonize_at,
    CASE WHEN harmonize_at IS NULL THEN 'store_only'
         WHEN store_at IS NULL THEN 'harmonize_only'
         WHEN abs(epoch_us(store_at) - epoch_us(harmonize_at)) > 3600000000 THEN 'delayed'
         ELSE 'both' END AS status
FROM ${numbered_messages}
WHERE source IN ('distributor', 'inventory', 'measures') AND topic IN ('store', 'harmonize')
GROUP BY 1, 2, 3

-- Each source with the roots above the organizations that hold it.
SELECT source_id, ancestor AS root_id, held.username, root.user_id,
    string_split(root.uri, '#')[1] || '#' AS namespace, min(hops) AS hops
FROM ${held_sources} held
JOIN ${organization_lineage} lineage USING (node)
JOIN graph_elements root ON root.element_id = ancestor
WHERE is_root AND hops > 0
GROUP BY ALL

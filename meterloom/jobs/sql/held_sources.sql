-- Each smart-meter source with the organizations that hold it.
SELECT DISTINCT s.element_id AS source_id, s.username, o.element_id AS node
FROM ${undirected_edges} e
JOIN graph_elements s ON s.element_id = e.one AND s.kind = 'MeterSource'
JOIN graph_elements o ON o.element_id = e.other AND o.kind = 'Organization'
WHERE e.kind = 'hasSource'

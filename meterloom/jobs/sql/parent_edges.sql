-- The distinct edges from an organization to its parent.
SELECT DISTINCT e.dst AS node, e.src AS parent
FROM graph_elements e
JOIN graph_elements p ON p.element_id = e.src AND p.kind = 'Organization'
JOIN graph_elements c ON c.element_id = e.dst AND c.kind = 'Organization'
WHERE e.kind = 'hasSubOrganization'

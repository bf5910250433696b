-- The parents, roots, depth and cycles of every organization.
WITH edges AS ${parent_edges}
SELECT node AS organization_id,
    (SELECT count(*) FROM edges WHERE edges.node = lineage.node) AS n_parents,
    count(*) FILTER (is_root) AS n_roots, min(hops) FILTER (is_root) AS min_depth,
    bool_or(EXISTS (
        SELECT 1 FROM edges WHERE edges.node = ancestor AND parent = lineage.node)) AS on_cycle
FROM ${organization_lineage} lineage
GROUP BY node

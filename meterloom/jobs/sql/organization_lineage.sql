-- Every organization with itself and all its ancestors, and the fewest climbs to each.
WITH RECURSIVE edges AS ${parent_edges},
climb (node, hops, frontier, seen) AS (
    SELECT element_id, 0, [element_id], [element_id]
    FROM graph_elements
    WHERE kind = 'Organization'
    UNION ALL
    SELECT f.node, hops + 1, list(DISTINCT parent), seen || list(DISTINCT parent)
    FROM (SELECT node, hops, seen, unnest(frontier) AS reached FROM climb) f
    JOIN edges ON edges.node = reached
    WHERE NOT list_contains(seen, parent)
    GROUP BY f.node, hops, seen
)
SELECT *, ancestor NOT IN (SELECT node FROM edges) AS is_root
FROM (SELECT node, unnest(frontier) AS ancestor, hops FROM climb)

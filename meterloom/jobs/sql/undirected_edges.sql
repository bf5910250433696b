-- Every edge in both directions.
SELECT kind, src AS one, dst AS other FROM graph_elements
UNION
SELECT kind, dst, src FROM graph_elements

-- The distinct supplies of each building code.
SELECT DISTINCT building_code, cups FROM graph_elements WHERE kind = 'BuildingSpace'

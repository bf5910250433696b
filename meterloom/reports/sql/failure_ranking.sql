-- Building names ranked by their failed polls from 27 March to 6 April 2022.
SELECT building_name, count(*) AS n_failed,
    row_number() OVER (ORDER BY count(*) DESC, building_name NULLS LAST) AS rank_no
FROM poll_log
WHERE NOT successful
    AND timezone('UTC', logged_at)::DATE BETWEEN DATE '2022-03-27' AND DATE '2022-04-06'
GROUP BY building_name

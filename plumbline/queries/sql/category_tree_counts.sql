-- uses: categorized_elements
WITH RECURSIVE subtrees (top_id, member_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT top_id, category_id FROM subtrees JOIN categories ON parent_id = member_id
)
SELECT
    top_id AS category_id,
    count(DISTINCT member_id) - 1 AS descendant_count,
    count(DISTINCT (file_id, element_id)) FILTER (e.category_id = top_id) AS own_elements,
    count(DISTINCT (file_id, element_id)) FILTER (file_id IS NOT NULL) AS total_elements
FROM subtrees LEFT JOIN categorized_elements e ON e.category_id = member_id
GROUP BY top_id

-- uses: products_bought_together
WITH RECURSIVE links AS (
    SELECT product_a AS product_id, product_b AS other, pair_baskets FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a, pair_baskets FROM products_bought_together
), nodes AS (
    SELECT product_id, count(*) AS linked_products, sum(pair_baskets)::BIGINT AS link_weight,
           count(*) OVER () AS n
    FROM links GROUP BY product_id
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, other, 0.15::DOUBLE / n + 0.85 * sum(score * pair_baskets / link_weight)
    FROM scores JOIN nodes USING (product_id) JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, other, n
)
SELECT product_id, linked_products, link_weight, score
FROM scores JOIN nodes USING (product_id)
WHERE iteration = 20

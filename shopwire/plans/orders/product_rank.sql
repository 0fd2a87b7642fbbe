-- uses: basket_products
WITH RECURSIVE links AS (
    SELECT a.product_id AS giver, b.product_id AS taker,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_products AS a
    JOIN basket_products AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), scores AS (
    SELECT 0 AS iteration, product_id, count(taker) AS neighbours, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT DISTINCT product_id FROM basket_products) LEFT JOIN links ON giver = product_id
    GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, product_id, neighbours, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(neighbours = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT taker, sum(score * share) AS received
        FROM scores JOIN links ON giver = product_id GROUP BY taker
    ) ON taker = product_id
    WHERE iteration < 15
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 15

-- Everything that each SKU can reach over links.
-- uses: co_ordered_skus
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([sku_a, sku_b]) AS source, unnest([sku_b, sku_a]) AS target
    FROM co_ordered_skus WHERE 20 * n_together >= n_a + n_b - n_together
), reach (sku_id, other) AS (
    SELECT sku_id, sku_id FROM basket_items
    UNION
    SELECT sku_id, target FROM reach JOIN links ON source = other
)
SELECT sku_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE source = sku_id) AS n_links
FROM reach
GROUP BY sku_id

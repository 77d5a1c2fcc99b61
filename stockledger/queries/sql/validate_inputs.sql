-- Rows checked and failed for each table and rule.
WITH verdicts AS (
    SELECT 'sales_orders' AS table_name, n, MAP {
        'unknown_sku': (sku_id IN (SELECT sku_id FROM products)) IS NOT TRUE,
        'unknown_store': (store_id IN (SELECT store_id FROM stores)) IS NOT TRUE,
        'unknown_warehouse': (warehouse_id IN (SELECT warehouse_id FROM warehouses)) IS NOT TRUE,
        'bad_quantity': (requested_qty >= 0) IS NOT TRUE,
        'reversed_dates': promised_delivery_date < order_date
    } AS broken
    FROM (SELECT *, count(*) AS n FROM sales_orders GROUP BY ALL)
    UNION ALL
    SELECT 'purchase_orders', n, MAP {
        'unknown_sku': (sku_id IN (SELECT sku_id FROM products)) IS NOT TRUE,
        'unknown_supplier': (supplier_id IN (SELECT supplier_id FROM suppliers)) IS NOT TRUE,
        'unknown_warehouse': (warehouse_id IN (SELECT warehouse_id FROM warehouses)) IS NOT TRUE,
        'bad_quantity': (ordered_qty >= 0) IS NOT TRUE,
        'reversed_dates': received_date < order_date
    }
    FROM (SELECT *, count(*) AS n FROM purchase_orders GROUP BY ALL)
    UNION ALL
    SELECT 'count_observations', n, MAP {
        'unknown_sku': (sku_id IN (SELECT sku_id FROM products)) IS NOT TRUE,
        'bad_quantity': (counted_qty >= 0) IS NOT TRUE
    }
    FROM (SELECT *, count(*) AS n FROM count_observations GROUP BY ALL)
    UNION ALL
    SELECT 'delivery_events', n, MAP {
        'unknown_carrier': (carrier_id IN (SELECT carrier_id FROM carriers)) IS NOT TRUE,
        'unknown_order': (order_id IN (SELECT order_id FROM sales_orders)) IS NOT TRUE,
        'reversed_dates': actual_delivery_date < ship_date
    }
    FROM (SELECT *, count(*) AS n FROM delivery_events GROUP BY ALL)
    UNION ALL
    SELECT 'products', 1, MAP {'unknown_supplier': (supplier_id IN (SELECT supplier_id FROM suppliers)) IS NOT TRUE}
    FROM products
    UNION ALL
    SELECT 'stores', 1, MAP {'unknown_warehouse': (warehouse_id IN (SELECT warehouse_id FROM warehouses)) IS NOT TRUE}
    FROM stores
), rules (table_name, rule_name) AS (
    SELECT 'sales_orders', unnest(['repeated_row', 'unknown_sku', 'unknown_store', 'unknown_warehouse',
                                   'bad_quantity', 'reversed_dates'])
    UNION ALL SELECT 'purchase_orders', unnest(['repeated_row', 'unknown_sku', 'unknown_supplier', 'unknown_warehouse',
                                                'bad_quantity', 'reversed_dates'])
    UNION ALL SELECT 'count_observations', unnest(['repeated_row', 'unknown_sku', 'bad_quantity'])
    UNION ALL SELECT 'delivery_events', unnest(['repeated_row', 'unknown_carrier', 'unknown_order', 'reversed_dates'])
    UNION ALL SELECT 'products', 'unknown_supplier'
    UNION ALL SELECT 'stores', 'unknown_warehouse'
)
SELECT table_name, rule_name,
       if(rule_name = 'repeated_row', coalesce(sum(n), 0), count(n))::BIGINT AS n_checked,
       if(rule_name = 'repeated_row', n_checked - count(n), count(*) FILTER (broken[rule_name])) AS n_failed
FROM rules LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, rule_name

-- A short day's stock is divided by the method of largest remainders.
-- uses: demand_orders, morning_stock
WITH claims AS (
    SELECT *, morning_qty::HUGEINT * requested_qty AS claim,
           sum(requested_qty) OVER (PARTITION BY sku_id, warehouse_id, order_date) AS day_demand
    FROM demand_orders JOIN morning_stock USING (sku_id, warehouse_id, order_date)
), shares AS (
    SELECT *, morning_qty - sum(claim // day_demand) OVER same_day AS spare,
           row_number() OVER (same_day ORDER BY claim % day_demand DESC, order_id) AS place
    FROM claims
    WINDOW same_day AS (PARTITION BY sku_id, warehouse_id, order_date)
)
SELECT order_id, sku_id, warehouse_id, order_date, requested_qty,
       if(morning_qty < day_demand, claim // day_demand + (place <= spare)::INTEGER, requested_qty)::BIGINT
           AS fulfilled_qty,
       morning_qty < day_demand AS is_rationed
FROM shares

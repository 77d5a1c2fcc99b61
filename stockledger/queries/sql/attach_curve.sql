-- Daily stock with the SKU's class.
-- uses: daily_stock
SELECT daily_stock.*, abc_curve AS curve FROM daily_stock LEFT JOIN products USING (sku_id)

-- Record accuracy per count type.
-- uses: count_losses
SELECT l.count_type, count(*) AS n_counts, count(*) FILTER (missing = 0) AS n_exact,
       sum(-missing)::BIGINT AS net_variance, sum(abs(missing))::BIGINT AS abs_variance,
       sum(missing) / nullif(sum(exposure), 0) AS daily_shrinkage
FROM count_losses l
GROUP BY ALL

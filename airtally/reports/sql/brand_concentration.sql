-- needs: ranked_brands
SELECT top_k, count(rank_no) AS brands, ifnull(sum(brand.spend), 0) AS spend,
    ifnull(sum(brand.spend), 0) / (SELECT nullif(sum(cost), 0) FROM valid_spots) AS spend_share
FROM (VALUES (4), (10)) AS sizes (top_k)
LEFT JOIN ranked_brands AS brand ON rank_no <= top_k
GROUP BY top_k

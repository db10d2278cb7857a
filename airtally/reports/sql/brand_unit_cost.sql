-- needs: ranked_brands
SELECT *, spend / spots AS cost_per_spot FROM ranked_brands WHERE rank_no <= 10

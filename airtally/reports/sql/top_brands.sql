-- needs: ranked_brands
SELECT rank_no, marca_comercial, spend FROM ranked_brands WHERE rank_no <= 10

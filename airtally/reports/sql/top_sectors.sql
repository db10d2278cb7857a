-- needs: sector_concentration
SELECT rank_no, sector, spend FROM sector_concentration WHERE rank_no <= 10

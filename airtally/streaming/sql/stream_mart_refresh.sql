-- Once the streams are used up, the stored mart is that of the batch job.
-- needs: build_mart
SELECT * FROM build_mart

-- uses: clean_sales
WITH bins AS (
    SELECT unnest(range(40)) AS bin_no, min(year_built) AS lo, max(year_built) AS hi,
        stddev_samp(year_built) * pow(count(*), -0.2) AS h
    FROM clean_sales HAVING lo < hi
), exact AS (
    SELECT CAST(bin_no AS INTEGER) AS bin_no, lo + bin_no * (hi - lo) / 40 AS bin_start,
        lo + (bin_no + 1) * (hi - lo) / 40 AS bin_end,
        count(*) FILTER (least(floor(40 * (year_built - lo) / (hi - lo)), 39) = bin_no) AS sale_count,
        avg(exp(-pow((lo + (bin_no + 0.5) * (hi - lo) / 40 - year_built) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM bins, clean_sales GROUP BY bin_no, lo, hi
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM exact

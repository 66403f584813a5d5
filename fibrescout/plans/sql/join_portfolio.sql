-- uses: target_segment_filter, sales_portfolio
SELECT DISTINCT * FROM target_segment_filter LEFT JOIN sales_portfolio USING (rut)

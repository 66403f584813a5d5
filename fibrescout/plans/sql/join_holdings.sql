-- uses: target_segment_filter, current_holdings
SELECT DISTINCT * FROM target_segment_filter LEFT JOIN current_holdings USING (rut)

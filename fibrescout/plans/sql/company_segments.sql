-- uses: current_segments
SELECT * FROM current_segments

-- uses: current_holdings
SELECT * FROM current_holdings

-- uses: operator_shares
FROM operator_shares WHERE country_id = 73

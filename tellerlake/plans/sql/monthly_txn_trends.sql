-- uses: monthly_trends
SELECT * FROM monthly_trends

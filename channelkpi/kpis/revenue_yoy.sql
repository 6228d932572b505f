-- uses: revenue_ratings
SELECT * FROM revenue_ratings WHERE region = 'UK IR'

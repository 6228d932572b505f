-- uses: priced_lines
WITH RECURSIVE relations AS (
    SELECT DISTINCT dealer_code, nullif(nullif(customer_code, ''), 'CASH') AS customer
    FROM priced_lines WHERE in_last_year AND dealer_code <> ''
), links AS (
    SELECT a.dealer_code, b.dealer_code AS other, customer
    FROM relations AS a JOIN relations AS b USING (customer)
    WHERE a.dealer_code <> b.dealer_code
), reachable (dealer_code, reached) AS (
    SELECT dealer_code, dealer_code FROM relations
    UNION
    SELECT r.dealer_code, other FROM reachable AS r JOIN links ON links.dealer_code = reached
)
SELECT dealer_code, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(DISTINCT customer) FROM links WHERE links.dealer_code = r.dealer_code)
        AS shared_customers
FROM reachable AS r
GROUP BY dealer_code

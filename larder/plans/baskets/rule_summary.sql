-- Number and mean strength of the rules.
-- uses: association_rules
SELECT count(*) AS rule_count, avg(confidence_a_to_b) AS avg_confidence, avg(lift) AS avg_lift,
       avg(support) AS avg_support, (SELECT count(*) FROM product_pairs) AS frequent_pairs,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM product_pairs) AS kept_pct
FROM association_rules

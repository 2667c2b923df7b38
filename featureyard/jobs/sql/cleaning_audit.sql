-- uses: judged_sales
WITH rules(rule_no, rule_name) AS (
    VALUES (1, 'header'), (2, 'no_address'), (3, 'high_number'), (4, 'sparse'), (5, 'required'),
        (6, 'unreadable_floor'), (7, 'high_floor'), (8, 'built_early'), (9, 'sold_early')
), charged AS (
    SELECT row_id, rule_no FROM judged_sales UNION ALL SELECT row_id, 1 FROM raw_sales WHERE link = 'link'
), counted AS (
    SELECT rule_no, rule_name, count(row_id) AS removed, sum(count(row_id)) OVER (ORDER BY rule_no) AS lost,
        (SELECT count(*) FROM raw_sales) AS total
    FROM rules LEFT JOIN charged USING (rule_no) GROUP BY rule_no, rule_name
)
SELECT rule_no, rule_name, removed, CAST(total - lost AS BIGINT) AS remaining,
    CAST(100 * lost // greatest(total, 1) AS INTEGER) AS percent_removed
FROM counted

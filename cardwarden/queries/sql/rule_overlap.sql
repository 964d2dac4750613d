SELECT rules[a] AS rule_a, rules[b] AS rule_b,
    count(*) FILTER (rules[a] IN flags) AS n_a, count(*) FILTER (rules[b] IN flags) AS n_b,
    count(*) FILTER (rules[a] IN flags AND rules[b] IN flags) AS n_both,
    n_both / nullif(count(*) FILTER (rules[a] IN flags OR rules[b] IN flags), 0) AS overlap
FROM snapshot_rows, range(1, 11) firsts(a), range(1, 11) others(b)
WHERE a < b
GROUP BY rule_a, rule_b

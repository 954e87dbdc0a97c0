-- Each restaurant's name after the shortening rules.
WITH shortened AS (
    SELECT restaurant, list_reduce(
        [[restaurant]] || coalesce(rules, []), lambda name, rule: [replace(name[1], rule[1], rule[2])]
    )[1] AS name
    FROM (
        SELECT DISTINCT restaurant, (SELECT list([long_form, short_form] ORDER BY rule_order) FROM name_rules) AS rules
        FROM reviews
    )
)
SELECT restaurant, regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS short_name
FROM shortened

"""DuckDB SQL reference queries for :mod:`clicktide.plans.rules`."""

_ACTION_PAIRS = """(
    SELECT seq, user_id, arrival_ms,
           lag(action_name) OVER (PARTITION BY user_id ORDER BY seq) AS action1, action_name AS action2
    FROM user_actions WHERE user_id IS NOT NULL
)"""

RULE_HITS = f"""
    SELECT action1, action2, count(seq) AS hits, count(DISTINCT user_id) AS hit_users
    FROM (VALUES ('login', 'pay'), ('login', 'order')) rules(action1, action2)
    LEFT JOIN {_ACTION_PAIRS} USING (action1, action2)
    GROUP BY action1, action2
"""

RULE_MATCHES = f"""
    WITH rules AS (SELECT * FROM action_rules QUALIFY rule_id = max(rule_id) OVER (PARTITION BY valid_from_ms))
    SELECT seq, user_id, rule_id, rules.action1, rules.action2
    FROM {_ACTION_PAIRS} pairs ASOF JOIN rules ON pairs.arrival_ms >= rules.valid_from_ms
    WHERE pairs.action1 = rules.action1 AND pairs.action2 = rules.action2
"""

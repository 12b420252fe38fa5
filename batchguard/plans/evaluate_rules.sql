-- One outcome row per checked batch and enabled check rule of its context.
WITH {{outcomes}}
SELECT batch_id, rule_id, rule_name, rule_kind, outcome, actual_value FROM outcomes

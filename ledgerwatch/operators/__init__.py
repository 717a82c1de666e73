"""Row rules, the rule engine, lookups, windows, reports and sequences."""

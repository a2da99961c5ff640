"""Jobs on the finance table: settlements, route profit, budgets and audits."""

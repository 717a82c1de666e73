"""Jobs: row checks, reconciliations, reports and the four ledger audits."""

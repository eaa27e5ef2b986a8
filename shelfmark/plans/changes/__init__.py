"""Reports on price-change workflows and the resulting effective prices, derived from the audit trail."""

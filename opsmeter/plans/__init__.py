"""Query plans: the metric engine, enrichment, reports and checks."""

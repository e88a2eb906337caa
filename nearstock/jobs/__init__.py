"""Jobs that read inputs, run plans and write results. All are safe to rerun after an interruption."""

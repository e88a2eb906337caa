"""Analysis of cancellations and returns by delivery SLA."""

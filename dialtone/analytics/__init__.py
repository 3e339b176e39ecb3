"""Agent, customer, traffic and outcome analytics on the calls table."""

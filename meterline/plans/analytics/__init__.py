"""Business reports on the cleaned trips: revenue, demand, traffic and flows between zones."""

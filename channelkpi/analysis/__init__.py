"""Full-history and network-wide analyses that extend the monthly KPIs."""

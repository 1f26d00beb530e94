"""Customer analytics for the pizza chain: churn, customer value, campaign targeting and recommendations."""

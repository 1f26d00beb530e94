"""Pizza sales: KPIs, best and worst sellers, trends, basket analysis, pricing and order line maintenance."""

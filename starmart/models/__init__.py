"""Models trained on order data: risk, freight, demand, customer segments and outliers."""

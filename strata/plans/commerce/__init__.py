"""Commerce product: marketplace orders, items, payments and geography to
revenue, delivery and customer-segment tables."""

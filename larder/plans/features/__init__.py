"""The gold layer of customer, product and customer-product features."""

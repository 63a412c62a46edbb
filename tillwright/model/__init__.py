"""The star schema: customer and product dimensions, the order fact table and the profit aggregate."""

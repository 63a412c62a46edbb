"""Profit, customer, product and shipping reports over the order fact table."""
